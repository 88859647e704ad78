"""weir: event ingestion and windowed metrics as Spark DataFrame jobs.

The library turns landed REST bodies and socket frames into events, encodes and
decodes them as Avro messages, sets undecodable messages aside as dead letters,
removes redelivered events, and computes per-source counts, sums and averages
over event-time tumbling windows, in batch and as Structured Streaming queries.

Layout:

- ``functions``: column expressions (time parsing, number rules, Avro encoding,
  Python-compatible JSON helpers).
- ``operators``: DataFrame -> DataFrame transforms, shared by batch and stream.
- ``sources``: reading the landed tables and the message topic, writing sinks.
- ``plans``: whole jobs and reports that read tables and compose operators.
- ``streaming``: restartable Structured Streaming queries.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
