"""Sources (landed tables, the message topic) and sinks (tables, topics)."""

from weir.sources.sinks import publish, read_stored, stream_table, with_window_date, write_table
from weir.sources.tables import read_table, read_table_stream, read_topic, table_path, topic_scan

__all__ = [
    "publish",
    "read_stored",
    "read_table",
    "read_table_stream",
    "read_topic",
    "stream_table",
    "table_path",
    "topic_scan",
    "with_window_date",
    "write_table",
]
