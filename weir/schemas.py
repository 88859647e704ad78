"""Schemas of the landed tables, the outputs, and the Avro records on the wire."""

from __future__ import annotations

from pyspark.sql import types as T

PAYLOAD = T.MapType(T.StringType(), T.StringType(), True)

# Raw messages as a broker source delivers them.
TOPIC_MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Decoded events with their broker position and arrival time.
LANDED_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("payload", PAYLOAD),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Envelopes built by producers before encoding.
OUTBOUND_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("payload", PAYLOAD),
        T.StructField("topic", T.StringType()),
    ]
)

REST_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SOCKET_FRAMES = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("connection_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("frame", T.StringType()),
    ]
)

WINDOW_PARTIALS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("metric_sum", T.DoubleType()),
        T.StructField("metric_avg", T.DoubleType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
    ]
)

SCHEMA_VERSIONS = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

# Decoded records of the dead-letter topics, with their own broker position.
LANDED_DEAD_LETTERS = T.StructType(
    [
        T.StructField("original_topic", T.StringType()),
        T.StructField("original_partition", T.IntegerType()),
        T.StructField("original_offset", T.LongType()),
        T.StructField("error_type", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("raw_bytes", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TABLES = {
    "topic_messages": TOPIC_MESSAGES,
    "landed_events": LANDED_EVENTS,
    "outbound_events": OUTBOUND_EVENTS,
    "rest_responses": REST_RESPONSES,
    "socket_frames": SOCKET_FRAMES,
    "window_partials": WINDOW_PARTIALS,
    "schema_versions": SCHEMA_VERSIONS,
    "landed_dead_letters": LANDED_DEAD_LETTERS,
}

# Stored outputs.
RAW_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("date", T.StringType()),
        T.StructField("payload", PAYLOAD),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

AGGREGATIONS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("metric_sum", T.DoubleType()),
        T.StructField("metric_avg", T.DoubleType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

DEAD_LETTERS = T.StructType(
    [
        T.StructField("original_topic", T.StringType()),
        T.StructField("original_partition", T.IntegerType()),
        T.StructField("original_offset", T.LongType()),
        T.StructField("error_type", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("raw_bytes", T.BinaryType()),
    ]
)

# Avro schemas of the wire records, as registered for every topic.
EVENT_AVRO_SCHEMA = (
    '{"type":"record","name":"Event","namespace":"ingest.schemas","fields":['
    '{"name":"event_id","type":"string"},{"name":"source","type":"string"},'
    '{"name":"timestamp","type":"string"},'
    '{"name":"payload","type":{"type":"map","values":"string"}}]}'
)
EVENT_V2_AVRO_SCHEMA = (
    '{"type":"record","name":"Event","namespace":"ingest.schemas","fields":['
    '{"name":"event_id","type":"string"},{"name":"source","type":"string"},'
    '{"name":"timestamp","type":"string"},'
    '{"name":"payload","type":{"type":"map","values":"string"}},'
    '{"name":"version","type":["null","string"],"default":null}]}'
)
DEAD_LETTER_AVRO_SCHEMA = (
    '{"type":"record","name":"DeadLetter","namespace":"ingest.schemas","fields":['
    '{"name":"original_topic","type":"string"},{"name":"original_partition","type":"int"},'
    '{"name":"original_offset","type":"long"},{"name":"error_type","type":"string"},'
    '{"name":"error_message","type":"string"},{"name":"raw_bytes","type":"bytes"}]}'
)

# Source types a producer knows; each one is also the name of its topic.
SOURCE_TYPES = ("rest_api", "websocket", "iot_simulator")
