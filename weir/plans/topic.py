"""Queries over the message topic, producer envelopes and the schema registry."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weir.functions import avro
from weir.functions.avro_records import TopicSchemas, topic_schemas
from weir.functions.clock import utc_date, utc_hour
from weir.operators import dedup, messages
from weir.session import run_dir
from weir.sources import sinks
from weir.sources.tables import read_table, read_topic

POSITION = ["topic", "partition", "offset"]
EVENT_FIELDS = ["event_id", "source", "timestamp", "payload"]
# Arrival order of messages: broker time, then position.
BROKER_ORDER = ("broker_time", "topic", "partition", "offset")


def topic_scan(spark: SparkSession, root: str, out: str | None = None, stream: bool = True) -> DataFrame:
    """The topic's records with the broker source schema, null messages skipped.

    As a stream (the default) the scan commits its progress to a checkpoint
    under ``out``: a rerun on the same ``out`` resumes after the last committed
    file or offset, and the first run starts at the earliest record.
    """
    if not stream:
        return read_topic(spark, root)
    from weir.schemas import TOPIC_MESSAGES
    from weir.session import run_dir
    from weir.sources import sinks

    out = out or run_dir(spark, "topic_scan")
    query = sinks.stream_table(read_topic(spark, root, stream=True), f"{out}/records", f"{out}/_checkpoints/records")
    query.awaitTermination()
    return spark.read.schema(TOPIC_MESSAGES).parquet(f"{out}/records")


def strip_frame_header(spark: SparkSession, root: str) -> DataFrame:
    """Every non-null message without its registry frame, with the frame's schema id."""
    return messages.strip_frame_header(read_table(spark, root, "topic_messages"))


def decoded(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every non-null message decoded, with its original value and ``keep`` columns."""
    return messages.decode_messages(read_table(spark, root, "topic_messages"), keep=keep)


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Event fields or an error code and message for every non-null message."""
    return decoded(spark, root).select(*POSITION, *EVENT_FIELDS, "error_type", "error_message")


def split_dead_letters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every message to one of two tables under ``out``: ``events`` or ``dead_letters``.

    Returns the dead letters: position, error and the untouched bytes.
    """
    out = out or run_dir(spark, "split_dead_letters")
    staged = sinks.stage(decoded(spark, root), f"{out}/staging/decoded")
    sinks.write_table(messages.good_events(staged).select(*POSITION, *EVENT_FIELDS), f"{out}/events", ("topic",))
    return _written(messages.dead_letters(staged), f"{out}/dead_letters", "original_topic")


def _written(df: DataFrame, path: str, topic: str) -> DataFrame:
    """Write messages by their topic column and return the stored rows."""
    sinks.write_table(df, path, partition_by=(topic,))
    return sinks.read_stored(df.sparkSession, path, df.schema).select(*df.columns)


def encode_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Headerless Avro messages of the producer envelopes that fit the Event schema, written by topic."""
    encoded = messages.encode_events(read_table(spark, root, "outbound_events"))
    return _written(encoded, f"{out or run_dir(spark, 'encode_events')}/messages", "topic")


def wrap_rejected_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Dead-letter records of the envelopes that do not fit the Event schema, written by ``.dlq`` topic."""
    rejected = messages.wrap_rejected_events(read_table(spark, root, "outbound_events"))
    return _written(rejected, f"{out or run_dir(spark, 'wrap_rejected_events')}/messages", "dlq_topic")


def encode_dead_letters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Avro DeadLetter messages of the topic's dead letters, written by ``.dlq`` topic."""
    encoded = messages.encode_dead_letters(messages.dead_letters(decoded(spark, root)))
    return _written(encoded, f"{out or run_dir(spark, 'encode_dead_letters')}/messages", "topic")


# --- registry ---------------------------------------------------------------


def latest_schema_per_subject(spark: SparkSession, root: str) -> DataFrame:
    """Newest schema version and id of every registry subject."""
    versions = read_table(spark, root, "schema_versions")
    latest = F.max_by(F.struct("version", "schema_id", "schema_json"), "version")
    out = versions.groupBy("subject").agg(latest.alias("_l"), F.count_distinct("version").alias("versions"))
    return out.select("subject", "_l.version", "_l.schema_id", "_l.schema_json", "versions")


def check_reader_schema(reader_json: str, writer_json: str) -> None:
    """Refuse a reader schema that adds a field the writer lacks without a default."""
    reader = json.loads(reader_json)
    writer = json.loads(writer_json)
    written = {f["name"] for f in writer.get("fields", [])}
    for field in reader.get("fields", []):
        if field["name"] not in written and "default" not in field:
            raise ValueError(f"reader field {field['name']!r} is not in the writer schema and has no default")


def event_layout(schema_json: str) -> int:
    """How to read a writer's records: 1 as an Event, 2 as an Event and its version, 0 not at all.

    Fields that newer writers append after these are left unread, so further
    versions of the Event schema need no change here.
    """
    schema = json.loads(schema_json)
    if schema.get("type") != "record" or schema.get("name") != "Event":
        return 0
    names = [f["name"] for f in schema.get("fields", [])]
    if names[:4] != EVENT_FIELDS:
        return 0
    if "version" not in names:
        return 1
    return 2 if names[4] == "version" and schema["fields"][4]["type"] == ["null", "string"] else 0


def writer_layouts(spark: SparkSession, root: str, reader_json: str) -> DataFrame:
    """(schema_id, layout) for every registered schema id, checked against the reader.

    The registry is a handful of rows of metadata; it is read on the driver to
    check compatibility, and the id table is broadcast to the decoder.
    """
    registry = read_table(spark, root, "schema_versions").select("schema_id", "schema_json").distinct().collect()
    layouts = {}
    for row in registry:
        layout = event_layout(row.schema_json)
        if layout:
            check_reader_schema(reader_json, row.schema_json)
        layouts[row.schema_id] = max(layouts.get(row.schema_id, 0), layout)
    return spark.createDataFrame(sorted(layouts.items()), "schema_id int, layout int")


def read_with_newer_schema(spark: SparkSession, root: str, reader_json: str | None = None) -> DataFrame:
    """Events read under the Event schema with an optional ``version`` field.

    The frame's schema id names the writer schema; unframed values are plain
    Events. Values whose writer is not an Event schema, or that cannot be read
    under their writer schema, are left out (they are dead letters).

    With ``reader_json``, any schema that can take over the topics' registered ones,
    there is a typed column for each of its fields; fields a writer lacks hold their default.
    """
    from weir.schemas import EVENT_V2_AVRO_SCHEMA

    if reader_json:
        schemas = topic_registry(spark, root)
        for topic in schemas.values():
            for writer in topic.by_id.values():
                if writer.get("name") == "Event":
                    check_reader_schema(reader_json, json.dumps({"fields": [{"name": f["name"]} for f in writer["fields"]]}))
        return messages.read_records(read_table(spark, root, "topic_messages"), schemas, reader_json)
    reader_json = EVENT_V2_AVRO_SCHEMA
    layouts = F.broadcast(writer_layouts(spark, root, reader_json))
    framed, body, schema_id = messages.frame_columns()
    staged = (
        read_table(spark, root, "topic_messages")
        .where(F.col("value").isNotNull())
        .select(*POSITION, framed.alias("framed"), body.alias("body"), schema_id.alias("schema_id"))
        .join(layouts, "schema_id", "left")
        .withColumn("writer", F.when(F.col("framed"), F.coalesce("layout", F.lit(0))).otherwise(F.lit(1)))
        .select(*POSITION, "body", "writer")
    )
    out = messages.decode_bodies(staged, [*POSITION, "writer"], "writer")
    return messages.good_events(out).select(*POSITION, *EVENT_FIELDS, "version")


def topic_registry(spark: SparkSession, root: str) -> dict[str, TopicSchemas]:
    """The schemas of every topic, from the registry's subjects ``<topic>-value``.

    The registry is a handful of rows of metadata, read on the driver.
    """
    versions: dict[str, list] = {}
    for r in read_table(spark, root, "schema_versions").select("subject", "version", "schema_id", "schema_json").distinct().collect():
        if r.subject.endswith("-value"):
            versions.setdefault(r.subject.removesuffix("-value"), []).append((r.version, r.schema_id, r.schema_json))
    return {topic: topic_schemas(rows) for topic, rows in versions.items()}


def migrate_topic_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rewrite every message of the topics under the topic's newest registered schema.

    Fields are matched by name and keep their values; added fields take their default.
    A newest schema that cannot read older messages is refused before anything is
    written. Messages go to ``<out>/messages`` by topic, unreadable ones to
    ``<out>/dead_letters``; returns the messages.
    """
    out = out or run_dir(spark, "migrate_topic_schema")
    moved = messages.migrate_messages(read_table(spark, root, "topic_messages"), topic_registry(spark, root))
    moved = sinks.stage(moved, f"{out}/staging/migrated")
    sinks.write_table(messages.dead_letters(moved), f"{out}/dead_letters", partition_by=("original_topic",))
    return _written(
        messages.good_events(moved).select(*POSITION, "schema_id", *EVENT_FIELDS, "value"), f"{out}/messages", "topic")


def replay_dead_letters(spark: SparkSession, root: str, out: str | None = None, kafka_servers: str | None = None) -> DataFrame:
    """Publish every event that landed dead letters still hold to its original topic again.

    An event is recovered if the bytes are a readable message, or JSON with text in
    every field; nothing is repaired. Messages go to ``<out>/messages`` by target topic
    (and to the broker, if given); all other dead letters to ``<out>/unrecoverable``.
    """
    out = out or run_dir(spark, "replay_dead_letters")
    letters = messages.recover_events(read_table(spark, root, "landed_dead_letters"))
    letters = sinks.stage(letters, f"{out}/staging/read")
    lost = letters.where(F.col("event_id").isNull())
    sinks.write_table(lost.drop(*EVENT_FIELDS), f"{out}/unrecoverable", partition_by=("original_topic",))
    again = letters.where(F.col("event_id").isNotNull()).select(
        *POSITION, F.col("original_topic").alias("target_topic"), *EVENT_FIELDS, avro.encode_event().alias("value"))
    if kafka_servers:
        sinks.publish(again.select(F.col("target_topic").alias("topic"), "value"), None, kafka_servers)
    return _written(again, f"{out}/messages", "target_topic")


# --- audits -------------------------------------------------------------------


def message_format_mix(spark: SparkSession, root: str) -> DataFrame:
    """Daily messages and bytes per topic and wire format."""
    raw = read_table(spark, root, "topic_messages")
    nulls = raw.where(F.col("value").isNull()).select(
        "topic", F.col("timestamp").alias("broker_time"), F.lit("null").alias("format"), F.lit(0).alias("n")
    )
    dec = messages.decode_messages(raw, keep=("timestamp",))
    framed_id = messages.frame_columns()[2]
    fmt = (
        F.when(F.octet_length("value") == 0, F.lit("empty"))
        .when(F.col("error_type").isNotNull(), F.lit("dead"))
        .when(F.col("framed"), F.concat(F.lit("framed_"), framed_id.cast("string")))
        .otherwise(F.lit("plain"))
    )
    rows = dec.select("topic", "broker_time", fmt.alias("format"), F.octet_length("value").alias("n")).unionByName(nulls)
    return rows.groupBy("topic", utc_date(F.col("broker_time")).alias("date"), "format").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("n").cast("bigint").alias("bytes")
    )


def roundtrip_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: decoded events, and how many re-encode to exactly their bytes.

    Each message is read with the writer schema its frame names (as
    ``read_with_newer_schema`` does) and written back with the same schema and
    frame. A mismatch is not an error: the encoder writes one map block in the
    decoded entry order, so multi-block maps, repeated keys, trailing bytes or
    replaced invalid UTF-8 re-encode differently while the event is the same.
    """
    from weir.schemas import EVENT_V2_AVRO_SCHEMA

    layouts = F.broadcast(writer_layouts(spark, root, EVENT_V2_AVRO_SCHEMA))
    framed, body, schema_id = messages.frame_columns()
    staged = (
        read_table(spark, root, "topic_messages")
        .where(F.col("value").isNotNull())
        .select(*POSITION, "value", framed.alias("framed"), body.alias("body"), schema_id.alias("schema_id"))
        .join(layouts, "schema_id", "left")
        .withColumn("writer", F.when(F.col("framed"), F.coalesce("layout", F.lit(0))).otherwise(F.lit(1)))
    )
    dec = messages.good_events(messages.decode_bodies(staged, [*POSITION, "value", "framed", "writer"], "writer"))
    version = F.when(F.col("writer") == 2, avro.encode_optional_string("version")).otherwise(F.lit(b""))
    record = F.concat(avro.encode_event(), version)
    again = F.when(F.col("framed"), F.concat(F.substring("value", 1, 5), record)).otherwise(record)
    dec = dec.withColumn("_same", again == F.col("value"))
    same = F.col("_same")
    out = dec.groupBy("topic").agg(
        F.count(F.lit(1)).alias("decoded"),
        F.count_if(same).alias("exact"),
        F.count_if(~same).alias("mismatches"),
        F.count_if(~same & F.col("framed")).alias("framed_mismatches"),
    )
    return out.withColumn("mismatch_share", F.col("mismatches") / F.col("decoded"))


def flow_counts_from(raw: DataFrame, decoded_df: DataFrame, kept: DataFrame) -> DataFrame:
    """Flow counters per topic from the raw messages, their decoding and the kept events.

    messages - null_messages = consumed + parse_errors; written <= consumed.
    """
    per_topic = raw.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("value").isNull()).alias("null_messages")
    )
    decoded_counts = decoded_df.groupBy("topic").agg(
        F.count_if(F.col("error_type").isNull()).alias("consumed"),
        F.count_if(F.col("error_type").isNotNull()).alias("parse_errors"),
    )
    written = kept.groupBy("topic").agg(F.count(F.lit(1)).alias("written"))
    out = per_topic.join(decoded_counts, "topic", "left").join(written, "topic", "left")
    return out.select(
        "topic", "messages", "null_messages",
        F.coalesce("consumed", F.lit(0)).alias("consumed"),
        F.coalesce("parse_errors", F.lit(0)).alias("parse_errors"),
        F.coalesce("parse_errors", F.lit(0)).alias("dead_letters"),
        F.coalesce("written", F.lit(0)).cast("bigint").alias("written"),
    )


def flow_counts(spark: SparkSession, root: str, memory_seconds: int = 120, out: str | None = None) -> DataFrame:
    """Flow counters per topic of the batch ingest job over the whole topic.

    The topic is decoded once; what the counters need of it is stored under ``out``.
    """
    outcomes = decoded(spark, root, keep=("timestamp",)).select(*POSITION, "broker_time", "event_id", "error_type")
    outcomes = sinks.stage(outcomes, f"{out or run_dir(spark, 'flow_counts')}/decoded")
    kept = dedup.dedup_with_expiry(messages.good_events(outcomes), memory_seconds, order=BROKER_ORDER)
    return flow_counts_from(read_table(spark, root, "topic_messages"), outcomes, kept)


# Offsets per bucket when walking a topic partition in offset order.
OFFSET_BUCKET = 1 << 20


def partition_offset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: offset range, records, missing offsets, time reversals."""
    from weir.operators.sequences import with_previous

    raw = read_table(spark, root, "topic_messages").select("topic", "partition", "offset", "timestamp")
    bucket = F.floor(F.col("offset") / OFFSET_BUCKET)
    walked = with_previous(raw, ["topic", "partition"], "offset", "timestamp", bucket, "prev_time")
    out = walked.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count_if(F.col("timestamp") < F.col("prev_time")).alias("out_of_order"),
    )
    return out.select(
        "topic", "partition", "first_offset", "last_offset", "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        "first_time", "last_time", "out_of_order",
    )


def dead_letter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hourly dead letters per topic and error code, with the share of messages."""
    dec = decoded(spark, root, keep=("timestamp",)).withColumn("hour", utc_hour(F.col("broker_time")))
    # one pass: counts per (topic, hour, outcome); a good message has a null error_type
    groups = dec.groupBy("topic", "hour", "error_type").agg(
        F.count(F.lit(1)).alias("dead_letters"), F.count_if("framed").alias("framed")
    )
    per_hour = Window.partitionBy("topic", "hour")
    out = groups.withColumn("messages", F.sum("dead_letters").over(per_hour)).where(F.col("error_type").isNotNull())
    return out.select(
        "topic", "hour", "error_type", "dead_letters", "messages",
        (F.col("dead_letters") / F.col("messages")).alias("share"), "framed",
    )


# --- reference SQL (DuckDB, tables as views, time zone UTC) -------------------------

TOPIC_SCAN_SQL = """
SELECT "key", "value", topic, "partition", "offset", "timestamp", "timestampType"
FROM topic_messages WHERE "value" IS NOT NULL
"""

LATEST_SCHEMA_PER_SUBJECT_SQL = """
SELECT subject, max(version) AS version, arg_max(schema_id, version) AS schema_id,
       arg_max(schema_json, version) AS schema_json, count(DISTINCT version) AS versions
FROM schema_versions GROUP BY subject
"""

PARTITION_OFFSET_AUDIT_SQL = """
WITH s AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_time FROM topic_messages
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS missing, min("timestamp") AS first_time,
       max("timestamp") AS last_time, count(*) FILTER (WHERE "timestamp" < prev_time) AS out_of_order
FROM s GROUP BY 1, 2
"""
