"""Producer-side queries: landed REST polls and socket frames to encoded events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.functions.avro import encode_event
from weir.functions.clock import utc_hour
from weir.functions.pyjson import json_items
from weir.operators import ingest, messages
from weir.operators.sequences import with_previous
from weir.session import run_dir
from weir.sources import sinks
from weir.sources.tables import read_table

ENVELOPE = ["event_id", "source", "timestamp", "payload"]


def parsed_responses(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Landed REST responses, parsed once; those without data points go to ``quarantined_responses``."""
    parsed = ingest.parse_responses(read_table(spark, root, "rest_responses"))
    # Only quarantined responses need their bodies any more.
    parsed = parsed.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
    parsed = sinks.stage(parsed, f"{out}/staging/responses")
    sinks.write_table(ingest.quarantined_responses(parsed), f"{out}/quarantined_responses")
    return parsed


def flatten_rest_bodies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Data points of landed REST bodies: one per array element, or one per body.

    Responses with another status than 2xx and unreadable bodies are stored under ``out``.
    """
    return ingest.flatten_rest_bodies(parsed_responses(spark, root, out or run_dir(spark, "flatten_rest_bodies")))


def normalise_socket_frames(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one data point per distinct socket frame."""
    return ingest.normalise_socket_frames(read_table(spark, root, "socket_frames"))


def data_points(spark: SparkSession, root: str) -> DataFrame:
    """Data points of both origins, keyed by (origin, id, position)."""
    return ingest.all_data_points(read_table(spark, root, "rest_responses"), read_table(spark, root, "socket_frames"))


def stringify_payload(spark: SparkSession, root: str) -> DataFrame:
    """Data points with every top-level field as Python ``str()`` text."""
    return ingest.stringify(data_points(spark, root)).select("origin", "id", "position", "payload")


def build_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Events built from the data points, routed to the topic of their source type."""
    points = ingest.stringify(data_points(spark, root))
    return ingest.build_envelopes(points)


def rest_poll_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Hourly per-endpoint polls, HTTP errors, unparseable and empty bodies, data points."""
    responses = read_table(spark, root, "rest_responses")
    ok_status = F.col("http_status").between(200, 299)
    parsed = responses.withColumn("_p", json_items(F.when(ok_status, F.col("body"))))
    usable = ok_status & F.col("_p.ok")
    points = F.when(usable, F.when(F.col("_p.is_array"), F.size("_p.items")).otherwise(F.lit(1))).otherwise(F.lit(0))
    return parsed.groupBy("endpoint", utc_hour(F.col("fetched_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("http_status") >= 400).alias("http_errors"),
        F.count_if(ok_status & ~F.col("_p.ok")).alias("unparseable"),
        F.count_if(usable & F.col("_p.is_array") & (F.size("_p.items") == 0)).alias("empty"),
        F.sum(points).cast("bigint").alias("data_points"),
    )


def socket_connection_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per connection: frames, time span, JSON objects and unparsed frames."""
    points = ingest.socket_data_points(read_table(spark, root, "socket_frames"), keep=("connection_id", "endpoint", "received_at"))
    return points.groupBy("connection_id").agg(
        F.any_value("endpoint").alias("endpoint"),
        F.count(F.lit(1)).alias("frames"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count_if(~F.col("wrapped")).alias("objects"),
        F.count_if(~F.col("parsed")).alias("unparsed"),
    )


def publish_events(
    envelopes: DataFrame, keys: list[str], out: str | None = None, kafka_servers: str | None = None
) -> DataFrame:
    """Encode envelopes; write messages by topic and rejected ones to ``<topic>.dlq``.

    With ``kafka_servers`` the messages of both (topic, value) are also sent to
    the broker. Returns the published rows with their keys, envelope and ``value``.
    """
    good = envelopes.where(messages.publishable()).select(*keys, "topic", *ENVELOPE, encode_event().alias("value"))
    rejected = messages.wrap_rejected_events(envelopes)
    if kafka_servers:
        sinks.publish(good.select("topic", "value"), None, kafka_servers)
        sinks.publish(messages.encode_dead_letters(rejected).select("topic", "value"), None, kafka_servers)
    if not out:
        return good
    schema = good.schema
    sinks.write_table(good, f"{out}/messages", partition_by=("topic",))
    sinks.write_table(rejected, f"{out}/dead_letter_messages", partition_by=("dlq_topic",))
    stored = sinks.read_stored(good.sparkSession, f"{out}/messages", schema)
    return stored.select(*schema.fieldNames())


def quarantine_rest_polls(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every REST poll that gave no usable data, untouched, with the reason; stored for a retry.

    The reason is ``http_status`` or ``unparseable``. A poll that returned ``[]`` was usable.
    """
    polls = ingest.quarantined_responses(ingest.parse_responses(read_table(spark, root, "rest_responses")))
    reason = F.when(F.col("reason") == "HTTP_STATUS", "http_status").otherwise("unparseable")
    return sinks.stage(polls.withColumn("reason", reason), f"{out or run_dir(spark, 'quarantine_rest_polls')}/quarantined")


# Polls of one endpoint that are put in order by one task span this long.
POLL_BUCKET_SECONDS = 86_400


def rest_changes_job(
    spark: SparkSession, root: str, out: str | None = None, kafka_servers: str | None = None
) -> DataFrame:
    """Publish only the data points that the endpoint's previous usable poll did not return.

    Data points are the same when their text payloads are, whatever the order of
    keys and elements. A data point that was gone for one poll counts as new again.
    """
    out = out or run_dir(spark, "rest_changes_job")
    polls = parsed_responses(spark, root, out).where("reason IS NULL")
    order = F.struct("fetched_at", "response_id")
    bucket = F.floor(F.unix_seconds("fetched_at") / POLL_BUCKET_SECONDS)
    polls = with_previous(polls.withColumn("_order", order), ["endpoint"], "_order", "response_id", bucket, "previous_id")
    points = ingest.stringify(ingest.rest_data_points(polls, keep=("fetched_at", "previous_id")))
    content = F.sha2(F.to_json(F.array_sort(F.map_entries("payload"))), 256)
    points = sinks.stage(points.withColumn("content", content), f"{out}/staging/points")
    before = points.select(F.col("response_id").alias("previous_id"), "content")
    new = points.join(before, ["previous_id", "content"], "left_anti").select(
        F.lit("rest_api").alias("origin"), F.col("response_id").alias("id"), "position",
        F.col("fetched_at").alias("landed_at"), "payload",
    )
    envelopes = ingest.build_envelopes(new).withColumnRenamed("id", "response_id")
    return publish_events(envelopes, ["response_id", "position"], out, kafka_servers)


def rest_producer_job(
    spark: SparkSession, root: str, out: str | None = None, kafka_servers: str | None = None
) -> DataFrame:
    """Landed REST polls -> data points -> text payloads -> events -> rest_api messages."""
    out = out or run_dir(spark, "rest_producer_job")
    points = ingest.rest_data_points(parsed_responses(spark, root, out), keep=("fetched_at",)).select(
        F.lit("rest_api").alias("origin"), F.col("response_id").alias("id"), "position",
        F.col("fetched_at").alias("landed_at"), "point_json",
    )
    envelopes = ingest.build_envelopes(ingest.stringify(points)).withColumnRenamed("id", "response_id")
    return publish_events(envelopes, ["response_id", "position"], out, kafka_servers)


def socket_producer_job(
    spark: SparkSession, root: str, out: str | None = None, kafka_servers: str | None = None
) -> DataFrame:
    """Landed socket frames -> one data point each -> events -> websocket messages."""
    out = out or run_dir(spark, "socket_producer_job")
    points = ingest.socket_data_points(read_table(spark, root, "socket_frames"), keep=("received_at",)).select(
        F.lit("websocket").alias("origin"), F.col("frame_id").alias("id"), F.lit(0).alias("position"),
        F.col("received_at").alias("landed_at"), "point_json",
    )
    envelopes = ingest.build_envelopes(ingest.stringify(points)).withColumnRenamed("id", "frame_id")
    return publish_events(envelopes, ["frame_id"], out, kafka_servers)
