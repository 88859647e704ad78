"""Restartable Structured Streaming queries of the ingest pipeline.

The stream job is three queries, each with its own checkpoint:

1. topic -> decode -> bad rows                                  -> dead_letters
2. topic -> decode -> good rows -> dedup by id, with expiry     -> raw_events
3. raw_events -> event-time watermark (5 s) -> window -> count/sum/avg -> aggregations

Dedup and windowing cannot share one query: dedup forgets ids by *processing*
time while windows close on *event* time, and a query has one watermark.
Query 3 reads the files query 2 committed, so a late event still reaches
raw_events while its closed window leaves it out of the aggregates.

Each query checkpoints its offsets and state, and its file sink commits each
micro-batch once; a stopped query restarted on the same checkpoint resumes
after the last committed batch, neither losing nor repeating rows. Counters
and per-batch reports use ``foreachBatch`` writing one folder per batch id,
so a replayed batch overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.functions.avro import encode_event
from weir.functions.clock import add_seconds, floor_to
from weir.functions.parsing import clamp_window
from weir.operators import dedup, events, ingest, messages, metrics
from weir.schemas import AGGREGATIONS, DEAD_LETTERS, RAW_EVENTS
from weir.session import run_dir
from weir.sources import sinks
from weir.sources.tables import exists, read_table_stream, read_topic

WINDOW_SECONDS = 60
ALLOWANCE_SECONDS = 5
#: Ids are remembered for as long as a broker commonly keeps messages: copies that are
#: still there after a stop find them, and the state does not grow for ever.
REMEMBER_SECONDS = 72 * 3600
#: Rows of one source and day that one task writes in a micro-batch.
ROWS_PER_WRITER = 1_000_000
AVAILABLE_NOW = {"availableNow": True}


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- building blocks ------------------------------------------------------------


def decoded_topic_stream(
    spark: SparkSession, root: str | None, max_files_per_trigger: int | None = None, kafka_servers: str | None = None
) -> DataFrame:
    """The topic (of a broker, or landed under ``root``) as a stream, decoded; null messages are skipped."""
    raw = read_topic(
        spark, root, stream=True, kafka_servers=kafka_servers, max_files_per_trigger=max_files_per_trigger, landing_time=True
    )
    return messages.decode_messages(raw, keep=("timestamp", "landed_at"))


def dedup_stream(df: DataFrame, order: tuple[str, ...], remember_seconds: int = REMEMBER_SECONDS,
                 rows_per_writer: int = ROWS_PER_WRITER) -> DataFrame:
    """Keep the first copy of every id, in ``order``; adds the column ``writer`` for the sink.

    ``order`` begins with the time a row landed, so the copy that is kept does not
    depend on how the landed files are dealt to micro-batches, nor on stops.

    The watermark follows the clock of the run, not a time of the data: no row is
    ever late, whatever order partitions land in, and an id leaves the state once the
    clock has moved on by ``remember_seconds``. A copy landing later is kept again.
    """
    first = dedup.earliest_in_batch(df, order, ("source", "date"), rows_per_writer)
    clocked = first.withColumn("seen_at", F.current_timestamp()).withWatermark("seen_at", f"{remember_seconds} seconds")
    return clocked.dropDuplicatesWithinWatermark(["event_id"]).drop("seen_at")


def start_dead_letters(
    spark: SparkSession, root: str | None, out: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, kafka_servers: str | None = None, fmt: str = "parquet",
):
    """Start query 1: the topic's undecodable messages appended to ``<out>/dead_letters``.

    Each micro-batch's progress carries the ``decode`` counters (consumed and
    parse errors), readable from ``query.recentProgress`` while it runs.
    """
    decoded = decoded_topic_stream(spark, root, max_files_per_trigger, kafka_servers).observe(
        "decode",
        F.count_if(F.col("error_type").isNull()).alias("consumed"),
        F.count_if(F.col("error_type").isNotNull()).alias("parse_errors"),
    )
    letters = messages.dead_letters(decoded)
    return sinks.stream_table(
        letters, f"{out}/dead_letters", f"{out}/_checkpoints/dead_letters", ("original_topic",), fmt,
        trigger or AVAILABLE_NOW, gather=False,
    )


def _append_raw_events(df: DataFrame, order: tuple[str, ...], out: str, trigger: dict | None, fmt: str = "parquet",
                       **dedup_options):
    """Deduplicate timed events and append them to ``<out>/raw_events``."""
    rows = events.shape_raw_event_rows(df, keep=order).drop("ingested_at")
    kept = dedup_stream(rows, order, **dedup_options).observe("written", F.count(F.lit(1)).alias("written"))
    return sinks.stream_table(
        kept.withColumn("ingested_at", F.current_timestamp()).select(*RAW_EVENTS.fieldNames(), "writer"),
        f"{out}/raw_events", f"{out}/_checkpoints/raw_events", ("source", "date"), fmt, trigger or AVAILABLE_NOW,
        writer_col="writer",
    )


def start_raw_events_from_topic(
    spark: SparkSession, root: str | None, out: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, kafka_servers: str | None = None, fmt: str = "parquet", **dedup_options,
):
    """Start query 2 over the topic: decode, keep each id once, append raw_events.

    Of several copies the one that landed first is kept, then the one with the earliest
    broker time. ``dedup_options`` go to ``dedup_stream``. Each micro-batch's progress
    carries the ``written`` counter (kept events).
    """
    good = messages.good_events(decoded_topic_stream(spark, root, max_files_per_trigger, kafka_servers))
    timed = events.derive_event_time(good, "timestamp", "broker_time")
    return _append_raw_events(
        timed, ("landed_at", "broker_time", "topic", "partition", "offset"), out, trigger, fmt, **dedup_options)


def start_raw_events_from_landed(spark: SparkSession, root: str, out: str, trigger: dict | None = None, **dedup_options):
    """Start query 2 over landed events: keep each id once, in arrival order, append raw_events."""
    landed = read_table_stream(spark, root, "landed_events").withColumn("landed_at", F.col("_metadata.file_modification_time"))
    return _append_raw_events(
        events.derive_event_time(landed), ("landed_at", *dedup.ARRIVAL_ORDER), out, trigger, **dedup_options)


def raw_events_stream(spark: SparkSession, out: str, fmt: str = "parquet") -> DataFrame:
    """The stored raw_events as a stream (files committed by query 2)."""
    reader = spark.readStream.format(fmt)
    return (reader if fmt == "delta" else reader.schema(RAW_EVENTS)).load(f"{out}/raw_events")


def start_window_aggregations(
    spark: SparkSession, out: str, window_seconds: int = WINDOW_SECONDS,
    allowance_seconds: int = ALLOWANCE_SECONDS, trigger: dict | None = None, fmt: str = "parquet",
):
    """Closed windows of raw_events, each appended once after the watermark passes it."""
    window_seconds = clamp_window(window_seconds)
    raw = events.extract_metric(raw_events_stream(spark, out, fmt))
    w = F.window("timestamp", f"{window_seconds} seconds")
    agg = (
        raw.withWatermark("timestamp", f"{allowance_seconds} seconds")
        .groupBy("source", w.alias("w"))
        .agg(F.count(F.lit(1)).alias("event_count"), F.coalesce(F.sum("metric"), F.lit(0.0)).alias("metric_sum"))
    )
    rows = agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "source",
        "event_count",
        "metric_sum",
        (F.col("metric_sum") / F.col("event_count")).alias("metric_avg"),
        F.current_timestamp().alias("written_at"),
    )
    return sinks.stream_table(
        sinks.with_window_date(rows), f"{out}/aggregations", f"{out}/_checkpoints/aggregations",
        ("source", "window_date"), fmt, trigger or AVAILABLE_NOW,
    )


def _stored(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    return sinks.read_stored(spark, path, schema, fmt).select(*schema.fieldNames())


# --- queries ------------------------------------------------------------------------


def stream_dead_letters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the dead-letter stream to the end of the landed topic; return its table."""
    out = out or run_dir(spark, "stream_dead_letters")
    _run(start_dead_letters(spark, root, out))
    return _stored(spark, f"{out}/dead_letters", DEAD_LETTERS)


def stream_dedup_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the landed-events dedup stream to the end; return the raw_events table."""
    out = out or run_dir(spark, "stream_dedup_events")
    _run(start_raw_events_from_landed(spark, root, out))
    return _stored(spark, f"{out}/raw_events", RAW_EVENTS)


def stream_window_aggregations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """landed_events -> stream dedup -> raw_events -> closed 60 s windows (5 s allowance)."""
    out = out or run_dir(spark, "stream_window_aggregations")
    _run(start_raw_events_from_landed(spark, root, out))
    _run(start_window_aggregations(spark, out))
    return _stored(spark, f"{out}/aggregations", AGGREGATIONS)


def stream_ingest_events(
    spark: SparkSession, root: str, out: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, kafka_servers: str | None = None, fmt: str = "parquet",
) -> DataFrame:
    """The whole stream job over the topic; returns the raw_events table.

    ``kafka_servers`` reads the topic from a broker instead of the landed table;
    ``fmt`` is the format of the stored tables (``delta`` with its connector).

    With the default ``availableNow`` trigger each query processes what has
    landed and stops; rerunning on the same ``out`` resumes from the checkpoints.
    """
    out = out or run_dir(spark, "stream_ingest_events")
    _run(start_dead_letters(spark, root, out, trigger, max_files_per_trigger, kafka_servers, fmt))
    _run(start_raw_events_from_topic(spark, root, out, trigger, max_files_per_trigger, kafka_servers, fmt))
    _run(start_window_aggregations(spark, out, trigger=trigger, fmt=fmt))
    return _stored(spark, f"{out}/raw_events", RAW_EVENTS, fmt)


def start_ingest_queries(
    spark: SparkSession, root: str | None, out: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, kafka_servers: str | None = None, fmt: str = "parquet",
) -> list:
    """Start the three stream queries side by side for a continuously running job.

    Returns the started queries (dead letters, raw events, aggregations); the
    caller waits on them, e.g. with ``spark.streams.awaitAnyTermination()``.
    """
    letters = start_dead_letters(spark, root, out, trigger, max_files_per_trigger, kafka_servers, fmt)
    raw = start_raw_events_from_topic(spark, root, out, trigger, max_files_per_trigger, kafka_servers, fmt)
    # the window query reads what the raw-events query commits: let that
    # query commit what has landed so far before the reader starts
    raw.processAllAvailable()
    return [letters, raw, start_window_aggregations(spark, out, trigger=trigger, fmt=fmt)]


def _batch_totals(spark: SparkSession, path: str, cols: list[str]) -> DataFrame:
    """Per-topic sums of counters stored one folder per micro-batch."""
    if not exists(spark, path):
        return spark.createDataFrame([], "topic string, " + ", ".join(f"{c} bigint" for c in cols))
    df = spark.read.parquet(path)
    return df.groupBy("topic").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])


def _counting(stream: DataFrame, path: str, checkpoint: str, counters) -> None:
    """Run ``stream`` to the end, storing per-topic ``counters`` of each micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("topic").agg(*counters).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**AVAILABLE_NOW).start())


def stream_flow_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flow counters of the ingest stream, stored per micro-batch and summed.

    Three streams over the topic, each with its own checkpoint: raw message
    counts, decode outcomes, and events kept by the stream's dedup.
    """
    out = out or run_dir(spark, "stream_flow_counts")
    raw = read_table_stream(spark, root, "topic_messages")
    _counting(
        raw, f"{out}/message_counts", f"{out}/_checkpoints/messages",
        [F.count(F.lit(1)).alias("messages"), F.count_if(F.col("value").isNull()).alias("null_messages")],
    )
    dec = messages.decode_messages(raw.where(F.col("value").isNotNull()), keep=("timestamp",))
    _counting(
        dec, f"{out}/decode_counts", f"{out}/_checkpoints/decode",
        [F.count_if(F.col("error_type").isNull()).alias("consumed"), F.count_if(F.col("error_type").isNotNull()).alias("parse_errors")],
    )
    good = messages.good_events(dec)
    _counting(
        good.select("event_id", "topic").dropDuplicates(["event_id"]), f"{out}/written_counts", f"{out}/_checkpoints/written",
        [F.count(F.lit(1)).alias("written")],
    )
    m = _batch_totals(spark, f"{out}/message_counts", ["messages", "null_messages"])
    d = _batch_totals(spark, f"{out}/decode_counts", ["consumed", "parse_errors"])
    w = _batch_totals(spark, f"{out}/written_counts", ["written"])
    res = m.join(d, "topic", "left").join(w, "topic", "left")
    return res.select(
        "topic", "messages", "null_messages",
        F.coalesce("consumed", F.lit(0)).cast("bigint").alias("consumed"),
        F.coalesce("parse_errors", F.lit(0)).cast("bigint").alias("parse_errors"),
        F.coalesce("parse_errors", F.lit(0)).cast("bigint").alias("dead_letters"),
        F.coalesce("written", F.lit(0)).cast("bigint").alias("written"),
    )


def _publish_stream(envelopes: DataFrame, keys: list[str], out: str) -> DataFrame:
    good = envelopes.where(messages.publishable()).select(*keys, "topic", "event_id", "source", "timestamp", "payload", encode_event().alias("value"))
    schema = good.schema
    _run(sinks.stream_table(good, f"{out}/messages", f"{out}/_checkpoints/messages", ("topic",), gather=False))
    return _stored(good.sparkSession, f"{out}/messages", schema)


def stream_socket_to_topic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Socket frames as they land -> one event per distinct frame -> websocket messages.

    Repeated frames (same frame_id) are dropped however late they land; the
    state holds every distinct frame id.
    """
    out = out or run_dir(spark, "stream_socket_to_topic")
    frames = read_table_stream(spark, root, "socket_frames").dropDuplicates(["frame_id"])
    points = ingest.socket_data_points(frames, keep=("received_at",), distinct=False).select(
        F.lit("websocket").alias("origin"), F.col("frame_id").alias("id"), F.lit(0).alias("position"),
        F.col("received_at").alias("landed_at"), "point_json",
    )
    envelopes = ingest.build_envelopes(ingest.stringify(points)).withColumnRenamed("id", "frame_id")
    return _publish_stream(envelopes, ["frame_id"], out).select(
        "frame_id", "topic", "event_id", "source", "timestamp", "payload", "value"
    )


def stream_rest_to_topic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """REST poll bodies as they land -> data points -> rest_api messages.

    A second query stores the polls that give no data points.
    """
    out = out or run_dir(spark, "stream_rest_to_topic")
    responses = read_table_stream(spark, root, "rest_responses")
    _run(sinks.stream_table(
        ingest.quarantined_responses(responses), f"{out}/quarantined_responses", f"{out}/_checkpoints/quarantined"
    ))
    points = ingest.rest_data_points(responses, keep=("fetched_at",)).select(
        F.lit("rest_api").alias("origin"), F.col("response_id").alias("id"), "position",
        F.col("fetched_at").alias("landed_at"), "point_json",
    )
    envelopes = ingest.build_envelopes(ingest.stringify(points)).withColumnRenamed("id", "response_id")
    return _publish_stream(envelopes, ["response_id", "position"], out).select(
        "response_id", "position", "topic", "event_id", "source", "timestamp", "payload", "value"
    )


def _high_water_before(spark: SparkSession, path: str, batch_id: int):
    """Newest event time of all batches before ``batch_id`` (None before the first).

    Each batch stores the running maximum, so normally only the previous
    batch's one-row folder is read; a gap in batch ids falls back to a scan.
    """
    previous = f"{path}/batch_id={batch_id - 1}"
    if batch_id > 0 and exists(spark, previous):
        return spark.read.parquet(previous).first()["max_event_time"]
    if not exists(spark, path):
        return None
    earlier = spark.read.parquet(path).where(F.col("batch_id") < batch_id)
    return earlier.agg(F.max("max_event_time")).first()[0]


LATE_EVENTS_SCHEMA = (
    "event_id string, source string, event_time timestamp, window_end timestamp, watermark timestamp, "
    "payload map<string,string>, batch_id int"
)


def stream_late_events(
    spark: SparkSession, root: str, out: str | None = None, window_seconds: int = WINDOW_SECONDS,
    allowance_seconds: int = ALLOWANCE_SECONDS,
) -> DataFrame:
    """Side stream of raw events whose window had closed before their micro-batch.

    The aggregate query's watermark is the newest event time of earlier
    batches minus the allowance; the same high-water mark is kept here per
    batch, so a row is late exactly when that query leaves it out. A replayed
    batch reads the same earlier mark and overwrites its own output.
    """
    out = out or run_dir(spark, "stream_late_events")
    _run(start_raw_events_from_landed(spark, root, out))
    raw = raw_events_stream(spark, out)
    marks = f"{out}/high_water"

    def flag_batch(batch: DataFrame, batch_id: int) -> None:
        prior = _high_water_before(spark, marks, batch_id)
        window_end = add_seconds(floor_to(F.col("timestamp"), window_seconds), window_seconds)
        watermark = F.lit(prior).cast("timestamp") - F.expr(f"INTERVAL {allowance_seconds} SECONDS")
        flagged = batch.withColumn("window_end", window_end).withColumn("watermark", watermark)
        late = flagged.where(F.col("window_end") <= F.col("watermark")).select(
            "event_id", "source", F.col("timestamp").alias("event_time"), "window_end", "watermark", "payload"
        )
        late.write.mode("overwrite").parquet(f"{out}/late_events/batch_id={batch_id}")
        running = batch.agg(F.greatest(F.max("timestamp"), F.lit(prior).cast("timestamp")).alias("max_event_time"))
        running.write.mode("overwrite").parquet(f"{marks}/batch_id={batch_id}")

    q = raw.writeStream.foreachBatch(flag_batch).option("checkpointLocation", f"{out}/_checkpoints/late")
    _run(q.trigger(**AVAILABLE_NOW).start())
    if not exists(spark, f"{out}/late_events"):
        return spark.createDataFrame([], LATE_EVENTS_SCHEMA)
    return spark.read.parquet(f"{out}/late_events")


def stream_processing_lag(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per micro-batch and source: the largest lag between event time and write time."""
    out = out or run_dir(spark, "stream_processing_lag")
    _run(start_raw_events_from_landed(spark, root, out))
    raw = raw_events_stream(spark, out)

    def report(batch: DataFrame, batch_id: int) -> None:
        timed = batch.withColumn("written_at", F.current_timestamp())
        lags = metrics.lag_by_source(timed, "timestamp", "written_at").withColumn("written_at", F.current_timestamp())
        lags.write.mode("overwrite").parquet(f"{out}/lag/batch_id={batch_id}")

    q = raw.writeStream.foreachBatch(report).option("checkpointLocation", f"{out}/_checkpoints/lag").trigger(**AVAILABLE_NOW).start()
    _run(q)
    return spark.read.parquet(f"{out}/lag").select(
        "batch_id", "source", "events", "max_lag_ms", "worst_event_id", "mean_lag_ms", "written_at"
    )

