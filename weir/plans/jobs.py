"""Batch jobs that write the pipeline's tables, and SQL over the stored tables.

Outputs go under ``out`` (by default a fresh folder under the cluster's shared
folder). Writes use dynamic partition overwrite, so rerunning a job over the
same input replaces its partitions instead of adding rows. Decoded messages
are landed once in a staging table and every output reads from there, which
also cuts the lineage before the dedup and window stages.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weir.functions.clock import utc_date_text
from weir.functions.parsing import clamp_window
from weir.operators import dedup, events, lateness, messages, windows
from weir.plans import landed as landed_queries
from weir.plans.landed import MEMORY_EXTRA_SECONDS, landed
from weir.plans.topic import flow_counts_from
from weir.schemas import AGGREGATIONS, DEAD_LETTERS, RAW_EVENTS
from weir.session import run_dir
from weir.sources import sinks
from weir.sources.tables import exists, read_table, read_topic

WINDOW_SECONDS = 60
ALLOWANCE_SECONDS = 5
# Default date range of range-bound jobs: all dates.
DEFAULT_FIRST_DATE = "0001-01-01"
DEFAULT_LAST_DATE = "9999-12-31"

RAW_EVENTS_STORED = RAW_EVENTS
AGGREGATIONS_STORED = T.StructType(AGGREGATIONS.fields + [T.StructField("window_date", T.StringType())])


def _store_raw_events(
    rows: DataFrame, out: str, replace_written_partitions: bool = False, fmt: str = "parquet"
) -> None:
    sinks.write_table(
        rows.select(*RAW_EVENTS.fieldNames()), f"{out}/raw_events", partition_by=("source", "date"), fmt=fmt,
        replace_written_partitions=replace_written_partitions,
    )


# Folder layouts of the aggregations table. By source and window date (the
# default) keeps a few hundred rows per folder; by source and window start
# gives every aggregate row its own folder, for readers that expect that.
AGGREGATION_LAYOUTS = {
    "daily": ("source", "window_date"),
    "per_window": ("source", "window_start"),
}


def _store_aggregations(
    rows: DataFrame, out: str, replace_written_partitions: bool = False, layout: str = "daily",
    fmt: str = "parquet",
) -> DataFrame:
    """Write the aggregations table in ``layout``; return the rows written.

    The rows are staged once in a few files first: the partitioned table has a
    file per source and day, which is the layout readers prune on but a slow
    way to hand the same rows back to the caller.
    """
    staged = sinks.stage(sinks.with_window_date(rows), f"{out}/staging/aggregations")
    sinks.write_table(
        staged, f"{out}/aggregations", partition_by=AGGREGATION_LAYOUTS[layout], fmt=fmt,
        replace_written_partitions=replace_written_partitions,
    )
    return staged.select(*AGGREGATIONS.fieldNames())


def aggregate_not_late(events_df: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Window aggregates of events whose window was still open when they arrived (not marked ``late``)."""
    on_time = events_df.where(~F.col("late"))
    return windows.aggregation_rows(windows.window_aggregate(on_time, window_seconds))


def batch_ingest_events(
    spark: SparkSession, root: str, out: str | None = None, window_seconds: int = WINDOW_SECONDS,
    allowance_seconds: int = ALLOWANCE_SECONDS, layout: str = "daily", kafka_servers: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Topic -> dead letters, raw_events (by source, date), aggregations (by source, window date).

    Arrival order is broker time then position; event time falls back to
    broker time. Returns the stored aggregations. ``kafka_servers`` reads the
    topic from a broker; ``fmt`` is the format of the three tables (``delta``).
    """
    out = out or run_dir(spark, "batch_ingest_events")
    window_seconds = clamp_window(window_seconds)
    staged = _ingest(spark, root, out, window_seconds, allowance_seconds, kafka_servers, fmt)
    _store_raw_events(events.shape_raw_event_rows(staged), out, fmt=fmt)
    aggs = aggregate_not_late(staged, window_seconds)
    return _store_aggregations(aggs, out, layout=layout, fmt=fmt)


def _ingest(
    spark: SparkSession, root: str, out: str, window_seconds: int, allowance_seconds: int,
    kafka_servers: str | None = None, fmt: str = "parquet",
) -> DataFrame:
    """Shared front of the topic jobs: decoded, kept events with time, metric and ``late``."""
    raw = read_topic(spark, root, kafka_servers=kafka_servers, tombstones=True)
    decoded = messages.decode_messages(raw, keep=("timestamp",))
    # only dead letters need the original bytes downstream; good rows drop them
    decoded = decoded.withColumn("value", F.when(F.col("error_type").isNotNull(), F.col("value")))
    decoded = sinks.stage(decoded, f"{out}/staging/decoded")
    sinks.write_table(messages.dead_letters(decoded), f"{out}/dead_letters", partition_by=("original_topic",), fmt=fmt)
    good = messages.good_events(decoded)
    good = events.extract_metric(events.derive_event_time(good, "timestamp", "broker_time"))
    order = ("broker_time", "topic", "partition", "offset")
    marked = lateness.mark_late(good, window_seconds, allowance_seconds, order=order)
    kept = dedup.dedup_with_expiry(marked, window_seconds + MEMORY_EXTRA_SECONDS, order=order, arrivals=good)
    kept = sinks.stage(kept.drop("value", "error_type", "error_message", "version"), f"{out}/staging/kept")
    sinks.write_table(flow_counts_from(raw, decoded, kept), f"{out}/flow_counts")
    return kept


def raw_events_job(spark: SparkSession, root: str, out: str | None = None, memory_seconds: int = 120) -> DataFrame:
    """landed_events -> 120 s expiry dedup -> raw_events rows, stored by source and date."""
    out = out or run_dir(spark, "raw_events_job")
    df = events.derive_event_time(landed(spark, root)).drop("timestamp", "parsed")
    kept = dedup.dedup_with_expiry(df, memory_seconds)
    rows = events.shape_raw_event_rows(kept, keep=("topic", "partition", "offset"))
    rows = sinks.stage(rows, f"{out}/staging/raw_rows")
    _store_raw_events(rows, out)
    return rows.select(*RAW_EVENTS.fieldNames(), "offset", "partition", "topic")


def aggregations_job(
    spark: SparkSession, root: str, out: str | None = None, window_seconds: int = WINDOW_SECONDS,
    allowance_seconds: int = ALLOWANCE_SECONDS, layout: str = "daily",
) -> DataFrame:
    """landed_events -> dedup (window + 60 s) -> on-time events -> stored aggregations."""
    out = out or run_dir(spark, "aggregations_job")
    w = clamp_window(window_seconds)
    return _store_aggregations(aggregate_not_late(kept_metrics(spark, root, w, allowance_seconds), w), out, layout=layout)


def kept_metrics(
    spark: SparkSession, root: str, window_seconds: int = WINDOW_SECONDS, allowance_seconds: int = ALLOWANCE_SECONDS
) -> DataFrame:
    """Landed events after dedup (window + 60 s), with time, metric and whether they were ``late``."""
    df = events.extract_metric(events.derive_event_time(landed(spark, root)))
    df = df.select("event_id", "source", "event_time", "metric", *lateness.ARRIVAL_ORDER)
    return dedup.dedup_with_expiry(
        lateness.mark_late(df, window_seconds, allowance_seconds), window_seconds + MEMORY_EXTRA_SECONDS, arrivals=df)


def dead_letters_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every undecodable message to the dead-letter table; parse errors counted per topic."""
    out = out or run_dir(spark, "dead_letters_job")
    decoded = messages.decode_messages(read_table(spark, root, "topic_messages"))
    letters = messages.dead_letters(decoded)
    sinks.write_table(letters, f"{out}/dead_letters", partition_by=("original_topic",))
    stored = sinks.read_stored(spark, f"{out}/dead_letters", DEAD_LETTERS).select(*DEAD_LETTERS.fieldNames())
    counts = stored.groupBy("original_topic").agg(F.count(F.lit(1)).alias("parse_errors"))
    sinks.write_table(counts, f"{out}/parse_errors")
    return stored


def backfill_date_range(
    spark: SparkSession, root: str, first_date: str = DEFAULT_FIRST_DATE, last_date: str = DEFAULT_LAST_DATE,
    out: str | None = None, window_seconds: int = WINDOW_SECONDS, allowance_seconds: int = ALLOWANCE_SECONDS,
) -> DataFrame:
    """Rebuild raw_events and aggregations for dates first..last from the whole topic.

    Dedup and lateness need all earlier arrivals, so the pipeline runs over the
    whole topic; only partitions of the range are written (dynamic overwrite),
    so other dates stay untouched and a second run leaves the same tables. Stored
    partitions of the range that no event falls into any more are emptied.
    """
    out = out or run_dir(spark, "backfill_date_range")
    window_seconds = clamp_window(window_seconds)
    staged = _ingest(spark, root, f"{out}/work", window_seconds, allowance_seconds)
    raw_rows = events.shape_raw_event_rows(staged).where(F.col("date").between(first_date, last_date))
    if exists(spark, f"{out}/raw_events"):
        sinks.empty_partitions(raw_rows, f"{out}/raw_events", RAW_EVENTS_STORED, ("source", "date"),
                               F.col("date").between(first_date, last_date))
    _store_raw_events(raw_rows, out, replace_written_partitions=True)
    aggs = aggregate_not_late(staged, window_seconds)
    aggs = aggs.where(utc_date_text(F.col("window_start")).between(first_date, last_date))
    if exists(spark, f"{out}/aggregations"):
        sinks.empty_partitions(sinks.with_window_date(aggs), f"{out}/aggregations", AGGREGATIONS_STORED,
                               ("source", "window_date"), F.col("window_date").between(first_date, last_date))
    stored = _store_aggregations(aggs, out, replace_written_partitions=True)
    return stored.where(utc_date_text(F.col("window_start")).between(first_date, last_date))


# --- SQL over stored tables -------------------------------------------------------

DAILY_SOURCE_SUMMARY_SQL = """
SELECT source, CAST(window_date AS DATE) AS date, COUNT(*) AS windows,
       SUM(event_count) AS event_count, SUM(metric_sum) AS metric_sum,
       SUM(metric_sum) / SUM(event_count) AS metric_avg
FROM aggregations
WHERE window_date BETWEEN :first_date AND :last_date
GROUP BY source, window_date
"""

RAW_EVENTS_BY_DATE_SQL = """
SELECT source, date, COUNT(*) AS events, COUNT(DISTINCT event_id) AS distinct_ids,
       MIN(timestamp) AS first_time, MAX(timestamp) AS last_time
FROM raw_events
WHERE date BETWEEN :first_date AND :last_date
GROUP BY source, date
"""


def merge_window_partials(spark: SparkSession, root: str) -> DataFrame:
    """Stored window partials merged into one row per source and window."""
    return windows.merge_partials(read_table(spark, root, "window_partials"))


def rollup_partials_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Stored minute partials rolled up to hours per source."""
    return windows.rollup_hourly(read_table(spark, root, "window_partials"))


def sql_daily_source_summary(
    spark: SparkSession, root: str, first_date: str = DEFAULT_FIRST_DATE, last_date: str = DEFAULT_LAST_DATE,
    out: str | None = None,
) -> DataFrame:
    """Store merged partials as the aggregations table, then query a date range in SQL.

    The table is partitioned by source and window date; the date filter is a
    partition filter, so only the range's folders are listed and read.
    """
    out = out or run_dir(spark, "sql_daily_source_summary")
    merged = windows.merge_partials(read_table(spark, root, "window_partials"))
    rows = merged.withColumnRenamed("last_written", "written_at").select(*AGGREGATIONS.fieldNames())
    _store_aggregations(rows, out)
    sinks.read_stored(spark, f"{out}/aggregations", AGGREGATIONS_STORED).createOrReplaceTempView("aggregations")
    return spark.sql(DAILY_SOURCE_SUMMARY_SQL, args={"first_date": first_date, "last_date": last_date})


def sql_raw_events_by_date(
    spark: SparkSession, root: str, first_date: str = DEFAULT_FIRST_DATE, last_date: str = DEFAULT_LAST_DATE,
    out: str | None = None,
) -> DataFrame:
    """Store raw_events (120 s dedup) by source and date, then query a date range in SQL."""
    out = out or run_dir(spark, "sql_raw_events_by_date")
    raw_events_job(spark, root, out)
    sinks.read_stored(spark, f"{out}/raw_events", RAW_EVENTS_STORED).createOrReplaceTempView("raw_events")
    return spark.sql(RAW_EVENTS_BY_DATE_SQL, args={"first_date": first_date, "last_date": last_date})


# --- reference SQL (DuckDB, tables as views, time zone UTC) -------------------------

MERGE_WINDOW_PARTIALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM window_partials)
SELECT window_start, window_end, source, sum(event_count) AS event_count, sum(metric_sum) AS metric_sum,
       sum(metric_sum) / sum(event_count) AS metric_avg, count(*) AS partials, max(written_at) AS last_written
FROM d GROUP BY window_start, window_end, source
"""

ROLLUP_PARTIALS_HOURLY_SQL = """
WITH d AS (SELECT DISTINCT * FROM window_partials)
SELECT source, time_bucket(INTERVAL 1 HOUR, window_start) AS hour, count(DISTINCT window_start) AS windows,
       sum(event_count) AS event_count, sum(metric_sum) AS metric_sum, sum(metric_sum) / sum(event_count) AS metric_avg
FROM d GROUP BY 1, 2
"""

SQL_DAILY_SOURCE_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM window_partials),
m AS (SELECT window_start, source, sum(event_count) AS event_count, sum(metric_sum) AS metric_sum
      FROM d GROUP BY window_start, window_end, source)
SELECT source, CAST(window_start AS DATE) AS date, count(*) AS windows, sum(event_count) AS event_count,
       sum(metric_sum) AS metric_sum, sum(metric_sum) / sum(event_count) AS metric_avg
FROM m WHERE CAST(window_start AS DATE) BETWEEN DATE '{DEFAULT_FIRST_DATE}' AND DATE '{DEFAULT_LAST_DATE}'
GROUP BY 1, 2
"""

RAW_EVENTS_JOB_SQL = f"""
WITH RECURSIVE {landed_queries._KEPT_ARRIVALS_SQL}
SELECT event_id, source, make_timestamp({landed_queries._event_time_us_sql('"timestamp"', 'received_at')}) AS "timestamp",
       strftime(make_timestamp({landed_queries._event_time_us_sql('"timestamp"', 'received_at')}), '%Y-%m-%d') AS date,
       payload, "offset", "partition", topic
FROM kept
"""

AGGREGATIONS_JOB_SQL = f"""
WITH RECURSIVE {landed_queries._KEPT_ARRIVALS_SQL},
timed AS (
  SELECT topic, "partition", "offset", {landed_queries._event_time_us_sql('"timestamp"', 'received_at')} AS et_us,
         max({landed_queries._event_time_us_sql('"timestamp"', 'received_at')}) OVER (
           ORDER BY received_at, topic, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
         ) AS prior_us
  FROM landed_events
),
on_time AS (
  SELECT k.source, t.et_us, {landed_queries._java_double_sql("k.payload['value']")} AS metric
  FROM kept k JOIN timed t USING (topic, "partition", "offset")
  WHERE NOT coalesce(t.prior_us >= (t.et_us // 60000000) * 60000000 + 65000000, false)
)
SELECT make_timestamp((et_us // 60000000) * 60000000) AS window_start,
       make_timestamp((et_us // 60000000) * 60000000 + 60000000) AS window_end,
       source, count(*) AS event_count, coalesce(sum(metric), 0.0) AS metric_sum,
       coalesce(sum(metric), 0.0) / count(*) AS metric_avg
FROM on_time GROUP BY 1, 2, 3
"""

SQL_RAW_EVENTS_BY_DATE_SQL = f"""
WITH RECURSIVE {landed_queries._KEPT_ARRIVALS_SQL},
rows AS (
  SELECT source, event_id, {landed_queries._event_time_us_sql('"timestamp"', 'received_at')} AS et_us FROM kept
)
SELECT source, strftime(make_timestamp(et_us), '%Y-%m-%d') AS date, count(*) AS events,
       count(DISTINCT event_id) AS distinct_ids, make_timestamp(min(et_us)) AS first_time,
       make_timestamp(max(et_us)) AS last_time
FROM rows
WHERE strftime(make_timestamp(et_us), '%Y-%m-%d') BETWEEN '{DEFAULT_FIRST_DATE}' AND '{DEFAULT_LAST_DATE}'
GROUP BY 1, 2
"""
