"""Tables for SQL users and dashboards, and jobs that audit and correct the aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weir.functions.clock import MICROS_PER_SECOND, utc_date, utc_hour
from weir.functions.pyjson import json_source
from weir.operators import dedup, events, lateness, messages, star, windows
from weir.plans import jobs
from weir.plans.landed import POSITION, landed, timed
from weir.schemas import AGGREGATIONS
from weir.session import run_dir
from weir.sources import sinks
from weir.sources.tables import exists, read_table

HOUR_US = 3600 * MICROS_PER_SECOND


def build_star_schema(spark: SparkSession, root: str, out: str | None = None, memory_seconds: int = 120,
                      hashed=star.member_hash) -> DataFrame:
    """Stored events as a fact table of readings with source, sensor and date dimensions.

    Writes ``facts`` (by date), ``source_dim``, ``sensor_dim`` and ``date_dim`` under
    ``out`` and fails if a key is not unique or has no dimension row. Returns the facts.
    A missing sensor is a member of its own.
    """
    out = out or run_dir(spark, "build_star_schema")
    rows = timed(landed(spark, root)).select(
        *POSITION, "received_at", "event_id", "source", F.try_element_at("payload", F.lit("sensor")).alias("sensor"),
        "event_time", "metric")
    kept = sinks.stage(dedup.dedup_with_expiry(rows, memory_seconds), f"{out}/staging/kept")
    kept = kept.withColumn("date_key", F.date_format(utc_date(F.col("event_time")), "yyyyMMdd").cast("int"))
    members = {}
    for name in ("source", "sensor"):
        members[name] = star.dimension(kept, name, f"{name}_key", f"{out}/staging/{name}_keys", hashed)
        kept = star.with_key(kept, members[name], name, f"{name}_key", hashed)
        sinks.write_table(members[name].drop("turn"), f"{out}/{name}_dim")
    facts = kept.select(*POSITION, "event_id", "source_key", "sensor_key", "date_key", "event_time", "metric")
    facts = sinks.stage(facts, f"{out}/staging/facts")
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    members["date"] = facts.select("date_key").distinct().select(
        "date_key", day.alias("date"), F.year(day).alias("year"), F.month(day).alias("month"), F.day(day).alias("day"),
        F.weekday(day).alias("weekday"))
    sinks.write_table(members["date"], f"{out}/date_dim")
    for name, table in members.items():
        star.check_keys(facts, table, f"{name}_key")
    sinks.write_table(facts, f"{out}/facts", partition_by=("date_key",))
    return facts


def _differ(a: str, b: str, tolerance: float):
    """Whether two sums differ: by more than ``tolerance`` of the larger one, or in being NaN or infinite."""
    finite = lambda c: ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    close = finite(a) & finite(b) & (F.abs(F.col(a) - F.col(b)) <= tolerance * F.greatest(F.abs(a), F.abs(b)))
    return ~((F.col(a) == F.col(b)) | close)  # in Spark, NaN equals NaN


def compare_aggregates(stored: DataFrame, actual: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """The windows on which two tables of aggregates disagree, with how: missing, extra, count or sum."""
    keys = ["source", "window_start", "window_end"]
    side = lambda df, name: df.select(
        *keys, F.col("event_count").alias(f"{name}_count"), F.col("metric_sum").alias(f"{name}_sum"))
    both = side(stored, "stored").join(side(actual, "actual"), keys, "full_outer")
    status = (
        F.when(F.col("stored_count").isNull(), "missing")
        .when(F.col("actual_count").isNull(), "extra")
        .when(F.col("stored_count") != F.col("actual_count"), "count")
        .when(_differ("stored_sum", "actual_sum", tolerance), "sum")
    )
    return both.withColumn("status", status).where("status IS NOT NULL").select(
        *keys, "status", "stored_count", "actual_count", "stored_sum", "actual_sum")


def reconcile_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Every source and window on which the stored partials disagree with the events themselves."""
    stored = windows.merge_partials(read_table(spark, root, "window_partials"))
    return compare_aggregates(stored, jobs.aggregate_not_late(jobs.kept_metrics(spark, root)))


def hourly_trends(aggregates: DataFrame) -> DataFrame:
    """Each source's hourly figures beside its previous hour's average and that of 24 clock hours.

    An hour without events has no row and adds nothing. The frame of 24 hours is summed
    afresh for every row, so a NaN hour leaves no trace once it has left the frame.
    """
    hourly = aggregates.groupBy("source", utc_hour(F.col("window_start")).alias("hour")).agg(
        F.sum("event_count").alias("event_count"), F.sum("metric_sum").alias("metric_sum"))
    average = lambda total, count: F.coalesce(F.try_divide(total, count), F.lit(0.0))
    hourly = hourly.withColumn("metric_avg", average(F.col("metric_sum"), F.col("event_count")))
    by_source = Window.partitionBy("source")
    day = by_source.orderBy(F.floor(F.unix_micros("hour") / HOUR_US)).rangeBetween(-23, 0)
    return hourly.select(
        "source", "hour", "event_count", "metric_sum", "metric_avg",
        F.lag("metric_avg").over(by_source.orderBy("hour")).alias("previous_avg"),
        average(F.sum("metric_sum").over(day), F.sum("event_count").over(day)).alias("avg_24h"),
    )


def hourly_source_trends(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly trends of the stored window partials, written as the table ``trends``."""
    out = out or run_dir(spark, "hourly_source_trends")
    return sinks.stage(hourly_trends(windows.merge_partials(read_table(spark, root, "window_partials"))), f"{out}/trends")


def hourly_source_health(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals, copies, fallback times, late events and dead letters per source and hour of arrival.

    Each figure comes from its own rows; all are summed in one aggregation. A dead
    letter counts for the source that its bytes name, or for the null source.
    """
    counts = ("arrivals", "copies", "fallback_times", "late_events", "dead_letters")

    def counted(df: DataFrame, **figures) -> DataFrame:
        figures = {c: F.lit(0) for c in counts} | figures
        return df.select(
            "source", utc_hour(F.col("received_at")).alias("hour"), *[figures[c].cast("bigint").alias(c) for c in counts])

    rows = events.derive_event_time(landed(spark, root)).select(*POSITION, "event_id", "source", "received_at", "event_time", "parsed")
    flagged = lateness.mark_late(rows.drop("parsed"))
    # The first arrival of an id is always kept, so the kept rows tell copies and late events.
    kept = dedup.dedup_with_expiry(
        flagged.select(*POSITION, "event_id", "source", "received_at", "late"), 120, arrivals=rows, first_col="first")
    letters = read_table(spark, root, "landed_dead_letters").select(F.col("raw_bytes").alias("value"), "received_at")
    read = messages.decode_messages(letters.withColumn("value", F.coalesce("value", F.lit(b""))), keep=("received_at",))
    unread = F.when(F.col("error_type").isNotNull(), F.col("value"))
    named = read.withColumn("source", F.coalesce("source", json_source(unread)))
    every = counted(rows, arrivals=F.lit(1), copies=F.lit(1), fallback_times=~F.col("parsed"))
    kept = counted(kept, copies=-F.col("first").cast("int"), late_events=F.col("late"))
    for more in (kept, counted(named, dead_letters=F.lit(1))):
        every = every.unionByName(more)
    return every.groupBy("source", "hour").agg(*[F.sum(c).alias(c) for c in counts])


def late_event_corrections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add late events to the aggregates that left them out.

    ``<out>/aggregations`` is created first if it isn't there. Only partitions with
    corrected windows are written again, and other windows in them keep their stored
    row. Both figures come from the events, so a rerun adds nothing twice.
    """
    out = out or run_dir(spark, "late_event_corrections")
    # Late events and the others of a window are summed apart, in one pass over the events.
    summed = windows.window_aggregate(jobs.kept_metrics(spark, root), keys=("source", "late"))
    summed = sinks.stage(summed, f"{run_dir(spark, 'late_events')}/summed")
    path = f"{out}/aggregations"
    if not exists(spark, path):
        on_time = windows.aggregation_rows(summed.where("NOT late"))
        sinks.write_table(sinks.with_window_date(on_time), path, partition_by=("source", "window_date"))
    keys = ["source", "window_start", "window_end"]
    old = summed.where("NOT late").select(
        *keys, F.col("event_count").alias("old_count"), F.col("metric_sum").alias("old_sum"))
    late = summed.where("late").select(
        *keys, F.col("event_count").alias("late_events"), F.col("metric_sum").alias("late_sum"))
    figures = late.join(old, keys, "left").select(
        *keys, "late_events", F.coalesce("old_count", F.lit(0)).cast("bigint").alias("old_count"),
        F.coalesce("old_sum", F.lit(0.0)).alias("old_sum"),
        (F.col("late_events") + F.coalesce("old_count", F.lit(0))).alias("event_count"),
        (F.coalesce("old_sum", F.lit(0.0)) + F.col("late_sum")).alias("metric_sum"))
    fixed = sinks.stage(
        figures.withColumn("metric_avg", F.col("metric_sum") / F.col("event_count")), f"{run_dir(spark, 'late_events')}/fixed")
    stored = sinks.read_stored(spark, path, jobs.AGGREGATIONS_STORED)
    changed = sinks.with_window_date(windows.aggregation_rows(fixed))
    others = stored.join(changed.select("source", "window_date").distinct(), ["source", "window_date"], "left_semi").join(
        fixed, keys, "left_anti")
    rows = sinks.stage(changed.unionByName(others), f"{run_dir(spark, 'late_events')}/partitions")
    sinks.write_table(rows.select(*AGGREGATIONS.fieldNames(), "window_date"), path, partition_by=("source", "window_date"),
                      replace_written_partitions=True)
    return fixed


def reading_outliers_job(spark: SparkSession, root: str, k: float = 3.0, out: str | None = None) -> DataFrame:
    """Readings further than ``k`` quartile ranges outside their sensor's quartiles of that day, as alerts.

    Only finite metrics of first arrivals take part; a missing sensor is one of its own.
    The alerts are stored by ``source``.
    """
    out = out or run_dir(spark, "reading_outliers_job")
    rows = timed(landed(spark, root)).select(
        *POSITION, "received_at", "event_id", "source", F.try_element_at("payload", F.lit("sensor")).alias("sensor"),
        "event_time", "metric")
    finite = F.col("metric").isNotNull() & ~F.isnan("metric") & (F.abs("metric") != F.lit(float("inf")))
    rows = dedup.first_arrival(rows).where(finite).withColumn("day", utc_date(F.col("event_time")))
    rows = sinks.stage(rows, f"{out}/staging/readings")
    quartile = lambda q: F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY metric)")
    bounds = rows.groupBy("source", "sensor", "day").agg(quartile(0.25).alias("q1"), quartile(0.75).alias("q3")).select(
        F.col("source").alias("_source"), F.col("sensor").alias("_sensor"), F.col("day").alias("_day"),
        (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower"), (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper"))
    same = (F.col("source") == F.col("_source")) & F.col("sensor").eqNullSafe(F.col("_sensor")) & (F.col("day") == F.col("_day"))
    far = rows.join(bounds, same).where((F.col("metric") < F.col("lower")) | (F.col("metric") > F.col("upper")))
    return sinks.stage(
        far.select(*POSITION, "event_id", "source", "sensor", "event_time", "metric", "lower", "upper"), f"{out}/alerts")
