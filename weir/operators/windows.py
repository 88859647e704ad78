"""Tumbling-window aggregates and merging of stored partials.

Count, sum and average per key and epoch-aligned window. The average divides
the metric sum by *all* events of the window, including those whose value is
missing or not a number; a window without any number has sum and average 0.0.
Aggregates are hash aggregates with map-side partial aggregation, so a source
that carries a large share of events is pre-reduced in every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weir.functions.clock import add_seconds, floor_to, utc_hour


def window_aggregate(
    events: DataFrame,
    window_seconds: int = 60,
    keys: Sequence[str] = ("source",),
    time_col: str = "event_time",
    metric_col: str = "metric",
) -> DataFrame:
    """One row per key and window with at least one event."""
    start = floor_to(F.col(time_col), window_seconds)
    grouped = events.groupBy(*keys, start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.coalesce(F.sum(metric_col), F.lit(0.0)).alias("metric_sum"),
    )
    return grouped.select(
        "window_start",
        add_seconds(F.col("window_start"), window_seconds).alias("window_end"),
        *keys,
        "event_count",
        "metric_sum",
        (F.col("metric_sum") / F.col("event_count")).alias("metric_avg"),
    )


def aggregation_rows(aggregates: DataFrame) -> DataFrame:
    """Rows of the aggregations table: seven columns in a fixed order."""
    return aggregates.select(
        "window_start",
        "window_end",
        "source",
        "event_count",
        "metric_sum",
        "metric_avg",
        F.current_timestamp().alias("written_at"),
    )


def distinct_partials(partials: DataFrame) -> DataFrame:
    """Drop exact repeats of stored partials (retried appends).

    The map-free columns make ``dropDuplicates`` an ordinary aggregate.
    """
    return partials.dropDuplicates()


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates per source and window; recompute the average."""
    merged = distinct_partials(partials).groupBy("source", "window_start", "window_end").agg(
        F.sum("event_count").alias("event_count"),
        F.sum("metric_sum").alias("metric_sum"),
        F.count(F.lit(1)).alias("partials"),
        F.max("written_at").alias("last_written"),
    )
    return merged.select(
        "window_start",
        "window_end",
        "source",
        "event_count",
        "metric_sum",
        (F.col("metric_sum") / F.col("event_count")).alias("metric_avg"),
        "partials",
        "last_written",
    )


def rollup_hourly(partials: DataFrame) -> DataFrame:
    """Roll partial window aggregates up to hours per source."""
    rolled = (
        distinct_partials(partials)
        .groupBy("source", utc_hour(F.col("window_start")).alias("hour"))
        .agg(
            F.count_distinct("window_start").alias("windows"),
            F.sum("event_count").alias("event_count"),
            F.sum("metric_sum").alias("metric_sum"),
        )
    )
    return rolled.select(
        "source", "hour", "windows", "event_count", "metric_sum",
        (F.col("metric_sum") / F.col("event_count")).alias("metric_avg"),
    )
