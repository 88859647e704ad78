"""Monitoring aggregates: processing lag per source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weir.functions.clock import millis_between


def lag_by_source(events: DataFrame, event_time_col: str, clock_col: str) -> DataFrame:
    """Per source: events, the worst lag (clock minus event time, ms), its event, the mean lag.

    Ties on the worst lag go to the smallest event id (binary order). All four
    are partial aggregates, so a busy source is pre-reduced in every task.
    """
    lagged = events.withColumn("lag_ms", millis_between(F.col(clock_col), F.col(event_time_col)))
    worst = F.min_by("event_id", F.struct((-F.col("lag_ms")).alias("neg"), F.col("event_id")))
    return lagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("lag_ms").alias("max_lag_ms"),
        worst.alias("worst_event_id"),
        F.avg("lag_ms").alias("mean_lag_ms"),
    )
