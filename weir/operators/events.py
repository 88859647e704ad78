"""Per-row event operators: event time, the metric, raw_events rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weir.functions.clock import utc_date_text
from weir.functions.parsing import event_time, metric, parse_instant


def derive_event_time(events: DataFrame, text_col: str = "timestamp", fallback_col: str = "received_at") -> DataFrame:
    """Add ``event_time`` (ms) and ``parsed``.

    The event's own ISO-8601 text wins when it is a full instant; otherwise the
    fallback clock (arrival or broker time) stands in, so a replay assigns the
    same time again.
    """
    parsed = parse_instant(F.col(text_col))
    return events.withColumn("parsed", parsed.isNotNull()).withColumn(
        "event_time", event_time(F.col(text_col), F.col(fallback_col))
    )


def extract_metric(events: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``metric``: ``payload["value"]`` read as a Java double literal, else null."""
    return events.withColumn("metric", metric(F.col(payload_col)))


def shape_raw_event_rows(events: DataFrame, time_col: str = "event_time", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the raw_events table: typed time, UTC date text and ingest time.

    ``ingested_at`` is the query's current time, the same for every row of one run.
    """
    return events.select(
        *keep,
        "event_id",
        "source",
        F.col(time_col).alias("timestamp"),
        utc_date_text(F.col(time_col)).alias("date"),
        "payload",
        F.current_timestamp().alias("ingested_at"),
    )
