"""Late events: windows that had already closed when an event arrived.

A window closes once any earlier arrival carries an event time at least the
allowance past the window's end. That needs, for every row, the largest event
time over all earlier arrivals: a running maximum over the whole table. It is
computed in two levels so that no task sees more than one time slice:

1. the maximum per arrival bucket (a partial aggregate); the bucket width is
   sized from the data so a bucket holds about 100,000 rows;
2. a prefix maximum over the bucket table (about rows / 1e5 rows long); it is
   broadcast and joined back;
3. a running maximum inside each bucket, in arrival order.

Jobs that only need to know which events are late use ``mark_late``: it finds the
arrival that closed each window, a table with a row per window, and compares every
row with it, so the rows themselves are neither shuffled nor sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weir.functions.clock import add_seconds, floor_to
from weir.operators.sequences import spread

ARRIVAL_ORDER = ("received_at", "topic", "partition", "offset")


# Rows per arrival bucket the bucket width aims at, and its bounds.
BUCKET_TARGET_ROWS = 100_000
MIN_BUCKET_US = 1_000
MAX_BUCKET_US = 3_600_000_000
# Windows whose closing arrivals are sent to every task; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000


def bucket_width_us(df: DataFrame, arrival: str, target_rows: int = BUCKET_TARGET_ROWS) -> tuple[int, int]:
    """Arrival-bucket width that puts about ``target_rows`` rows in a bucket, and the number of rows.

    One small aggregate (count and time range) sizes the buckets from the data,
    so a bucket stays a bounded amount of work however large the input is,
    and the bucket table stays about ``rows / target_rows`` long.
    """
    stats = df.agg(
        F.count(F.lit(1)).alias("n"), F.min(F.unix_micros(arrival)).alias("lo"), F.max(F.unix_micros(arrival)).alias("hi")
    ).first()
    if not stats.n:
        return MAX_BUCKET_US, 0
    width = (stats.hi - stats.lo + 1) * target_rows // stats.n
    return int(min(max(width, MIN_BUCKET_US), MAX_BUCKET_US)), stats.n


def with_prior_max(
    df: DataFrame,
    time_col: str = "event_time",
    order: Sequence[str] = ARRIVAL_ORDER,
    bucket_us: int | None = None,
    out_col: str = "prior_max",
) -> DataFrame:
    """Add the largest ``time_col`` among rows arriving strictly earlier (null if none)."""
    arrival = order[0]
    width, rows = (bucket_us, 0) if bucket_us else bucket_width_us(df, arrival)
    keyed = df.withColumn("_abucket", F.floor(F.unix_micros(F.col(arrival)) / width))
    per_bucket = keyed.groupBy("_abucket").agg(F.max(time_col).alias("_bmax"))
    # the bucket table has one row per non-empty bucket: a single ordered pass suffices
    running = Window.orderBy("_abucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("_abucket", F.max("_bmax").over(running).alias("_before_bucket"))
    inside = Window.partitionBy("_abucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = spread(keyed, rows, "_abucket").join(F.broadcast(prefix), "_abucket", "inner")
    return joined.withColumn(
        out_col, F.greatest(F.col("_before_bucket"), F.max(time_col).over(inside))
    ).drop("_abucket", "_before_bucket")


def _window_end(time_col: str, window_seconds: int) -> Column:
    return add_seconds(floor_to(F.col(time_col), window_seconds), window_seconds)


def flag_late(
    df: DataFrame,
    window_seconds: int = 60,
    allowance_seconds: int = 5,
    time_col: str = "event_time",
    prior_col: str = "prior_max",
) -> DataFrame:
    """Add ``window_end`` and ``late`` (the window closed before this arrival)."""
    window_end = _window_end(time_col, window_seconds)
    late = F.coalesce(F.col(prior_col) >= add_seconds(window_end, allowance_seconds), F.lit(False))
    return df.withColumn("window_end", window_end).withColumn("late", late)


def closing_arrivals(
    df: DataFrame, window_seconds: int, allowance_seconds: int, time_col: str = "event_time",
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """The first arrival that closed each window: ``window_end``, ``closed_by`` (null if still open).

    An arrival closes every window that ended at least the allowance before its event time.
    """
    keys = ["window_end", "_closes"]
    closes = floor_to(add_seconds(F.col(time_col), -allowance_seconds), window_seconds)
    rows = df.select(_window_end(time_col, window_seconds).alias("window_end"), closes.alias("_closes"), *order)
    # The earliest time is a plain hash aggregate; only arrivals at that time are compared by position.
    earliest = rows.groupBy(*keys).agg(F.min(order[0]).alias(order[0]))
    first = rows.join(F.broadcast(earliest), [*keys, order[0]]).groupBy(*keys).agg(F.min(F.struct(*order)).alias("by"))
    arrival = first.schema["by"].dataType
    ends = first.select(F.explode(F.array(
        F.struct(F.col("_closes").alias("window_end"), "by"),
        F.struct("window_end", F.lit(None).cast(arrival).alias("by")),
    )).alias("_end")).groupBy("_end.window_end").agg(F.min("_end.by").alias("by"))
    # one row per window: a single ordered pass suffices
    later = Window.orderBy(F.desc("window_end")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ends.select("window_end", F.min("by").over(later).alias("closed_by"))


def mark_late(
    df: DataFrame, window_seconds: int = 60, allowance_seconds: int = 5, time_col: str = "event_time",
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Add ``late`` as ``flag_late`` does, without the largest earlier event time of every row.

    Rows without an arrival time have no place in the order and are left out.
    """
    df = df.where(F.col(order[0]).isNotNull())
    closings = closing_arrivals(df, window_seconds, allowance_seconds, time_col, order).checkpoint()
    if closings.count() <= BROADCAST_WINDOWS:
        closings = F.broadcast(closings)
    late = F.coalesce(F.col("closed_by") < F.struct(*order), F.lit(False))
    joined = df.withColumn("window_end", _window_end(time_col, window_seconds)).join(closings, "window_end")
    return joined.withColumn("late", late).drop("window_end", "closed_by")
