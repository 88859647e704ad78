"""Consecutive rows in an order, without holding a whole group in one task.

A ``lag`` over ``partitionBy(group)`` puts every row of a group in one task,
which fails when one group (a busy source, one topic partition) holds a large
share of the table. Here the order is cut into buckets: ``lag`` runs inside
each (group, bucket), and the first row of a bucket takes the last value of
the previous non-empty bucket from a summary table with one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task sorts, on average: few enough to stay in memory.
TASK_ROWS = 250_000


def spread(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """Deal ``df`` (of about ``rows`` rows) by ``columns`` to tasks of about TASK_ROWS rows each.

    Adaptive execution merges partitions by their compressed size, and sorting such
    a partition of short rows spills. Small tables are left to it.
    """
    tasks = -(-rows // TASK_ROWS)
    return df.repartition(tasks, *columns) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    bucket: Column,
    out_col: str = "previous",
) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the previous row by ``order_col`` within ``keys``.

    ``bucket`` is a monotone function of ``order_col`` (a time or offset range).
    """
    keyed = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    summary = keyed.groupBy(*keys, "_bucket").agg(F.max_by(value_col, order_col).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.select(*keys, "_bucket", F.lag("_last").over(across).alias("_prev_bucket_last"))
    joined = keyed.join(summary, [*keys, "_bucket"], "inner")
    first_in_bucket = F.row_number().over(inside) == 1
    previous = F.when(first_in_bucket, F.col("_prev_bucket_last")).otherwise(F.lag(value_col).over(inside))
    return joined.withColumn(out_col, previous).drop("_bucket", "_prev_bucket_last")
