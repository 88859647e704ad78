"""Gapless row numbers in a global order, without a task that sorts a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, groups: list[str], order: list[Column], path: str, name: str = "position") -> DataFrame:
    """``rows`` with their place (from 0) inside their group, in ``order``.

    Rows are dealt to tasks by ranges of (groups, order), sorted there and written
    to ``path`` with their running number; where a group's rows begin in each task
    follows from one count per task and group. A group of any size is spread over
    many tasks. Null is a group of its own; rows equal in every key take
    neighbouring places in any order.
    """
    keys = [F.col(g) for g in groups] + order
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    dealt.withColumn("_task", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()
    ).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    counts = stored.groupBy("_task", *groups).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("_task").alias("_t"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    same = F.col("_task") == F.col("_t")
    for i, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return stored.join(starts, same).withColumn(name, F.col("_row") + F.col("_shift")).select(*rows.columns, name)
