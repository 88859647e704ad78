"""Writing the output tables and message topics.

Batch writes replace exactly the partitions they produce (dynamic partition
overwrite), so a rerun replaces its output instead of duplicating it. Stream
writes append through a checkpointed file sink, which commits each micro-batch
once; readers that honour the sink's metadata log see every row exactly once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from weir.functions.clock import utc_date_text


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    fmt: str = "parquet",
    replace_written_partitions: bool = False,
) -> None:
    """Write a batch table.

    ``overwrite`` replaces the whole table; with ``replace_written_partitions``
    it replaces only the partitions present in ``df`` and leaves the others.
    """
    if partition_by:
        # One writer task per partition value where possible; adaptive execution
        # splits a value that is too large and merges small ones.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        overwrite_mode = "dynamic" if replace_written_partitions else "static"
        writer = writer.option("partitionOverwriteMode", overwrite_mode).partitionBy(*partition_by)
    writer.save(path)


def empty_partitions(df: DataFrame, path: str, schema: T.StructType, partition_by: Sequence[str], within: Column) -> None:
    """Empty the partitions of a stored table that lie ``within`` a range but get no rows from ``df``.

    Overwriting by partition leaves these alone, so a rebuild of the range would keep
    rows whose events are gone. Each is overwritten with no rows, by SQL.
    """
    spark = df.sparkSession
    keys = list(partition_by)
    stale = read_stored(spark, path, schema).where(within).select(*keys).distinct().join(
        df.select(*keys).distinct(), keys, "left_anti")
    nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in schema if f.name not in keys)
    table = f"rebuilt_{uuid.uuid4().hex}"
    found = stale.collect()  # names of partitions
    if not found:
        return
    spark.sql(
        f"CREATE TABLE {table} ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in schema)}) "
        f"USING parquet PARTITIONED BY ({', '.join(f'`{k}`' for k in keys)}) LOCATION '{path}'")
    try:
        for row in found:
            at = ", ".join(f"`{k}` = :{k}" for k in keys)
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({at}) SELECT {nulls} WHERE false", args=row.asDict())
    finally:
        spark.sql(f"DROP TABLE {table}")  # the files stay: the table is external


def read_stored(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a stored table with its explicit schema (partition columns included).

    Delta tables know their schema and refuse another.
    """
    reader = spark.read.format(fmt)
    return (reader if fmt == "delta" else reader.schema(schema)).load(path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back: later stages reuse it and lineage stops here."""
    schema = df.schema
    write_table(df, path)
    return read_stored(df.sparkSession, path, schema)


def stream_table(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    trigger: dict | None = None,
    output_mode: str = "append",
    gather: bool = True,
    writer_col: str | None = None,
) -> StreamingQuery:
    """Start an append stream into a table, with its own checkpoint.

    With many partition values (``gather``) rows are hash-partitioned by them
    first, so each micro-batch writes one file per value, or one for each number in
    ``writer_col`` (which is not stored). Tables of a few topics are written by all
    tasks instead: one topic may hold all rows.
    """
    if partition_by and gather:
        df = df.repartition(*partition_by, *([writer_col] if writer_col else []))
    if writer_col:
        df = df.drop(writer_col)
    writer = df.writeStream.format(fmt).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(path)


def with_window_date(aggregates: DataFrame) -> DataFrame:
    """Add the ``window_date`` partition column (UTC date of the window start)."""
    return aggregates.withColumn("window_date", utc_date_text(F.col("window_start")))


def publish(df: DataFrame, path: str, kafka_servers: str | None = None) -> None:
    """Publish (topic, value) rows: to a broker, or to a table partitioned by topic."""
    if kafka_servers:
        df.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save()
        return
    write_table(df, path, partition_by=("topic",))
