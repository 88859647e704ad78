"""Removing redelivered events by id.

Two rules, both exact:

- ``first_arrival``: one row per id, its earliest arrival. This is a plain
  aggregate (``min_by`` over the arrival order), so each task pre-aggregates
  before the shuffle and one very frequent id costs no more than any other.
- ``dedup_with_expiry``: the stream job's rule. An id is remembered for a fixed
  time after each *kept* arrival; copies inside that memory are dropped and do
  not refresh it. Whether an arrival is kept depends on the last kept one, so
  each id is a sequential fold. For ids with a bounded number of arrivals, the
  times are folded in one array; ids with more arrivals than that are split by time and
  resolved with pointer doubling over joins, so no single task holds them.

A stream keeps ids in Spark's own deduplication state, which takes whichever copy
of a micro-batch it meets first; ``earliest_in_batch`` leaves it only the earliest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weir.operators.sequences import spread

ARRIVAL_ORDER = ("received_at", "topic", "partition", "offset")

# Arrivals per id whose times are folded in one array; ids with more take the split path.
FOLD_LIMIT = 1000

# Groups of ids of a micro-batch, at least: a Python worker holds one group at a time.
BATCH_GROUPS = 512


def first_arrival(
    df: DataFrame, key: str = "event_id", order: Sequence[str] = ARRIVAL_ORDER, columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep the earliest arrival of every ``key`` value, with its ``columns`` (default all).

    Naming only the columns a caller needs keeps the rest out of the shuffle.
    """
    keep = list(dict.fromkeys([key, *(columns or df.columns)]))
    row = F.struct(*[F.col(c) for c in keep])
    best = F.min_by(row, F.struct(*[F.col(c) for c in order]))
    return df.groupBy(key).agg(best.alias("_first")).select("_first.*")


def _fold_small(df: DataFrame, memory_us: int, key: str, order: Sequence[str], first_col: str | None) -> DataFrame:
    """Expiry dedup of ids whose arrival times fit in one array.

    Only the first arrival of an id folds the times, and the others read its answer:
    rows are sorted once by id and arrival, and none is copied into an array.
    """
    by_id = Window.partitionBy(key).orderBy(*order)
    whole = by_id.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    init = F.struct(F.lit(None).cast("bigint").alias("last"), F.array().cast("array<boolean>").alias("keep"))

    def step(acc, r):
        keep = acc["last"].isNull() | (r["t"] - acc["last"] >= memory_us)
        return F.struct(
            F.when(keep, r["t"]).otherwise(acc["last"]).alias("last"),
            F.array_append(acc["keep"], keep).alias("keep"),
        )

    times = F.collect_list(F.struct(F.unix_micros(order[0]).alias("t"))).over(whole)
    rows = df.withColumns({"_turn": F.row_number().over(by_id), "_times": times})
    flags = F.when(F.col("_turn") == 1, F.aggregate("_times", init, step)["keep"])
    rows = rows.withColumn("_flags", flags).drop("_times")
    flags = F.first("_flags").over(by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    kept = rows.withColumn("_flags", flags).where(F.get("_flags", F.col("_turn") - 1))
    if first_col:
        kept = kept.withColumn(first_col, F.col("_turn") == 1)
    return kept.drop("_flags", "_turn")


def _split_large(df: DataFrame, memory_us: int, key: str, order: Sequence[str], first_col: str | None) -> DataFrame:
    """Exact expiry dedup for ids with many arrivals, without one task per id.

    Each arrival x points to its successor: the first arrival y of the same id
    with t(y) >= t(x) + memory. The kept arrivals are the chain that starts at
    the id's first arrival. Successors are found inside time buckets of the
    memory's width (x's successor lies in the next bucket, or is the first
    arrival of a later one); the chain is then collected by pointer doubling,
    one join per doubling, about log2(time span / memory) rounds.
    """
    time_col, ties = order[0], list(order[1:])
    node_fields = [F.unix_micros(F.col(time_col)).alias("t")] + [F.col(c) for c in ties]
    nodes = df.select(key, F.struct(*node_fields).alias("node")).withColumn(
        "bucket", F.floor(F.col("node.t") / memory_us)
    )
    # In-bucket search: probes (t + memory) and targets of the probe's bucket.
    targets = nodes.select(
        key, "bucket", F.col("node.t").alias("at"), F.lit(1).alias("kind"), F.col("node").alias("target"),
        F.lit(None).cast(nodes.schema["node"].dataType).alias("src"),
    )
    probes = nodes.select(
        key, (F.col("bucket") + 1).alias("bucket"), (F.col("node.t") + memory_us).alias("at"), F.lit(0).alias("kind"),
        F.lit(None).cast(nodes.schema["node"].dataType).alias("target"), F.col("node").alias("src"),
    )
    w = (
        Window.partitionBy(key, "bucket")
        .orderBy(F.col("at").desc(), F.col("kind").desc(), F.col("target").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_bucket = (
        targets.unionByName(probes)
        .withColumn("found", F.last("target", ignorenulls=True).over(w))
        .where(F.col("kind") == 0)
        .select(key, F.col("src").alias("node"), (F.col("bucket") - 1).alias("bucket"), "found")
    )
    # Fallback: the first arrival of a later bucket (buckets per id are few).
    firsts = nodes.groupBy(key, "bucket").agg(F.min("node").alias("first"))
    wb = Window.partitionBy(key).orderBy("bucket")
    firsts = firsts.select(
        key, "bucket",
        F.lead("bucket", 1).over(wb).alias("n1"),
        F.lead("first", 1).over(wb).alias("f1"),
        F.lead("first", 2).over(wb).alias("f2"),
    )
    nxt = in_bucket.join(firsts, [key, "bucket"]).select(
        key, "node",
        F.coalesce("found", F.when(F.col("n1") == F.col("bucket") + 1, F.col("f2")).otherwise(F.col("f1"))).alias("nxt"),
    ).checkpoint()
    covered = first = nodes.groupBy(key).agg(F.min("node").alias("node")).checkpoint()
    jump = nxt
    while True:
        step = covered.join(jump, [key, "node"]).where(F.col("nxt").isNotNull()).select(key, F.col("nxt").alias("node"))
        step = step.checkpoint()
        if step.isEmpty():
            break
        covered = covered.unionByName(step).checkpoint()
        later = jump.select(key, F.col("node").alias("nxt"), F.col("nxt").alias("nxt2"))
        jump = jump.join(later, [key, "nxt"], "left").select(key, "node", F.col("nxt2").alias("nxt")).checkpoint()
    keyed = df.withColumn("node", F.struct(*node_fields))
    kept = keyed.join(covered, [key, "node"], "left_semi")
    if first_col:
        kept = kept.join(first.withColumnRenamed("node", "_first"), key).withColumn(first_col, F.col("node") == F.col("_first"))
    return kept.drop("node", "_first")


def dedup_with_expiry(
    df: DataFrame,
    memory_seconds: float,
    key: str = "event_id",
    order: Sequence[str] = ARRIVAL_ORDER,
    fold_limit: int = FOLD_LIMIT,
    arrivals: DataFrame | None = None,
    first_col: str | None = None,
) -> DataFrame:
    """Keep an arrival unless a kept copy of its ``key`` arrived < memory before.

    ``order`` is the arrival order; its first column is the arrival time.
    Dropped copies do not extend the memory. Returns the kept rows, all columns.
    Rows are counted per id first: ``arrivals`` are the same rows before steps that
    need not run for that. ``first_col`` names a column to add: whether the row is its
    id's first arrival.
    """
    memory_us = int(round(memory_seconds * 1_000_000))
    # Counted by a hash, as ids are long. Two ids that share one may count as large: that is exact too.
    hashed = F.when(F.col(key).isNotNull(), F.xxhash64(key))
    counts = (df if arrivals is None else arrivals).groupBy(hashed.alias("_hash")).agg(F.count(F.lit(1)).alias("_arrivals"))
    most = F.max(F.when(F.col("_hash").isNotNull(), F.col("_arrivals")))
    total, most = counts.agg(F.sum("_arrivals"), most).first()
    df = spread(df, total or 0, key)
    if (most or 0) <= fold_limit:
        return _fold_small(df, memory_us, key, order, first_col)
    large = counts.where((F.col("_arrivals") > fold_limit) & F.col("_hash").isNotNull()).select("_hash")
    df = df.withColumn("_hash", hashed)
    small_rows = df.join(large, "_hash", "left_anti").drop("_hash")
    large_rows = df.join(large, "_hash", "left_semi").drop("_hash")
    return _fold_small(small_rows, memory_us, key, order, first_col).unionByName(
        _split_large(large_rows, memory_us, key, order, first_col)
    )


def _earliest(rows, key: str, order: Sequence[str]):
    """The rows of an Arrow table that come first in ``order`` among those with their ``key``."""
    import pyarrow as pa
    import pyarrow.compute as pc

    rows = rows.take(pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in (key, *order)])).combine_chunks()
    if rows.num_rows < 2:
        return rows
    ids = rows[key]
    new = pc.fill_null(pc.not_equal(ids.slice(1), ids.slice(0, rows.num_rows - 1)), True)
    return rows.filter(pa.chunked_array([pa.array([True]), *new.chunks]))


def earliest_in_batch(
    stream: DataFrame, order: Sequence[str], spread: Sequence[str], rows_per_writer: int, key: str = "event_id"
) -> DataFrame:
    """The earliest copy of every ``key`` within each micro-batch, with the column ``writer``.

    Copies are first dropped where they are read, so a very frequent id sends one
    row per Arrow batch. Then ids are dealt to groups, which Spark sorts apart, so that
    a task holds the rows of one small group and not its whole share of the micro-batch.

    ``writer`` deals the rows of each value of ``spread`` (a source and day) to as
    many writers as they need, ``rows_per_writer`` each. Ids are spread evenly, so
    every group can tell a value's rows in the micro-batch from its own share.
    """
    groups = max(BATCH_GROUPS, 4 * int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    columns = stream.columns

    def where_read(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            yield from _earliest(pa.Table.from_batches([batch]), key, order).to_batches()

    def gathered(group, rows):
        import numpy as np
        import pyarrow as pa

        held = _earliest(rows, key, order)
        numbers = np.zeros(held.num_rows, np.int64)
        for column in spread:
            coded = held[column].combine_chunks().dictionary_encode()
            ids = coded.indices.fill_null(len(coded.dictionary)).to_numpy(zero_copy_only=False)
            numbers = np.unique(numbers * (len(coded.dictionary) + 1) + ids, return_inverse=True)[1]
        writers = -(-np.bincount(numbers) * groups // rows_per_writer)
        writer = (group[0].as_py() + np.arange(held.num_rows)) % writers[numbers]
        return held.append_column("writer", pa.array(writer, pa.int32()))

    group = F.pmod(F.xxhash64(key), F.lit(groups)).cast("int")
    schema = ", ".join(f"`{c}` {stream.schema[c].dataType.simpleString()}" for c in columns)
    return stream.mapInArrow(where_read, stream.schema).groupBy(group.alias("_group")).applyInArrow(
        gathered, f"{schema}, writer int")
