"""Surrogate keys for dimension tables.

A member's key is a 64-bit hash of its exact text, so facts get their keys without a
join and a rerun gives the same ones. Texts that share a hash are told apart by
hashing all but one of them again; only those few are looked up by the facts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def member_hash(text: Column, turn: Column) -> Column:
    """Hash of a member's text (null is a member of its own) at the given turn."""
    return F.xxhash64(text.isNull(), text, turn)


def dimension(facts: DataFrame, name: str, key: str, path: str,
              hashed: Callable[[Column, Column], Column] = member_hash) -> DataFrame:
    """Write the distinct values of ``name`` with unique keys to ``path``; return them.

    Columns: ``key``, ``name`` and ``turn``, how often the value was hashed again
    because another one had its key.
    """
    spark = facts.sparkSession
    members = facts.select(name).distinct().withColumn("turn", F.lit(0))
    step = 0
    while True:
        members.withColumn(key, hashed(F.col(name), F.col("turn"))).write.parquet(f"{path}/{step}")
        members = spark.read.parquet(f"{path}/{step}")
        shared = members.groupBy(key).agg(F.count("*").alias("n"), F.min(F.struct("turn", name)).alias("first")).where("n > 1")
        if shared.isEmpty():
            return members.select(key, name, "turn")
        # The member that was hashed least often (then the smallest text) keeps the key.
        again = members.join(shared, key, "left")
        loses = F.col("first").isNotNull() & ~F.struct("turn", name).eqNullSafe(F.col("first"))
        members = again.select(name, (F.col("turn") + loses.cast("int")).alias("turn"))
        step += 1


def with_key(facts: DataFrame, members: DataFrame, name: str, key: str,
             hashed: Callable[[Column, Column], Column] = member_hash) -> DataFrame:
    """Add ``key`` to the facts: the hash of ``name``, or the key of a member that was hashed again."""
    again = members.where("turn > 0").select(F.col(name).alias("_member"), F.col(key).alias("_key"))
    keyed = facts.join(again, F.col(name).eqNullSafe(F.col("_member")), "left")
    return keyed.withColumn(key, F.coalesce("_key", hashed(F.col(name), F.lit(0)))).drop("_member", "_key")


def check_keys(facts: DataFrame, members: DataFrame, key: str) -> None:
    """Fail unless ``key`` is unique among ``members`` and every key of the facts has its row there."""
    if not members.groupBy(key).count().where("count > 1").isEmpty():
        raise ValueError(f"{key} is not unique in its dimension")
    if not facts.select(key).distinct().join(members, key, "left_anti").isEmpty():
        raise ValueError(f"some facts have a {key} that its dimension lacks")
