"""Connected components of a link table, as DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of every node on its smallest one, or on the node if smaller (the "large star")."""
    both = F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    least = F.least("a", F.min("b").over(Window.partitionBy("a")))
    return edges.select(both).withColumn("m", least).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them (the "small star").

    Every edge leads from a node ``a`` to a smaller ``b``. That to the smallest stays; any other becomes its
    neighbour's.
    """
    once = edges.repartition("a").distinct()
    least = once.withColumn("m", F.min("b").over(Window.partitionBy("a")))
    return least.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node: the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` in any order; repeated links and links of
    a node with itself do no harm. Alternating star steps settle in a few rounds
    even for long chains. Each step shuffles the edges once, and each round is
    checkpointed. A step never makes an edge's ends larger, so when a round leaves
    all edges as they were, each leads from a node to the smallest it can reach.
    """
    edges = links.select("a", "b").filter("a != b")
    state = None
    while True:
        edges = _hang_smaller(_hang_larger(edges)).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state = now
