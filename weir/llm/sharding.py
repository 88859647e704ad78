"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Keys hash to one of a fixed number of cells on a ring. Every shard owns several
places (virtual nodes) on it, and a key belongs to the next place clockwise. No
shard takes more than its bound; keys that meet a full shard continue clockwise
to the next one with room. All of it is DataFrame work: one count per cell, a
plan over those counts (a table whose size is fixed), and one numbering of rows
inside their cell.
"""

from __future__ import annotations

import bisect
import hashlib
import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cells of the ring: the plan has this many entries however many rows there are.
RING_CELLS = 1 << 14
#: Places of each shard on the ring.
VIRTUAL_NODES = 64


def ring_places(shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = RING_CELLS) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    def at(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()) % cells

    return sorted((at(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def fill_ring(counts: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES,
              cells: int = RING_CELLS, slack: float = 0.0) -> list[tuple[int, int, int, int]]:
    """Deal the rows of every cell to shards: (cell, first rank, shard, first slot).

    With ``slack`` 0 the bounds add up to the number of rows, so counts differ by
    one at most; a bound above that (0.25: a quarter over the mean) moves fewer
    rows when shards are added or removed.
    """
    places = ring_places(shards, virtual_nodes, cells)
    starts = [c for c, _ in places]
    total = sum(counts.values())
    bound = [-(-(total - s) // shards) for s in range(shards)]
    if slack:
        bound = [int(b * (1 + slack)) + 1 for b in bound]
    load = [0] * shards
    plan = []
    for cell in sorted(counts):
        rank, left = 0, counts[cell]
        place = bisect.bisect_left(starts, cell)
        while left:
            shard = places[place % len(places)][1]
            take = min(left, bound[shard] - load[shard])
            if take:
                plan.append((cell, rank, shard, load[shard]))
                load[shard] += take
                rank += take
                left -= take
            place += 1
    return plan


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  slack: float = 0.0, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """The shard of every row and its slot there, gapless from 0.

    Returns the id, ``size`` (UTF-8 bytes of the text, plus 8), ``text_crc32``,
    ``shard`` and ``slot``. A null text has no bytes; null ids hash like any other
    value; rows that are repeated keep a place each. Columns of other names are
    left out. An empty table gives an empty result.
    """
    data = F.coalesce(docs[text_col].cast("string"), F.lit("")).cast("binary")
    cell = F.pmod(F.xxhash64(docs[id_col].cast("string")), F.lit(RING_CELLS)).cast("int")
    counts = {r["cell"]: r["n"] for r in docs.groupBy(cell.alias("cell")).agg(F.count("*").alias("n")).collect()}
    plan: dict[int, list] = {}
    for at, first, shard, slot in fill_ring(counts, shards, virtual_nodes, RING_CELLS, slack):
        plan.setdefault(at, []).append({"first": first, "shard": shard, "slot": slot})
    # The plan has one entry per cell and per shard at most: it fits any task.
    schema = "array<struct<cell: int, parts: array<struct<first: long, shard: int, slot: long>>>>"
    ring = (
        docs.sparkSession.range(1)
        .select(F.explode(F.from_json(F.lit(json.dumps([{"cell": c, "parts": p} for c, p in plan.items()])), schema)))
        .select("col.cell", "col.parts")
    )
    rows = docs.select(
        docs[id_col].alias("doc_id"), (F.octet_length(data) + 8).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"), cell.alias("cell"),
    )
    order = Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(order).cast("long") - 1)
    part = F.element_at(F.filter("parts", lambda p: p["first"] <= F.col("rank")), -1)
    return ranked.join(F.broadcast(ring), "cell").withColumn("part", part).select(
        "doc_id", "size", "text_crc32", F.col("part.shard").alias("shard"),
        (F.col("part.slot") + F.col("rank") - F.col("part.first")).alias("slot"),
    )
