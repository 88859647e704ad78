"""A Merkle manifest of a dataset, and proofs that its rows belong to it.

Every row is a leaf. The leaves of one part (a source) form a tree, in the order of
their ids; the roots of all parts form the tree above them. Each node is the SHA-256
of up to three children.

Proofs are made for whole runs of leaves at once ("octopus" multiproof). A task holds
one run; it lists the nodes that its leaves lack on their way to the root, each only
once, and fetches them in one join. The interior nodes that its leaves share are
worked out from the leaves, and every leaf's own proof is read off the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.llm.ordering import number_rows

#: Children of a node.
ARITY = 3
#: A run of leaves that one task works on spans this many levels: 3 ** 8 = 6,561 leaves.
RUN_LEVELS = 8
#: The tree above the parts; parts are numbered from 0.
TOP = -1
#: Columns that a row's digest covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

NODE = "tree long, level int, place long, size long, digest string"


def row_digest(fields: Iterable[Column]) -> Column:
    """SHA-256 (hex) over values written as ``<bytes>:<value>``, or ``-`` for null."""
    written = []
    for field in fields:
        text = field.cast("string")
        written.append(F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)))
    return F.sha2(F.concat(*written), 256)


def combine(digests: Iterable[str]) -> str:
    """The digest of a node: SHA-256 over its children's hex digests."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def siblings(place: int, size: int) -> range:
    """Places of the nodes that share a parent with ``place``, itself included."""
    first = place - place % ARITY
    return range(first, min(first + ARITY, size))


def missing(leaves: Iterable[int], size: int) -> list[tuple[int, int]]:
    """(level, place) of every node that these leaves need for the root and cannot work out themselves."""
    own, level, lacking = set(leaves), 0, []
    while size > 1:
        parents = {i // ARITY for i in own}
        lacking += [(level, j) for p in sorted(parents) for j in siblings(p * ARITY, size) if j not in own]
        own, size, level = parents, -(-size // ARITY), level + 1
    return lacking


class Climb:
    """All nodes between some leaves of a tree and its root."""

    def __init__(self, leaves: dict[int, str], size: int, fetched: dict[tuple[int, int], str]):
        self.levels: list[tuple[dict[int, str], int]] = []
        own = leaves
        others: dict[int, dict[int, str]] = {}
        for (level, place), digest in fetched.items():
            others.setdefault(level, {})[place] = digest
        proofs_of = []
        while size > 1:
            known = own | others.get(len(self.levels), {})
            self.levels.append((known, size))
            proofs_of.append(own)
            own = {p: combine(known[j] for j in siblings(p * ARITY, size)) for p in {i // ARITY for i in own}}
            size = -(-size // ARITY)
        self.root = own[0]
        self.proofs = {0: ""}
        for (known, size), own in zip(reversed(self.levels), reversed(proofs_of)):
            self.proofs = {
                i: "".join(known[j] for j in siblings(i, size) if j != i) + self.proofs[i // ARITY] for i in own
            }

    def fold(self, place: int, digest: str) -> str:
        """The root that follows if the leaf at ``place`` had another digest."""
        for known, size in self.levels:
            digest = combine(digest if j == place else known[j] for j in siblings(place, size))
            place //= ARITY
        return digest


def _grow_run(run: pa.Table, levels: int) -> pa.Table:
    """The nodes above one run of neighbouring nodes, up to ``levels`` levels."""
    rows = sorted(zip(run["place"].to_pylist(), run["digest"].to_pylist()))
    tree, level, size = (run[c][0].as_py() for c in ("tree", "level", "size"))
    first, digests = rows[0][0], [d for _, d in rows]
    made = []
    for _ in range(levels):
        if size == 1:
            break
        digests = [combine(digests[i : i + ARITY]) for i in range(0, len(digests), ARITY)]
        first, size, level = first // ARITY, -(-size // ARITY), level + 1
        made += [(tree, level, first + i, size, d) for i, d in enumerate(digests)]
    columns = zip(*made) if made else ([],) * 5
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["tree", "level", "place", "size", "digest"])


def _grow(nodes: DataFrame, path: str, run_levels: int) -> DataFrame:
    """``nodes`` (all of one level) with all nodes above them, written run by run under ``path``."""
    spark, every, step = nodes.sparkSession, nodes, 0
    while (nodes.agg(F.max("size")).first()[0] or 1) > 1:
        runs = nodes.filter("size > 1").groupBy("tree", F.floor(F.col("place") / ARITY**run_levels).alias("run"))
        runs.applyInArrow(lambda run: _grow_run(run, run_levels), NODE).write.parquet(f"{path}/{step}")
        grown = spark.read.parquet(f"{path}/{step}")
        every = every.unionByName(grown)
        nodes = grown.filter(F.col("level") == (step + 1) * run_levels)
        step += 1
    return every


def build_manifest(docs: DataFrame, path: str, received: Column | None = None, part_col: str = "source",
                   id_col: str = "doc_id", fields: Iterable[str] = FIELDS, run_levels: int = RUN_LEVELS) -> None:
    """Write the manifest of ``docs`` under ``path``: its ``leaves`` and all ``nodes``.

    ``received`` is the digest of each row as a copy of the dataset holds it (see
    ``row_digest``), to be checked against the manifest; by default the row's own.
    Rows are ordered by id, nulls first, equal ids by digest; a null part comes
    before all others. Columns other than ``fields`` are not covered.
    """
    spark = docs.sparkSession
    own = row_digest(docs[f] for f in fields)
    docs.select(
        docs[id_col].alias("doc_id"), docs[part_col].alias("part"), own.alias("digest"),
        (own if received is None else received).alias("received"),
    ).write.parquet(f"{path}/digests")
    rows = spark.read.parquet(f"{path}/digests")
    placed = number_rows(rows, ["part"], [F.asc("doc_id"), F.asc("digest")], f"{path}/ordered", "place")
    parts = number_rows(rows.groupBy("part").agg(F.count("*").alias("size")), [], [F.asc("part")], f"{path}/parts", "tree")
    parts = parts.select(F.col("part").alias("of"), "size", "tree")
    placed.join(parts, F.col("part").eqNullSafe(F.col("of"))).select(
        "tree", F.lit(0).alias("level"), "place", "size", "digest", "received", "doc_id"
    ).write.parquet(f"{path}/leaves")
    leaves = spark.read.parquet(f"{path}/leaves").drop("received", "doc_id")
    nodes = _grow(leaves, f"{path}/grown/parts", run_levels)
    count = parts.count()
    roots = nodes.filter("size = 1").select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"),
        F.lit(count).cast("long").alias("size"), "digest",
    )
    nodes.unionByName(_grow(roots, f"{path}/grown/top", run_levels)).write.parquet(f"{path}/nodes")


def prove(spark: SparkSession, path: str, wanted: Column | None = None, run_levels: int = RUN_LEVELS) -> DataFrame:
    """Proofs for the rows of the manifest under ``path``, or for those that ``wanted`` picks.

    Returns for each row ``doc_id``, its ``leaf``, the ``subroot`` of its part, the
    ``root``, its ``proof`` (hex digests of its siblings from the leaf to the root,
    joined), ``folded_root`` (what the received row and the proof lead to) and
    ``verified`` (whether that is the root). ``wanted`` is a condition on ``doc_id``.
    """
    nodes = spark.read.parquet(f"{path}/nodes")
    leaves = spark.read.parquet(f"{path}/leaves").withColumn("run", F.floor(F.col("place") / ARITY**run_levels))
    if wanted is not None:
        leaves = leaves.filter(wanted)
    top = nodes.filter((F.col("tree") == TOP) & (F.col("level") == 0)).agg(F.max("size")).first()[0] or 0

    def lacking(run: pa.Table) -> pa.Table:
        tree, size, at = run["tree"][0].as_py(), run["size"][0].as_py(), run["run"][0].as_py()
        found = [(tree, *m) for m in missing(run["place"].to_pylist(), size)] + [(TOP, *m) for m in missing([tree], top)]
        trees, levels, places = zip(*found) if found else ((), (), ())
        return pa.table({
            "for_tree": pa.array([tree] * len(found), pa.int64()), "for_run": pa.array([at] * len(found), pa.int64()),
            "tree": pa.array(trees, pa.int64()), "level": pa.array(levels, pa.int32()), "place": pa.array(places, pa.int64()),
        })

    def expand(run: pa.Table, fetched: pa.Table) -> pa.Table:
        own: dict[tuple[int, int], str] = {}
        above: dict[tuple[int, int], str] = {}
        for tree, level, place, digest in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "place", "digest"))):
            (above if tree == TOP else own)[level, place] = digest
        tree, places, digests = run["tree"][0].as_py(), run["place"].to_pylist(), run["digest"].to_pylist()
        part = Climb(dict(zip(places, digests)), run["size"][0].as_py(), own)
        whole = Climb({tree: part.root}, top, above)
        folded = [
            whole.root if got == digest else whole.fold(tree, part.fold(place, got))
            for place, digest, got in zip(places, digests, run["received"].to_pylist())
        ]
        n = len(places)
        return pa.table({
            "doc_id": run["doc_id"], "leaf": run["digest"], "subroot": pa.array([part.root] * n),
            "root": pa.array([whole.root] * n), "proof": pa.array([part.proofs[p] + whole.proofs[tree] for p in places]),
            "folded_root": pa.array(folded), "verified": pa.array([f == whole.root for f in folded]),
        })

    asked = leaves.select("tree", "run", "place", "size").groupBy("tree", "run").applyInArrow(
        lacking, "for_tree long, for_run long, tree long, level int, place long")
    fetched = asked.join(nodes.drop("size"), ["tree", "level", "place"])
    id_type = leaves.schema["doc_id"].dataType.simpleString()
    return leaves.groupBy("tree", "run").cogroup(fetched.groupBy("for_tree", "for_run")).applyInArrow(
        expand, f"doc_id {id_type}, leaf string, subroot string, root string, proof string, folded_root string, "
                "verified boolean")
