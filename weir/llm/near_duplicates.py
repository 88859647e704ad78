"""Near-duplicate detection: MinHash with tensored banding, links confirmed on full sets.

Every text has two small collections of keys, each key made of a few minhashes.
Table keys are all pairs of a left and a right key, so m + m keys serve m * m
tables and the minhashes to compute shrink to about a square root. Texts that
share a table key are candidates; a link is confirmed on the full shingle sets.

Groups of near copies can be very large, so candidates are not paired in a join.
A text with too many shingles that no other candidate has can't reach the
threshold and is let go. Texts that share buckets, directly or over others, form a
cluster. All texts of a large cluster are first compared with its hub, the text that
shares most buckets; those linked with it need no comparison with each other. The rest
is compared block by block with the whole cluster, each task holding two blocks at
most and returning no more links than connect its texts. Nothing is capped.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weir.llm.components import components
from weir.llm.texts import id_and_text, map_texts
from weir.llm.wordhash import mix, shingle_hashes, word_hashes

#: Minhashes in one key of a collection; a table key joins two of them.
KEY_HASHES = 3
#: Chance that two texts at exactly the threshold share no table key.
MISS = 1e-4
#: Texts and bytes of text in one block of a cluster, about.
BLOCK_TEXTS = 1024
BLOCK_BYTES = 8 << 20
#: Shingles that are min-hashed at a time.
_BLOCK = 1 << 15


def keys_per_side(threshold: float, miss: float = MISS, key_hashes: int = KEY_HASHES) -> int:
    """Keys needed in each collection for the given chance of a miss."""
    return math.ceil(math.log(miss / 2) / math.log(1 - threshold**key_hashes))


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text, A-Z read as a-z."""
    hashes, bounds = shingle_hashes(*word_hashes(texts, fold_case=True), width)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def minhashes(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` minhashes of every non-empty set, one row each."""
    salts = mix(np.arange(1, count + 1, dtype=np.uint64))
    out = np.full((len(sets), count), np.iinfo(np.uint64).max, np.uint64)
    group: list[int] = []
    size = 0

    def flush() -> None:
        hashes = np.concatenate([sets[i] for i in group])
        begins = np.concatenate([[0], np.cumsum([len(sets[i]) for i in group])[:-1]])
        for k, salt in enumerate(salts):
            h = (hashes ^ salt) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(32)
            h *= np.uint64(0xD6E8FEB86659FD93)
            out[group, k] = np.minimum.reduceat(h, begins)

    for i, s in enumerate(sets):
        if len(s):
            group.append(i)
            size += len(s)
        if size >= _BLOCK:
            flush()
            group, size = [], 0
    if group:
        flush()
    return out


def side_keys(sets: list[np.ndarray], per_side: int, key_hashes: int = KEY_HASHES) -> np.ndarray:
    """The left keys and then the right keys of every set."""
    mins = minhashes(sets, 2 * per_side * key_hashes).reshape(len(sets), 2 * per_side, key_hashes)
    keys = np.broadcast_to(np.arange(1, 2 * per_side + 1, dtype=np.uint64), mins.shape[:2])
    for k in range(key_hashes):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + mins[:, :, k])
    return keys.view(np.int64)


def _sketches(docs: DataFrame, width: int, per_side: int, id_col: str, text_col: str) -> DataFrame:
    """Size, identity and keys of every text's shingle set."""
    def work():
        def run(texts: pa.Array) -> list:
            sets = shingle_sets(texts.cast(pa.binary()).to_pylist(), width)
            keys = side_keys(sets, per_side)
            return [[len(s) for s in sets], [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    pa.array(list(keys[:, :per_side]), pa.list_(pa.int64())),
                    pa.array(list(keys[:, per_side:]), pa.list_(pa.int64()))]

        return run

    return map_texts(docs, "n_shingles long, set_id binary, left_keys array<long>, right_keys array<long>", work,
                     id_col, text_col)


def connecting_links(sets: list[np.ndarray], across: list[bool], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets, as few as connect the same sets as all links do.

    When ``across`` holds both values, only pairs of one value with the other are compared.
    """
    side = np.asarray(across, bool)
    both = side.any() and not side.all()
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    hashes, owner = (lambda h: (h[o := np.argsort(h, kind="stable")], owner[o]))(np.concatenate(sets))
    group = np.arange(len(sets))
    links = []
    for i, own in enumerate(sets):
        if both and not side[i]:
            continue
        starts, ends = np.searchsorted(hashes, own), np.searchsorted(hashes, own, side="right")
        lengths = ends - starts
        at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(owner[at], minlength=len(sets))
        near = 100 * common >= percent * (sizes + sizes[i] - common)
        near &= ~side if both else np.arange(len(sets)) > i
        for j in np.flatnonzero(near & (group != group[i])):
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                links.append((i, int(j)))
    return links


def _blocks(those: Column) -> Column:
    """How many blocks those texts of a group fill; 0 without any."""
    count = F.count_if(those)
    size = F.sum(F.when(those, F.col("bytes")))
    return F.when(count > 0, F.greatest(F.ceil(count / BLOCK_TEXTS), F.ceil(size / BLOCK_BYTES), F.lit(1))).otherwise(
        0).cast("int")


def _link_hubs(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) of the hub of every cluster of several blocks with all its texts.

    ``members`` has cluster, rep, the bytes of its text and how many texts its buckets hold (``shared``).
    """
    # Clusters of several blocks are few: a thousandth of the texts at most, or one per block of bytes.
    large = members.groupBy("cluster").agg(
        _blocks(F.lit(True)).alias("blocks"), F.max_by("rep", F.struct("shared", "rep")).alias("hub")).filter("blocks > 1")
    # The hub's text goes to every block of its cluster, so no task holds the cluster.
    own = F.array(F.struct(F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int").alias("block"), F.lit(False).alias("is_hub")))
    every = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda i: F.struct(i.alias("block"), F.lit(True).alias("is_hub")))
    places = F.when(F.col("rep") == F.col("hub"), F.concat(own, every)).otherwise(own)
    dealt = members.join(F.broadcast(large), "cluster").select("cluster", "rep", places.alias("places")).join(
        texts, "rep").select("cluster", "rep", "text", F.inline("places"))

    def run(table: pa.Table) -> pa.Table:
        sets = shingle_sets(table.column("text").cast(pa.binary()).to_pylist(), width)
        hub = table.column("is_hub").to_pylist().index(True)
        near = []
        for i, own in enumerate(sets):
            common = len(np.intersect1d(own, sets[hub], assume_unique=True))
            if 100 * common >= percent * (len(own) + len(sets[hub]) - common):
                near.append(i)
        reps = table.column("rep")
        return pa.table({"a": reps.take(pa.array([hub] * len(near), pa.int64())), "b": reps.take(pa.array(near, pa.int64()))})

    kind = members.schema["rep"].dataType.simpleString()
    return dealt.groupBy("cluster", "block").applyInArrow(run, f"a {kind}, b {kind}").checkpoint()


def _compare_clusters(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) inside clusters: ``members`` as for the hubs, ``texts`` has rep and text."""
    hub_links = _link_hubs(members, texts, width, percent)
    linked = hub_links.select(F.col("b").alias("rep"), F.lit(True).alias("linked")).distinct()
    members = members.join(linked, "rep", "left").withColumn("linked", F.coalesce("linked", F.lit(False)))
    # Only clusters of several blocks need their numbers of blocks; all others have one.
    sizes = members.groupBy("cluster").agg(
        _blocks(~F.col("linked")).alias("open"), _blocks(F.col("linked")).alias("done")).filter("open != 1 OR done != 0")
    members = members.join(F.broadcast(sizes), "cluster", "left").withColumns(
        {"open": F.coalesce("open", F.lit(1)), "done": F.coalesce("done", F.lit(0))})
    # Blocks of linked texts come last; they meet the others, not one another.
    spread = F.xxhash64("rep")
    block = F.when(F.col("linked"), F.col("open") + F.pmod(spread, F.greatest("done", F.lit(1)))).otherwise(
        F.pmod(spread, F.greatest("open", F.lit(1)))).cast("int")
    last = F.when(F.col("linked"), F.col("open")).otherwise(F.col("open") + F.col("done"))
    dealt = members.filter(last > 0).select("cluster", "rep", block.alias("block"), last.alias("last")).join(
        texts, "rep").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last") - 1))).select(
        "cluster", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
        "block", "rep", "text")

    def run(key, table):
        sets = shingle_sets(table.column("text").cast(pa.binary()).to_pylist(), width)
        across = [b == key[1].as_py() != key[2].as_py() for b in table.column("block").to_pylist()]
        links = connecting_links(sets, across, percent)
        reps = table.column("rep")
        return pa.table({c: reps.take(pa.array([link[k] for link in links], pa.int64())) for k, c in enumerate("ab")})

    kind = members.schema["rep"].dataType.simpleString()
    return dealt.groupBy("cluster", "first", "second").applyInArrow(run, f"a {kind}, b {kind}").unionByName(hub_links)


def _private_shingles(texts: DataFrame, width: int) -> DataFrame:
    """(rep, private): shingles of each text that no other of ``texts`` has."""
    def work():
        return lambda texts: [pa.array([s.view(np.int64) for s in shingle_sets(
            texts.cast(pa.binary()).to_pylist(), width)], pa.list_(pa.int64()))]

    shingles = map_texts(texts, "shingles array<long>", work).select("doc_id", F.explode("shingles").alias("s"))
    alone = shingles.groupBy("s").agg(F.count("*").alias("n"), F.min("doc_id").alias("rep")).filter("n = 1")
    return alone.groupBy("rep").agg(F.count("*").alias("private"))


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id",
                    text_col: str = "text", miss: float = MISS) -> DataFrame:
    """Groups of near duplicates: one row per document.

    Two documents are linked when their sets of ``width``-word shingles have at
    least ``percent`` % of all their shingles in common. Returns the id,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links, its
    own included) and ``kept`` (whether it is its group's smallest). A text with
    fewer words than a shingle has its words as the only one; null and empty texts
    have none and are linked with nothing. Ids name documents: rows that share an
    id share a group. A null id is kept unless it has copies with an id.
    """
    per_side = keys_per_side(percent / 100, miss)
    sketches = _sketches(docs, width, per_side, id_col, text_col).checkpoint()
    # Equal sets are one case from here on: the smallest id stands for them.
    sets = sketches.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("rep")).filter(
        "rep IS NOT NULL").checkpoint()
    reps = sketches.join(sets.withColumnRenamed("set_id", "own_set"), (F.col("doc_id") == F.col("rep"))
                         & (F.col("set_id") == F.col("own_set"))).select("rep", "n_shingles", "left_keys", "right_keys")

    # Keys that at least two sets have, and of each set the tables that join a left one and a right one.
    keys = reps.select("rep", "n_shingles", F.posexplode(F.concat("left_keys", "right_keys")).alias("at", "key"))
    left = F.col("at") < per_side
    tables = keys.withColumn("n", F.count("*").over(Window.partitionBy("key"))).filter("n > 1").groupBy("rep").agg(
        F.collect_set(F.when(left, F.struct(F.col("n_shingles").alias("size"), F.col("key").alias("left")))).alias("lefts"),
        F.collect_set(F.when(~left, F.col("key"))).alias("rights"),
    ).select("rep", "rights", F.inline("lefts")).select("rep", "size", "left", F.explode("rights").alias("right")).select(
        "rep", "size", F.xxhash64("left", "right").alias("bucket"))
    in_bucket = Window.partitionBy("bucket")
    tables = tables.repartition("bucket").distinct().withColumn("n", F.count("*").over(in_bucket)).filter(
        "n > 1").drop("n").checkpoint()

    # Texts that can have a link at all: enough of their shingles are someone else's too.
    candidates = tables.select(F.col("rep").alias("doc_id"), "size").distinct()
    texts = id_and_text(docs, id_col, text_col).join(candidates, "doc_id").dropDuplicates(["doc_id"]).checkpoint()
    hopeful = texts.join(_private_shingles(texts, width).withColumnRenamed("rep", "doc_id"), "doc_id", "left").filter(
        f"(size - coalesce(private, 0)) * 100 >= size * {percent}"
    ).select(F.col("doc_id").alias("rep"), F.octet_length("text").alias("bytes")).checkpoint()
    # Every text's buckets link it with the smallest id of each.
    placed = tables.join(hopeful, "rep").select("bucket", "rep", "bytes").withColumns(
        {"first": F.min("rep").over(in_bucket), "n": F.count("*").over(in_bucket)}).groupBy("rep").agg(
        F.first("bytes").alias("bytes"), F.sum("n").alias("shared"), F.collect_set("first").alias("firsts")).checkpoint()
    clusters = components(placed.select(F.col("rep").alias("a"), F.explode("firsts").alias("b")))
    members = clusters.withColumnsRenamed({"node": "rep", "component": "cluster"}).join(
        placed.drop("firsts"), "rep").checkpoint()
    groups = components(_compare_clusters(members, texts.select(F.col("doc_id").alias("rep"), "text"), width, percent))

    return sketches.join(sets, "set_id", "left").join(groups, F.col("rep") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "rep", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``docs`` with one document left of each group: that with the smallest ``doc_id``.

    Columns stay as they are; exactly repeated rows become one. Null and empty texts stay.
    """
    kept = near_duplicates(docs, percent, width).filter("kept").select(F.col("doc_id").alias("_kept_of_group")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_of_group")), "left_semi").dropDuplicates(["doc_id", "text"])
