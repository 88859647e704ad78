"""Best-fit packing of documents into fixed-length training sequences.

Documents are dealt to packing groups by a hash, each group small enough for one
task's memory, and packed longest first. A bin carries a bitmap of the sources
and one of the duplicate clusters it holds; a document goes to the fullest bin
that has room and shares neither with it. The search starts at the tightest bin
and steps to the next looser one until a bin is compatible, else opens a new bin.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters a training sequence holds (about 2,000 tokens).
CAPACITY = 8192
#: Documents of one packing group, on average.
GROUP_ROWS = 4096


def pack(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack one group: (document, begin, length, bin, offset in the bin) of each piece.

    A document longer than a bin fills whole bins with its first pieces and packs
    the rest; an empty document takes no room but still gets a place.
    """
    source_bit: dict = {}
    cluster_bit: dict = {}
    placed = []
    bins = 0
    rests = []
    for doc, n in enumerate(lengths):
        begin = 0
        while n - begin > capacity:
            placed.append((doc, begin, capacity, bins, 0))
            begin += capacity
            bins += 1
        rests.append((begin - n, doc, begin))
    open_bins: list[tuple[int, int]] = []  # (room left, bin), tightest first
    held: dict[int, tuple[int, int]] = {}
    for minus, doc, begin in sorted(rests):
        need = -minus
        source = 1 << source_bit.setdefault(sources[doc], len(source_bit))
        cluster = 1 << cluster_bit.setdefault(clusters[doc], len(cluster_bit))
        at = bisect_left(open_bins, (need, -1))
        while at < len(open_bins):
            has = held[open_bins[at][1]]
            if not (has[0] & source or has[1] & cluster):
                break
            at += 1
        if at < len(open_bins):
            room, into = open_bins.pop(at)
        else:
            room, into, has = capacity, bins, (0, 0)
            bins += 1
        placed.append((doc, begin, need, into, capacity - room))
        held[into] = (has[0] | source, has[1] | cluster)
        if room > need or not need:
            insort(open_bins, (room - need, into))
    return placed


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", group_rows: int = GROUP_ROWS, length_col: str | None = None,
                   cluster_col: str | None = None) -> DataFrame:
    """Where every document goes: one row for each piece of it.

    Returns the id, ``begin`` and ``length`` (the piece, in characters of the
    text), ``bin`` (unique over the table) and ``bin_offset``. No bin holds two
    documents of one source or two equal texts. Null texts count as empty, null
    sources as one source; an empty document has one piece of length 0. Repeated
    rows are packed once each, into different bins.

    ``length_col`` holds lengths in another unit, such as tokens; ``capacity`` and
    the pieces are then in that unit, and null or negative lengths count as 0.
    ``cluster_col`` names each document's duplicate cluster, such as the
    ``component_id`` of near duplicates, to keep near copies apart too; where it
    is null, equal texts are.
    """
    return _places(docs, capacity, id_col, text_col, source_col, group_rows, length_col, cluster_col).drop("text_hash")


def _places(docs: DataFrame, capacity: int, id_col: str = "doc_id", text_col: str = "text",
            source_col: str = "source", group_rows: int = GROUP_ROWS, length_col: str | None = None,
            cluster_col: str | None = None) -> DataFrame:
    """The rows of ``pack_documents`` with ``text_hash``, which tells texts under one id apart."""
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    groups = max(1, round(docs.count() / group_rows))
    length = F.greatest(F.coalesce(docs[length_col], F.lit(0)), F.lit(0)) if length_col else F.length(text)
    cluster = F.xxhash64(text)
    if cluster_col:
        cluster = F.when(docs[cluster_col].isNotNull(), F.xxhash64(docs[cluster_col], F.lit("cluster"))).otherwise(cluster)
    rows = docs.select(
        docs[id_col].alias("doc_id"), length.cast("long").alias("length"), docs[source_col].cast("string").alias("source"),
        cluster.alias("cluster"), F.xxhash64(text).alias("text_hash"),
        F.pmod(F.xxhash64(docs[id_col].cast("string"), text, F.lit("pack")), F.lit(groups)).alias("pack_group"),
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(key, table):
        # Equal input rows are interchangeable, so this order fixes the result.
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("text_hash", "ascending"), ("cluster", "ascending")])
        got = pack(*(table.column(c).to_pylist() for c in ("length", "source", "cluster")), capacity)
        doc, begin, length, into, offset = (list(c) for c in zip(*got))
        return pa.table({
            "doc_id": table.column("doc_id").take(pa.array(doc, pa.int64())),
            "begin": pa.array(begin, pa.int64()), "length": pa.array(length, pa.int64()),
            "bin": pa.array([b * groups + key[0].as_py() for b in into], pa.int64()),
            "bin_offset": pa.array(offset, pa.int64()),
            "text_hash": table.column("text_hash").take(pa.array(doc, pa.int64())),
        })

    return rows.groupBy("pack_group").applyInArrow(
        run, f"doc_id {id_type}, begin long, length long, bin long, bin_offset long, text_hash long"
    )


def packed_sequences(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The training sequences themselves: one row per bin with its documents' texts.

    Returns ``bin``, ``doc_ids`` and ``texts`` (pieces in order) and ``n_chars``.
    ``docs`` has the columns of documents; ids may be null or repeat.
    """
    places = _places(docs, capacity)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Equal rows share one text here, so every piece finds exactly one.
    texts = texts.withColumn("text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "text_hash"])
    same = places["doc_id"].eqNullSafe(texts["doc_id"]) & (places["text_hash"] == texts["text_hash"])
    pieces = places.join(texts, same).select(
        "bin", "bin_offset", places["doc_id"], "length",
        F.expr("substring(text, int(begin) + 1, int(length))").alias("text"),
    )
    inside = F.sort_array(F.collect_list(F.struct("bin_offset", "length", "doc_id", "text")))
    return pieces.groupBy("bin").agg(inside.alias("p"), F.sum("length").alias("n_chars")).select(
        "bin", F.col("p.doc_id").alias("doc_ids"), F.col("p.text").alias("texts"), "n_chars"
    )
