"""Exact BM25 top-k search: an inverted index per shard, pruned by block maxima.

Documents are dealt to shards by a hash. Each shard has an inverted index. A query
first adds up its rare words, whose postings are few. Common words have the largest
impact that each has in each block of neighbouring documents; the sums of these maxima,
one matrix product for many queries, bound what common words can add. Only documents
whose bound reaches the k-th score of the likeliest ones are scored in full. All shards
use the term statistics of the whole corpus, so merging their top k gives exactly the
top k of the corpus. Indexes and groups of queries are stored once, and every pair of
them is one task that reads both: queries are not copied to each shard, so what is
stored and shuffled grows with the corpus and not with its square.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weir.llm.texts import id_and_text, map_texts
from weir.llm.wordhash import word_hashes

#: BM25's term saturation and length normalisation.
K1, B = 1.2, 0.75
#: Words with this inverse document frequency or less are common: a sixteenth of all documents or more hold them.
COMMON_IDF = math.log(16)
#: Documents in a block, and in a shard on average (long texts make for more shards).
BLOCK_DOCS = 2
SHARD_DOCS = 8192
SHARD_BYTES = 32 << 20
#: Words of all the queries in a group, on average.
GROUP_WORDS = 1_000_000
#: Queries whose bounds are summed in one matrix product.
QUERIES_AT_ONCE = 64


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of several half-open ranges, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def build_postings(ids: list[int], texts: list[bytes]) -> tuple[bytes, int]:
    """The inverted index of some documents, packed in the smallest number types that hold it, and their number of words."""
    words, bounds = word_hashes(texts, fold_case=True)
    lengths = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), lengths)
    terms, term = np.unique(words, return_inverse=True)
    # Documents with the same most frequent term lie together, so that the
    # block maxima tell languages and kinds of text apart.
    common = np.argsort(np.argsort(-np.bincount(term, minlength=len(terms)), kind="stable"))
    topic = np.full(len(texts), len(terms))
    np.minimum.at(topic, owner, common[term])
    order = np.lexsort((lengths, topic))
    place = np.argsort(order)
    posting, tf = np.unique(term * max(len(texts), 1) + place[owner], return_counts=True)
    term, doc = np.divmod(posting, max(len(texts), 1))
    small = lambda a: a.astype(np.min_scalar_type(a.max(initial=0)))
    packed = io.BytesIO()
    np.savez(packed, ids=np.asarray(ids, np.int64)[order], lengths=small(lengths[order]), terms=terms,
             sizes=small(np.bincount(term, minlength=len(terms))), doc=small(doc), tf=small(tf))
    return packed.getvalue(), len(words)


class ShardIndex:
    """A shard's inverted index with the weights of a group of queries, and the block maxima of its common words."""

    def __init__(self, postings: bytes, mean_words: float, terms: np.ndarray, idf: np.ndarray) -> None:
        """``terms`` and ``idf`` are those of all queries, one query after the other."""
        with np.load(io.BytesIO(postings)) as packed:
            self.ids, known, lengths, sizes, self.doc, tf = (
                packed[name] for name in ("ids", "terms", "lengths", "sizes", "doc", "tf"))
        self.starts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        self.at = np.searchsorted(known, terms)
        held = self.at < len(known)
        held[held] = known[self.at[held]] == terms[held]
        self.at[~held] = -1
        weight = np.zeros(len(known))
        weight[self.at[held]] = idf[held]
        norm = K1 * (1 - B + B * lengths / max(mean_words, 1e-9))
        self.impact = tf * (K1 + 1) / (tf + norm[self.doc])
        self.impact *= np.repeat(weight, sizes)

        common = np.flatnonzero((weight > 0) & (weight <= COMMON_IDF))
        self.column = np.full(len(known), -1)
        self.column[common] = np.arange(len(common))
        self.n_blocks = -(-len(self.ids) // BLOCK_DOCS)
        self.common = np.zeros((self.n_blocks * BLOCK_DOCS, len(common)))
        posting = _ranges(self.starts[common], self.starts[common + 1])
        self.common[self.doc[posting], np.repeat(np.arange(len(common)), sizes[common])] = self.impact[posting]
        self.block_max = self.common.reshape(self.n_blocks, BLOCK_DOCS, len(common)).max(axis=1).T

    def score(self, docs: np.ndarray, rare: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Whole scores of some documents: their sums of rare words and, word by word, the common ones.

        Words are added in the same order in every shard, so equal texts score exactly alike.
        """
        return rare[docs] + np.cumsum(self.common[docs[:, None], columns], axis=1)[:, -1] if len(columns) else rare[docs]

    def top(self, bounds: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the k best documents for each query, ties by id.

        ``bounds`` tells where each query's terms start, and has one more entry than there are queries.
        """
        for first in range(0, len(bounds) - 1, QUERIES_AT_ONCE):
            asked = [self.at[a:b] for a, b in zip(bounds[first : first + QUERIES_AT_ONCE], bounds[first + 1 :])]
            asked = [at[at >= 0] for at in asked]
            columns = [column[column >= 0] for column in (self.column[at] for at in asked)]
            holds = np.zeros((len(asked), len(self.block_max)))
            holds[np.repeat(np.arange(len(asked)), [len(c) for c in columns]), np.concatenate(columns)] = 1
            for at, own, most in zip(asked, columns, holds @ self.block_max):
                at = at[self.column[at] < 0]
                posting = _ranges(self.starts[at], self.starts[at + 1])
                rare = np.bincount(self.doc[posting], self.impact[posting], self.n_blocks * BLOCK_DOCS)
                bound = (rare.reshape(-1, BLOCK_DOCS) + most[:, None]).ravel()
                least = 0.0
                if len(bound) > 2 * k:
                    likely = np.argpartition(bound, -2 * k)[-2 * k :]
                    least = np.partition(self.score(likely, rare, own), -k)[-k]
                docs = np.flatnonzero((bound > 0) & (bound >= least * (1 - 1e-9)))
                scores = self.score(docs, rare, own)
                docs, scores = docs[scores > 0], scores[scores > 0]
                best = np.lexsort((self.ids[docs], -scores))[:k]
                yield self.ids[docs[best]], scores[best]


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The k best documents for every query text: ``query_id, rank, doc_id, score``.

    ``docs`` and ``queries`` have the same id and text columns. A query is all the
    distinct words of its text, A-Z read as a-z. Only documents that share a word
    with the query are found, so empty and null texts neither find nor are found.
    Equal scores rank by id. Ids are whole numbers and not null; rows without id
    are left out.
    """
    docs = id_and_text(docs, id_col, text_col).filter("doc_id IS NOT NULL")
    queries = id_and_text(queries, id_col, text_col).filter("doc_id IS NOT NULL")

    def terms_of():
        def run(texts: pa.Array) -> list:
            words, bounds = word_hashes(texts.cast(pa.binary()).to_pylist(), fold_case=True)
            return [np.diff(bounds), pa.array([np.unique(words[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])],
                                              pa.list_(pa.int64()))]

        return run

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The index of the one shard in a partition."""
        ids, texts = [], []
        for batch in batches:
            ids += batch.column("doc_id").to_pylist()
            texts += batch.column("text").cast(pa.binary()).to_pylist()
        if ids:
            postings, n_words = build_postings(ids, texts)
            yield pa.RecordBatch.from_arrays([pa.array([postings], pa.binary()), pa.array([n_words])], ["postings", "n_words"])

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents per term of each shard."""
        for batch in batches:
            for postings in batch.column("postings"):
                with np.load(io.BytesIO(postings.as_buffer())) as packed:
                    terms, sizes = packed["terms"].view(np.int64), packed["sizes"].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(sizes)], ["term", "df"])

    n, n_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    shards = max(1, -(-n // SHARD_DOCS), -(-(n_bytes or 0) // SHARD_BYTES))
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", shard.alias("shard"))
    indexes = dealt.repartitionById(shards, "shard").select("doc_id", "text").mapInArrow(
        build, "postings binary, n_words long").checkpoint()

    mean_words = (indexes.agg(F.sum("n_words")).first()[0] or 0) / max(n, 1)
    df = indexes.select("postings").mapInArrow(frequencies, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    wanted = map_texts(queries, "n long, terms array<long>", terms_of).select(
        F.col("doc_id").alias("query_id"), F.explode("terms").alias("term")).checkpoint()
    weighted = wanted.join(df, "term").groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct(
        "term", F.log1p((n - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("idf")))).alias("terms"))
    groups = max(1, -(-wanted.count() // GROUP_WORDS))
    group = F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int")
    asked = weighted.groupBy(group.alias("group")).agg(F.collect_list(F.struct(
        F.col("query_id").cast("long").alias("query_id"), F.col("terms.term").alias("term"), F.col("terms.idf").alias("idf"),
    )).alias("queries")).repartitionById(groups, "group").select("queries").checkpoint()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of a shard for each query of a group."""
        for batch in batches:
            for postings, queries in zip(batch.column("postings"), batch.column("queries")):
                query_ids, terms, idf = queries.values.flatten()
                bounds = np.cumsum([0, *pa.compute.list_value_length(terms).to_pylist()])
                index = ShardIndex(postings.as_buffer(), mean_words, terms.flatten().to_numpy().view(np.uint64),
                                   idf.flatten().to_numpy())
                found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
                for query, (best, scores) in zip(query_ids.to_pylist(), index.top(bounds, k)):
                    found.append((np.full(len(best), query), best, scores))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "doc_id", "score"])

    # The hint keeps both sides where they are stored: each pair of partitions is a task.
    hits = indexes.select("postings").hint("shuffle_replicate_nl").crossJoin(asked).mapInArrow(run, "query_id long, doc_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score")
