"""Draw the documents that look most like a target text, by hashed word runs.

Features are runs of consecutive words. Each falls into a bucket by the CRC-32 of
its bytes; how much more often a bucket occurs in the target than in all documents
is its gain, and a document's weight is its mean gain. Gumbel noise on the weights
turns "the largest scores" into sampling without replacement.

Word counts have a short head and a very long tail. The head (the CRC states of
frequent words and frequent pairs, which give their buckets) is looked up in tables that go
to every task once; the tail takes its CRC directly. A run's CRC continues that of
its first words, so longer runs cost one step each. Both feed the same exact totals.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weir.llm.ordering import number_rows
from weir.llm.texts import map_texts, slices
from weir.session import run_dir

#: A word (or pair) belongs to the head if it makes up at least this share of some stretch of text ...
HEAD_SHARE = 1 / 20_000
#: ... and is among this many most frequent ones.
HEAD_SIZE = 1 << 16
#: Longer words are left to the tail, which bounds the head's bytes.
HEAD_WORD_BYTES = 64

#: ASCII letters and digits and all bytes of other characters make words; A-Z become a-z.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

Head = tuple[dict[bytes, int], dict[tuple[bytes, bytes], int]]


def words_of(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words of some texts, the number of each word in order, and where each text's words begin."""
    plain = pa.array([t.translate(_WORD_BYTES) for t in texts.cast(pa.binary()).to_pylist()], pa.binary())
    split = pc.ascii_split_whitespace(plain.cast(pa.string()))
    values = split.flatten()
    real = pc.not_equal(values, "").to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(real)])
    lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    bounds = before[np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)]
    coded = values.filter(pa.array(real)).dictionary_encode()
    return coded.dictionary.cast(pa.binary()).to_pylist(), coded.indices.to_numpy().astype(np.int64), bounds


def run_buckets(words: list[bytes], at: np.ndarray, bounds: np.ndarray, longest: int, buckets: int,
                head: Head) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to ``longest`` words inside each text, with the text of each run."""
    states, pairs = head
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    known = np.fromiter((states.get(w, -1) for w in words), np.int64, len(words))
    for i in np.flatnonzero(known < 0):
        known[i] = zlib.crc32(words[i])
    crc = known[at] if len(at) else np.zeros(0, np.int64)
    found, owners = [crc % buckets], [owner]
    for width in range(2, longest + 1):
        # Each distinct (state so far, next word) is continued once.
        inside = owner[: len(owner) - width + 1] == owner[width - 1 :] if len(at) >= width else np.zeros(0, bool)
        first = np.flatnonzero(inside)
        if not len(first):
            break
        following = at[first + width - 1]
        keys, where, again = np.unique(crc[first] * len(words) + following, return_index=True, return_inverse=True)
        state = np.empty(len(keys), np.int64)
        for i, k in enumerate(where):
            after = words[following[k]]
            frequent = pairs.get((words[at[first[k]]], after)) if width == 2 else None
            state[i] = zlib.crc32(b" " + after, int(crc[first[k]])) if frequent is None else frequent
        crc = np.zeros(len(at), np.int64)
        crc[first] = state[again]
        found.append(crc[first] % buckets)
        owners.append(owner[first])
    return np.concatenate(found), np.concatenate(owners)


def frequent_features(docs: DataFrame, longest: int, text_col: str = "text") -> Head:
    """The head of the vocabulary: CRC states of frequent words and of frequent pairs.

    Every stretch of text reports the words that make up HEAD_SHARE of it, so no
    word with that share of the whole corpus is missed. What is in the head decides
    about speed only, never about a bucket.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                words, at, bounds = words_of(part.column(0))
                least = max(2, int(len(at) * HEAD_SHARE))
                counts = np.bincount(at, minlength=len(words))
                rows = [(words[i], None, int(counts[i])) for i in np.flatnonzero(counts >= least)]
                if longest > 1 and len(at) > 1:
                    inside = np.ones(len(at) - 1, bool)
                    inside[bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(at))] - 1] = False
                    codes, n = np.unique((at[:-1] * len(words) + at[1:])[inside], return_counts=True)
                    rows += [(words[c // len(words)], words[c % len(words)], int(k))
                             for c, k in zip(codes[n >= least], n[n >= least])]
                rows = [r for r in rows if max(len(r[0]), len(r[1] or b"")) <= HEAD_WORD_BYTES]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary()),
                     pa.array([r[2] for r in rows], pa.int64())], ["word", "after", "n"])

    texts = docs.select(F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    counted = texts.mapInArrow(run, "word binary, after binary, n long").groupBy("word", "after").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "word", "after").limit(HEAD_SIZE).collect()
    states = {bytes(r["word"]): zlib.crc32(bytes(r["word"])) for r in top if r["after"] is None}
    pairs = {(bytes(r["word"]), bytes(r["after"])): zlib.crc32(bytes(r["word"]) + b" " + bytes(r["after"]))
             for r in top if r["after"] is not None}
    return states, pairs


def bucket_totals(docs: DataFrame, longest: int, buckets: int, head: Head, text_col: str = "text") -> np.ndarray:
    """How many features of all ``docs`` fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                totals += np.bincount(run_buckets(*words_of(part.column(0)), longest, buckets, head)[0], minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    texts = docs.select(F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    totals = np.zeros(buckets, np.int64)
    for r in texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[r["bucket"]] = r["n"]  # one row per bucket
    return totals


def gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to raw probability of every bucket, rounded down."""
    all_raw, all_target, n = int(raw.sum()), int(target.sum()), len(raw)
    return np.array([
        math.floor(1000 * math.log((int(t) + 1) * (all_raw + n) / ((int(s) + 1) * (all_target + n))))
        for s, t in zip(raw, target)
    ], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000,
             seed: int = 2024, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Weigh all ``docs`` against the texts of ``target`` and draw ``percent`` of them.

    Returns for every row its id, ``n_features`` (runs of 1 to ``longest`` words),
    ``weight``, ``score`` (weight plus Gumbel noise fixed by ``seed`` and id) and
    ``rank`` (1, 2, 3, ... for the rows drawn, else null). Only documents of at least
    ``min_words`` words can be drawn. Null and empty texts have no features and weigh
    0; ties go to the smaller id; repeated rows are drawn one by one; an empty target
    or table gives a defined result. Other columns are left out.
    """
    head = frequent_features(docs, longest, text_col)
    gain = gains(bucket_totals(docs, longest, buckets, head, text_col),
                 bucket_totals(target, longest, buckets, head, text_col))

    def work() -> Callable[[pa.Array], list]:
        def weigh(texts: pa.Array) -> list:
            words, at, bounds = words_of(texts)
            found, owner = run_buckets(words, at, bounds, longest, buckets, head)
            n = np.bincount(owner, minlength=len(texts))
            total = np.zeros(len(texts), np.int64)
            np.add.at(total, owner, gain[found])
            return [np.diff(bounds), n, np.where(n > 0, total // np.maximum(n, 1), 0)]

        return weigh

    weighed = map_texts(docs, "n_words long, n_features long, weight long", work, id_col, text_col)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    scored = scored.withColumn("able", F.col("n_words") >= min_words)
    out = run_dir(docs.sparkSession, "target_resampling")
    placed = number_rows(scored, [], [F.desc("able"), F.desc("score"), F.asc("doc_id")], f"{out}/ranked")
    able = docs.sparkSession.read.parquet(f"{out}/ranked").filter("able").count()
    drawn = F.col("able") & (F.col("position") < percent * able // 100)
    return placed.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("position") + 1).alias("rank"))
