"""Quality classifier by importance resampling.

Two generative models over hashed n-grams are counted: one of clean labelled
documents (the target), one of all documents (the raw text). The log ratio of
the probabilities they give a document is its importance weight. Documents are
then sampled without replacement, with chances in proportion to their weights,
by adding Gumbel noise to the log weights and taking the k largest.

Words that mark labelled toxic documents count in full, however long the text
around them is: a few insults in good prose are enough to reject it. Where clean
texts quote one now and then, it takes more than one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weir.llm.texts import id_and_text, map_texts, slices
from weir.llm.wordhash import mix, word_hashes

#: Hashed n-grams share this many cells; the models are two tables of this size.
CELLS = 1 << 14
#: Bytes of an n-gram.
GRAM_BYTES = 4
#: Labelled documents that the target model is counted on, at most.
TARGET_ROWS = 20_000
#: Labels of the documents that the target model is counted on.
CLEAN = "quality = 1 AND coalesce(toxic, 0) = 0"
#: Counts that every cell starts with, so that rare n-grams decide nothing.
PRIOR_COUNT = 20.0
#: Log ratios up to this tell of another mix of languages and topics, not of quality.
TOLERANCE = 0.5
#: n-grams overlap and repeat: a text tells as much as this many independent ones, at most.
INDEPENDENT_GRAMS = 200
#: As many documents are sampled as have at least this log weight.
REJECT_BELOW = -12.0
#: A word marks toxic texts if its share of the labelled ones is at least this many times its share of the clean ones ...
MARK_RATIO = 30
#: ... and if it follows at least this many different words there: copies of one text repeat the word before, too.
MARK_CONTEXTS = 5
#: So many marking words make a text toxic that at most this share of the labelled clean ones has as many.
MARKED_CLEAN = 1 / 500
#: What enough marking words add to a text's log weight.
MARK_WEIGHT = 2 * REJECT_BELOW
#: The last two cells count whether a word repeats the one before it.
_REPEATED, _NEW = CELLS, CELLS + 1
#: Turns ASCII characters other than letters and digits into blanks.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all hashed byte n-grams of each text, and where each text's begin."""
    data = np.frombuffer(b"".join(texts) + bytes(GRAM_BYTES), np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    gram = data[: len(data) - GRAM_BYTES].copy()
    for k in range(1, GRAM_BYTES):
        gram |= data[k : len(data) - GRAM_BYTES + k] << np.uint64(8 * k)
    cells = (mix(gram) % np.uint64(CELLS)).astype(np.int64)
    counts = np.maximum(lengths - GRAM_BYTES + 1, 0)
    begins = np.concatenate([[0], np.cumsum(lengths)])
    if len(cells):
        inside = np.ones(len(cells), bool)  # n-grams that run over a text's end
        for k in range(1, GRAM_BYTES):
            ends = begins[1:][lengths >= k] - k
            inside[ends] = False
        cells = cells[inside]
    return cells, np.concatenate([[0], np.cumsum(counts)])


def repeats(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Per text: words equal to the word before, and the other words."""
    words, bounds = word_hashes(texts)
    same = np.zeros(len(words) + 1, np.int64)
    same[1:-1] = words[1:] == words[:-1]
    same[bounds[:-1]] = 0
    total = np.concatenate([[0], np.cumsum(same)])
    again = total[bounds[1:]] - total[bounds[:-1]]
    return again, np.diff(bounds) - again


def plain_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words without case and punctuation, and where each text's begin."""
    return word_hashes([t.translate(_PLAIN) for t in texts], fold_case=True)


def _count_grams(rows: DataFrame) -> DataFrame:
    """n-gram counts per cell, of all rows and of those marked as target."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, CELLS + 2), np.int64)
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").cast(pa.binary()).to_pylist()
                good = np.asarray(part.column("target").to_pylist(), bool)
                for row, chosen in ((0, texts), (1, [t for t, g in zip(texts, good) if g])):
                    again, new = repeats(chosen)
                    counts[row, :CELLS] += np.bincount(features(chosen)[0], minlength=CELLS)
                    counts[row, _REPEATED] += again.sum()
                    counts[row, _NEW] += new.sum()
        cells = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(cells), *map(pa.array, counts[:, cells])], ["cell", "raw", "target"])

    return rows.mapInArrow(run, "cell long, raw long, target long").groupBy("cell").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target")
    )


def _labelled(labels: DataFrame, condition: str, most: int) -> DataFrame:
    """Ids with labels of some kind, or the ``most`` of them with the smallest hashes."""
    ids = labels.filter(condition).select(labels["doc_id"].alias("doc_id")).dropna()
    return ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def fit_ratios(docs: DataFrame, labels: DataFrame, target_rows: int = TARGET_ROWS,
               id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Log ratio of target to raw probability of every cell.

    The raw model counts all documents. The target model counts those labelled
    clean (quality 1, not toxic), or the ``target_rows`` of them with the smallest
    hashes. Without any such document every ratio is 0.
    """
    chosen = _labelled(labels, CLEAN, target_rows)
    rows = id_and_text(docs, id_col, text_col).join(
        F.broadcast(chosen.withColumn("target", F.lit(True))), "doc_id", "left"  # target_rows bounds it
    )
    rows = rows.select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"))
    counts = np.zeros((2, CELLS + 2))
    for r in _count_grams(rows).collect():  # CELLS + 2 rows at most
        counts[:, r["cell"]] = r["raw"], r["target"]
    if not counts[1].sum():
        return np.zeros(CELLS + 2)
    ratios = np.zeros(CELLS + 2)
    for cells in (slice(0, CELLS), slice(CELLS, CELLS + 2)):  # two models: n-grams, repetition
        raw, target = counts[:, cells]
        expected = raw * target.sum() / max(raw.sum(), 1)
        ratios[cells] = np.log((target + PRIOR_COUNT) / (expected + PRIOR_COUNT))
    ratios = np.sign(ratios) * np.maximum(np.abs(ratios) - TOLERANCE, 0)
    return ratios


class Marks(NamedTuple):
    """Sorted hashes of the words that mark toxic texts, and how many of them make a text toxic."""

    words: np.ndarray
    least: int = 1

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Marking words of each text, repeated ones included."""
        if not len(self.words):
            return np.zeros(len(texts), np.int64)
        words, bounds = plain_words(texts)
        marked = self.words[np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)] == words
        total = np.concatenate([[0], np.cumsum(marked)])
        return total[bounds[1:]] - total[bounds[:-1]]


def _count_words(rows: DataFrame) -> DataFrame:
    """Toxic and clean texts per word, and in ``contexts`` one bit for (almost) each word it follows in toxic ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                toxic = np.asarray(part.column("toxic").to_pylist(), bool)
                words, bounds = plain_words(part.column("text").cast(pa.binary()).to_pylist())
                owner = np.repeat(np.arange(len(toxic)), np.diff(bounds))
                before = np.concatenate([np.zeros(1, np.uint64), words])
                before[bounds[:-1]] = 0
                bits = np.where(toxic[owner], np.uint64(1) << (mix(before[:-1]) % np.uint64(64)), np.uint64(0))
                found, at = np.unique(words, return_inverse=True)
                contexts = np.zeros(len(found), np.uint64)
                np.bitwise_or.at(contexts, at, bits)
                text, word = np.divmod(np.unique(owner * max(len(found), 1) + at), max(len(found), 1))
                marked = np.bincount(word, toxic[text], len(found)).astype(np.int64)
                clean = np.bincount(word, minlength=len(found)) - marked
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(marked), pa.array(clean), pa.array(contexts.view(np.int64))],
                    ["word", "toxic", "clean", "contexts"])

    return rows.mapInArrow(run, "word long, toxic long, clean long, contexts long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_or("contexts").alias("contexts"))


def find_marks(docs: DataFrame, labels: DataFrame, most_rows: int = TARGET_ROWS,
               id_col: str = "doc_id", text_col: str = "text") -> Marks:
    """The words that mark toxic texts, told from labelled toxic and clean ones.

    At most ``most_rows`` documents of each kind are read.
    """
    chosen = _labelled(labels, "toxic = 1", most_rows).withColumn("toxic", F.lit(True)).unionByName(
        _labelled(labels, CLEAN, most_rows).withColumn("toxic", F.lit(False)))
    rows = id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").checkpoint()
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
    telling = F.col("toxic") * n_clean >= MARK_RATIO * n_toxic * (F.col("clean") + 1)
    words = _count_words(rows).filter(telling & (F.bit_count("contexts") >= MARK_CONTEXTS)).select("word")
    marks = Marks(np.sort(np.array([r["word"] for r in words.collect()], np.int64).view(np.uint64)))  # most_rows bounds it
    if not len(marks.words):
        return marks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([pa.array(marks.count(part.column("text").cast(pa.binary()).to_pylist()))], ["n"])

    marked = rows.filter("NOT toxic").mapInArrow(run, "n long").filter("n > 0").groupBy("n").count().collect()
    least, above = 1, sum(r["count"] for r in marked)
    for r in sorted(marked):
        if above <= MARKED_CLEAN * n_clean:
            break
        least, above = r["n"] + 1, above - r["count"]
    return marks._replace(least=least)


def log_weights(texts: list[bytes], ratios: np.ndarray, marks: Marks) -> np.ndarray:
    """Importance weight (log) of every text; 0 for an empty one."""
    cells, bounds = features(texts)
    total = np.concatenate([[0.0], np.cumsum(ratios[cells])])
    again, new = repeats(texts)
    weights = total[bounds[1:]] - total[bounds[:-1]] + again * ratios[_REPEATED] + new * ratios[_NEW]
    return weights * INDEPENDENT_GRAMS / (np.diff(bounds) + INDEPENDENT_GRAMS) + MARK_WEIGHT * (marks.count(texts) >= marks.least)


def take_largest(rows: DataFrame, k: int, key: str, ties: list[str]) -> DataFrame:
    """Exactly ``k`` rows with the largest ``key`` (a long), ties broken by ``ties``.

    The k-th key is found by counting rows in ever narrower ranges, so no task
    sorts the table. ``rows`` is read several times: pass a stored table.
    """
    edges = rows.agg(F.min(key), F.max(key), F.count(key)).first()
    low, high, n = edges
    if k >= (n or 0):
        return rows.filter(F.col(key).isNotNull())
    if k <= 0:
        return rows.limit(0)
    above = 0
    while True:
        width = (high - low) // 1024 + 1
        part = F.expr(f"(`{key}` - ({low})) div {width}")
        bins = rows.filter(F.col(key).between(low, high)).groupBy(part.alias("bin")).agg(
            F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high")
        )
        for b in sorted(bins.collect(), key=lambda r: -r["bin"]):  # about 1,024 rows
            if above + b["n"] >= k:
                break
            above += b["n"]
        low, high = b["low"], b["high"]
        if b["n"] <= 10_000 or low == high:
            break
    edge = rows.filter(F.col(key).between(low, high)).orderBy(F.desc(key), *ties).limit(k - above)
    return rows.filter(F.col(key) > high).unionByName(edge)


def sample_quality(docs: DataFrame, labels: DataFrame, seed: int = 17, target_rows: int = TARGET_ROWS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that importance resampling keeps: their id and ``log_weight``.

    As many are kept as have a log weight of REJECT_BELOW or more; which ones is
    drawn by Gumbel top-k, so only documents near that line depend on chance. The
    draw is fixed by ``seed`` and the id. ``labels`` has ``doc_id``, ``quality``
    and ``toxic``; without clean labels every document is kept. Null and empty
    texts weigh 0 and are kept; repeated rows are drawn together.
    """
    ratios = fit_ratios(docs, labels, target_rows, id_col, text_col)
    marks = find_marks(docs, labels, target_rows, id_col, text_col)

    def work():
        return lambda texts: [log_weights(texts.cast(pa.binary()).to_pylist(), ratios, marks)]

    weights = map_texts(docs, "log_weight double", work, id_col, text_col)
    chance = (F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed)), 11) + 0.5) / 2.0**53
    key = ((F.col("log_weight") - F.log(-F.log(chance))) * 1e9).cast("long")
    drawn = weights.withColumn("key", key).checkpoint()  # small: one id and two numbers a document
    k = drawn.filter(F.col("log_weight") >= REJECT_BELOW).count()
    return take_largest(drawn, k, "key", ["doc_id", "log_weight"]).drop("key")


def keep_quality(docs: DataFrame, labels: DataFrame, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` that ``sample_quality`` keeps, with all their columns."""
    kept = sample_quality(docs, labels, seed).select(F.col("doc_id").alias("_kept_by_quality")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_by_quality")), "left_semi")
