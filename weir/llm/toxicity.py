"""Toxicity scores from gradient-boosted trees over a few dense features.

The features are densities: words of a learned lexicon, such words near a second
person ("you"), shouted words, punctuation, and words disguised by digits and signs.
The lexicon holds words and word beginnings (stems of inflected words) that labelled
toxic documents use far more often than clean ones. Trees turn the features into a
raw score, and isotonic regression, fitted on labelled rows that the trees have not
seen, turns that into a probability.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weir.llm.texts import id_and_text, map_texts, slices
from weir.session import run_dir

#: Labelled documents of each kind that the model is fitted on, at most.
TRAINING_ROWS = 10_000
#: Labelled rows fall into this many folds. The lexicon for a fold comes from the others,
#: so that the trees see its hits as they will be on new texts.
FOLDS = 4
#: The rows of this fold calibrate the trees' scores.
CALIBRATION_FOLD = 0
#: Lengths of word beginnings that may enter the lexicon; whole words may too.
STEMS = range(3, 9)
#: A lexicon entry stands in at least this many labelled toxic texts and this share of them ...
LEAST_TEXTS = 3
LEAST_SHARE = 1 / 500
#: ... and is at least this many times as frequent there as in clean ones (log).
LEAST_WEIGHT = np.log(4)
#: Entries from this log ratio on count as strong.
STRONG_WEIGHT = np.log(20)
#: A lexicon word this close to a second person is aimed at somebody.
NEAR = 4
SECOND_PERSON = ("you your yours u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
                 "tú ti tus usted ustedes vosotros").split()
FEATURES = ("strong", "listed", "heaviest", "different", "disguised_listed", "aimed", "second_person", "shouted",
            "exclaimed", "punctuation", "disguised")

_MARKS = string.punctuation + "¿¡«»„“”‘’…–—"
_DISGUISED = r"\pL[^\pL\s]+\pL|[0-9@$!]\pL|\pL[0-9@$]"
_DISGUISE = str.maketrans("013457@$!", "oieastasi")

Lexicon = dict[str, float]


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct tokens between white space, each token's number in order, and the text it stands in."""
    split = pc.utf8_split_whitespace(texts.cast(pa.string()))
    values = split.flatten()
    real = pc.not_equal(values, "")
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    coded = values.filter(real).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64), owner[real.to_numpy(zero_copy_only=False)]


def entries_of(words: pa.Array) -> Iterator[pa.Array]:
    """For each kind of lexicon entry the one that every word may match, or null: stems, then ``word$``."""
    length = pc.utf8_length(words)
    for n in STEMS:
        yield pc.if_else(pc.greater_equal(length, n), pc.utf8_slice_codeunits(words, 0, n), None)
    yield pc.if_else(pc.greater_equal(length, STEMS[0]), pc.binary_join_element_wise(words, "$", ""), None)


def _bare(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), _MARKS)


def _texts_per_entry(texts: pa.Array, known: pa.Array | None) -> tuple[list[str], list[int]]:
    """How many of the texts use each lexicon entry (only ``known`` ones, if given)."""
    found, at, owner = tokens(texts)
    owner, at = np.divmod(np.unique(owner * max(len(found), 1) + at), max(len(found), 1))
    names, counts = [], []
    for entry in entries_of(_bare(found)):
        if known is not None:
            entry = pc.if_else(pc.is_in(entry, known), entry, None)
        coded = entry.dictionary_encode()
        number = coded.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)[at]
        n = max(len(coded.dictionary), 1)
        once = np.unique((owner * n + number)[number >= 0]) % n
        names += coded.dictionary.to_pylist()
        counts += np.bincount(once, minlength=len(coded.dictionary)).tolist()
    return names, counts


def _entry_counts(rows: DataFrame, known: list[str] | None = None) -> DataFrame:
    """(entry, fold, n): labelled texts of each fold that use an entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None if known is None else pa.array(known, pa.string())
        for batch in batches:
            for part in slices(batch):
                fold = part.column("fold").to_numpy()
                for f in np.unique(fold):
                    names, counts = _texts_per_entry(part.column("text").filter(pa.array(fold == f)), wanted)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, pa.string()), pa.array([int(f)] * len(names), pa.int32()), pa.array(counts, pa.int64())],
                        ["entry", "fold", "n"])

    return rows.select("doc_id", "text", "fold").mapInArrow(run, "entry string, fold int, n long").groupBy(
        "entry", "fold").agg(F.sum("n").alias("n"))


def learn_lexicons(rows: DataFrame) -> list[Lexicon]:
    """One lexicon for each fold, learned from the other folds, and last one from all ``rows``.

    ``rows`` has ``text``, ``fold`` and ``toxic``; callers bound its size.
    """
    sizes = np.zeros((2, FOLDS))
    for r in rows.groupBy("toxic", "fold").count().collect():
        sizes[r["toxic"], r["fold"]] = r["count"]
    toxic, clean = rows.filter("toxic = 1"), rows.filter("toxic = 0")
    per_fold = F.map_from_entries(F.collect_list(F.struct("fold", "n"))).alias("n")
    least = max(LEAST_TEXTS, LEAST_SHARE * sizes[1].sum())
    common = _entry_counts(toxic).groupBy("entry").agg(per_fold, F.sum("n").alias("all")).filter(F.col("all") >= least)
    used = {r["entry"]: r["n"] for r in common.collect()}
    unused = {r["entry"]: r["n"] for r in _entry_counts(clean, list(used)).groupBy("entry").agg(per_fold).collect()}
    lexicons = []
    for left_out in [*range(FOLDS), None]:
        inside = [f for f in range(FOLDS) if f != left_out]
        n_clean, n_toxic = sizes[:, inside].sum(axis=1)
        lexicon = {}
        for entry, counts in used.items():
            n = sum(counts.get(f, 0) for f in inside)
            if n >= LEAST_TEXTS:
                others = sum(unused.get(entry, {}).get(f, 0) for f in inside)
                weight = np.log((n - n**0.5) / n_toxic * max(n_clean, 1) / (others + 1))
                if weight >= LEAST_WEIGHT:
                    lexicon[entry] = float(weight)
        lexicons.append(lexicon)
    return lexicons


class Scanner:
    """Features of texts under one lexicon."""

    def __init__(self, lexicon: Lexicon):
        self.entries = pa.array(list(lexicon), pa.string())
        self.weights = np.array([*lexicon.values(), 0.0])  # the last one for words that are not listed

    def weigh(self, words: pa.Array) -> np.ndarray:
        """The largest weight among the entries that each word matches, or 0."""
        best = np.zeros(len(words))
        for entry in entries_of(words):
            at = pc.index_in(entry, self.entries).fill_null(-1).to_numpy(zero_copy_only=False)
            best = np.maximum(best, np.where(pc.is_valid(entry).to_numpy(zero_copy_only=False), self.weights[at], 0))
        return best

    def features(self, texts: pa.Array) -> np.ndarray:
        """One row of FEATURES per text; zeros for an empty one."""
        found, at, owner = tokens(texts)
        bare = _bare(found)
        flags = lambda mask: pc.fill_null(mask, False).to_numpy(zero_copy_only=False).astype(float)
        weight = self.weigh(bare)
        disguised = flags(pc.match_substring_regex(pc.utf8_lower(found), _DISGUISED))
        odd = np.flatnonzero(disguised)
        plain = [re.sub(r"(.)\1\1+", r"\1", re.sub(r"[\W\d_]", "", w.lower().translate(_DISGUISE)))
                 for w in found.take(pa.array(odd)).to_pylist()]
        behind = np.zeros(len(found))
        behind[odd] = np.where(weight[odd] > 0, 0, self.weigh(pa.array(plain, pa.string())))
        second = flags(pc.is_in(bare, pa.array(SECOND_PERSON)))
        shouted = flags(pc.and_(pc.utf8_is_upper(found), pc.greater(pc.utf8_length(bare), 1)))
        exclaimed = pc.count_substring_regex(found, "[!?]").to_numpy(zero_copy_only=False)
        marks = pc.count_substring_regex(found, r"[^\pL\pN]").to_numpy(zero_copy_only=False)

        n = len(texts)
        words = np.maximum(np.bincount(owner, minlength=n), 1)
        rate = lambda values: 100 * np.bincount(owner, values, n) / words
        heavy = np.maximum(weight, behind)[at]
        heaviest = np.zeros(n)
        np.maximum.at(heaviest, owner, heavy)
        listed = np.flatnonzero(heavy >= STRONG_WEIGHT)
        different = np.unique(owner[listed] * max(len(found), 1) + at[listed]) // max(len(found), 1)
        addressed = np.flatnonzero(second[at])
        aimed = np.zeros(len(at))
        for step in range(-NEAR, NEAR + 1):
            near = addressed[(addressed + step >= 0) & (addressed + step < len(at))]
            near = near[owner[near] == owner[near + step]] + step
            aimed[near] = heavy[near] > 0
        return np.column_stack([
            rate(heavy >= STRONG_WEIGHT), rate(heavy > 0), heaviest, np.log1p(np.bincount(different, minlength=n)),
            rate(behind[at] > 0), rate(aimed), rate(second[at]), rate(shouted[at]), rate(exclaimed[at]), rate(marks[at]),
            rate(disguised[at]),
        ])


def _labelled(docs: DataFrame, labels: DataFrame, most: int, id_col: str, text_col: str) -> DataFrame:
    """Labelled documents with ``toxic`` and ``fold``: all, or of each kind the ``most`` with the smallest hashes.

    Equal texts fall into one fold. A document with several labels counts as toxic if one says so.
    """
    marked = labels.filter("toxic IN (0, 1)").groupBy(F.col("doc_id").alias("of")).agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = None
    for kind in (0, 1):
        part = marked.filter(F.col("toxic") == kind).orderBy(F.xxhash64("of"), "of").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = id_and_text(docs, id_col, text_col)
    rows = texts.join(F.broadcast(chosen), texts["doc_id"] == chosen["of"])  # 2 * most rows at most
    return rows.select("doc_id", "text", "toxic", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold"))


class Model(NamedTuple):
    """What tells toxic texts; ``trees`` and ``curve`` are None where labels were lacking."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None = None
    curve: IsotonicRegressionModel | None = None
    share: float = 0.0  # of toxic ones among the labelled texts

    def scan(self) -> Callable[[pa.Array], pa.Array]:
        """The features of texts, for use in a Python worker."""
        scanner = Scanner(self.lexicon)
        return lambda texts: pa.array(list(scanner.features(texts)), pa.list_(pa.float64()))

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``score`` in place of ``features``."""
        if self.trees is None:
            return rows.drop("features").withColumn("score", F.lit(self.share))
        kept = [c for c in rows.columns if c != "features"]
        raw = vector_to_array("probability")[1].alias("raw")
        scored = self.trees.transform(rows.withColumn("features", array_to_vector("features"))).select(*kept, raw)
        if self.curve is None:
            return scored.withColumnRenamed("raw", "score")
        # The curve has level stretches; a hundredth of the raw score keeps their order.
        score = 0.99 * F.col("likely") + 0.01 * F.col("raw")
        return self.curve.transform(scored).select(*kept, score.alias("score"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
                 id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Learn from ``labels`` (``doc_id`` and ``toxic``: 1, 0 or null), at most ``training_rows`` of each kind."""
    spark, out = docs.sparkSession, run_dir(docs.sparkSession, "toxicity")
    _labelled(docs, labels, training_rows, id_col, text_col).write.parquet(f"{out}/labelled")
    rows = spark.read.parquet(f"{out}/labelled")
    kinds = {(r["toxic"], r["calibrates"]) for r in rows.groupBy(
        "toxic", (F.col("fold") == CALIBRATION_FOLD).alias("calibrates")).count().collect()}
    if not {(0, False), (1, False)} <= kinds:
        return Model({}, share=rows.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0])
    *for_folds, lexicon = learn_lexicons(rows)

    def training(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                fold = part.column("fold").to_numpy()
                for f in np.unique(fold):
                    own = part.filter(pa.array(fold == f))
                    yield pa.RecordBatch.from_arrays(
                        [Model(for_folds[f]).scan()(own.column("text")), own.column("toxic"), own.column("fold")],
                        ["features", "toxic", "fold"])

    features = rows.select("doc_id", "text", "toxic", "fold").mapInArrow(training, "features array<double>, toxic int, fold int")
    features.coalesce(4).write.parquet(f"{out}/features")  # 2 * training_rows short rows
    known = spark.read.parquet(f"{out}/features")
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=7).fit(
        known.filter(F.col("fold") != CALIBRATION_FOLD).withColumn("features", array_to_vector("features")))
    model = Model(lexicon, trees)
    if {t for t, calibrates in kinds if calibrates} != {0, 1}:
        return model
    unseen = model.score(known.filter(F.col("fold") == CALIBRATION_FOLD)).withColumnRenamed("score", "raw")
    return model._replace(curve=IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="likely").fit(
        unseen.withColumn("toxic", F.col("toxic").cast("double"))))


def score_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the toxicity ``score`` (0 to 1) of every row of ``docs``.

    See ``fit_toxicity`` for the labels. Without both kinds among them every score is
    the share of toxic ones (0 without any). Null and empty texts are scored like
    texts without any hit; equal texts score alike, whatever their other columns.
    """
    model = fit_toxicity(docs, labels, training_rows, id_col, text_col)

    def work() -> Callable[[pa.Array], list]:
        scan = Model(lexicon).scan()
        return lambda texts: [scan(texts)]

    lexicon = model.lexicon  # workers need no more of the model
    return model.score(map_texts(docs, "features array<double>", work, id_col, text_col))
