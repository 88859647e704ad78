"""Toxicity scores on made-up texts: invented insults, held-out accuracy, and odd rows."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from weir.llm import toxicity

SCHEMA = "doc_id long, text string, score double, toxic int, features string"


def text_of(rng, toxic, n=80):
    words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice(['lan', 'mir', 'tok', 'sen'])}{i % 9}x" for i in range(n)]
    if toxic:  # insults made up for the test: two words and an inflected stem
        for _ in range(rng.randrange(2, 5)):
            words.insert(rng.randrange(n), rng.choice(["blorpface", "grunzel", "snarf" + rng.choice(["ed", "ing", "est"])]))
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def made():
    rng = random.Random(11)
    return [(i, text_of(rng, i % 5 == 0), 0.0, 9, "x") for i in range(600)]


def test_held_out_texts_and_odd_rows(spark, made):
    labels = spark.createDataFrame([(r[0], int(r[0] % 5 == 0)) for r in made if r[0] % 3] + [(None, 1), (3, None)],
                                   "doc_id long, toxic int")
    odd = [(1000, None, 0.0, 9, "x"), (1001, "", 0.0, 9, "x"), (1002, " \n", 0.0, 9, "x"), (None, "no id", 0.0, 9, "x"),
           (1003, "you gr0nzel and grunzel", 0.0, 9, "x"), (1004, "w " * 300_000, 0.0, 9, "x"), (1004, "w " * 300_000, 0.0, 9, "x")]
    docs = spark.createDataFrame(made + odd, SCHEMA).repartition(4)
    rows = toxicity.score_toxicity(docs, labels).collect()
    assert len(rows) == len(made) + len(odd) and all(0 <= r["score"] <= 1 for r in rows)
    score = {r["doc_id"]: r["score"] for r in rows}
    held_out = [i for i in range(600) if i % 3 == 0]
    assert sum(score[i] >= 0.7 for i in held_out if i % 5 == 0) >= 0.9 * len([i for i in held_out if i % 5 == 0])
    assert not [i for i in held_out if i % 5 and score[i] >= 0.7]
    assert score[1000] == score[1001] == score[1002] < 0.5 and score[1004] < 0.5


def test_without_labels_or_rows(spark, made):
    docs = spark.createDataFrame(made[:20], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r["score"] for r in toxicity.score_toxicity(docs, none).collect()} == {0.0}
    assert toxicity.score_toxicity(docs.limit(0), none).count() == 0


def test_features_see_through_disguise_and_aim():
    seen = toxicity.Scanner({"grunz": 4.0, "scum$": 4.0}).features(
        pa.array(["you are a GRUNZEL !!", "a gr.u.nz3l here", "scummy words", "far away scum", ""]))
    at = dict(zip(toxicity.FEATURES, seen.T))
    assert list(at["heaviest"] > 0) == [True, True, False, True, False]
    assert list(at["disguised_listed"] > 0) == [False, True, False, False, False]
    assert list(at["aimed"] > 0) == [True, False, False, False, False]
    assert at["shouted"][0] > 0 and at["exclaimed"][0] > 0 and not at["shouted"][3]
