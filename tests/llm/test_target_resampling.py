"""Target resampling against a plain-Python version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from weir.llm import target_resampling

SCHEMA = "doc_id long, text string, weight string, rank int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + w]) for w in range(1, longest + 1) for i in range(len(words) - w + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def expected(docs, target, longest, percent=10):
    raw, want = Counter(), Counter()
    for _, t in docs:
        raw.update(features(t, longest)[1])
    for t in target:
        want.update(features(t, longest)[1])
    s, t = sum(raw.values()), sum(want.values())
    gain = lambda b: math.floor(1000 * math.log((want[b] + 1) * (s + 10_000) / ((raw[b] + 1) * (t + 10_000))))
    rows, able = {}, []
    for doc_id, text in docs:
        n_words, found = features(text, longest)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, None]
        if n_words >= 20:
            able.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        rows[doc_id][3] = rank
    return rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = [" ".join(f"w{int(rng.paretovariate(0.7)) % 900}" for _ in range(rng.randrange(60))) for _ in range(300)]
    made += [None, "", " .,", "É é Straße ÄÖ ß漢字 x1-Y2", "A" * 4000 + " b", " ".join(["The same"] * 50_000)] + ["one two " * 15] * 30
    return made


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_weights_and_draw_match_plain_python(spark, texts, longest):
    docs = spark.createDataFrame([(i, t, "w", 0) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    target = [texts[3], texts[7], None, "the same words w1 w2 w3 w1 w2"]
    drawn = target_resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    got = {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in drawn.collect()}
    assert got == expected(list(enumerate(texts)), target, longest)


def test_empty_tables(spark, texts):
    docs = spark.createDataFrame([(i, t, "w", 0) for i, t in enumerate(texts[:40])] + [(None, "no id " * 20, "", 0)] * 2, SCHEMA)
    target = spark.createDataFrame([], "text string")
    assert target_resampling.resample(docs, target, percent=100).filter("rank IS NOT NULL").count() >= 2
    assert target_resampling.resample(docs.limit(0), target).count() == 0
