"""The corpus pipeline end to end on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    rng = random.Random(4)
    clean = [" ".join(f"w{rng.randrange(3000)}" for _ in range(200)) for _ in range(80)]
    near = [clean[0] + " more", clean[0]]
    leak = [clean[1][:300] + ' password = "made0up1value2" ' + clean[2][:300]]  # a made-up credential
    junk = [" ".join(f"w{rng.randrange(300)}$$$%%" for _ in range(200)) for _ in range(20)]
    texts = [*clean, *near, *leak, *junk]
    rows = [(i, t, "en", f"s{i % 5}", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 80), 0) for i in [*range(0, 80, 2), *range(83, 103, 2)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    held = {i for r in rows for i in r["doc_ids"]}
    assert held == {*range(80), 82}
    assert "made0up1value2" not in "".join(t for r in rows for t in r["texts"])


def test_stages_keep_the_columns_of_documents(spark, scratch):
    docs = spark.createDataFrame([(1, None, None, None, None), (2, "a b", "en", "s", 3)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.dtypes == docs.dtypes and out.count() == 2
        assert stage(spark, docs.limit(0), scratch).count() == 0


def test_stages_keep_columns_of_any_name(spark, scratch):
    names = ["kept_id", "log_weight", "score", "features", "hub", "rep"]
    docs = spark.createDataFrame([(i, "a b c " * i, "en", "s", 6 * i, *names) for i in range(4)],
                                 f"doc_id long, text string, lang string, source string, n_chars long, {' string, '.join(names)} string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
