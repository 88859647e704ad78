"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from weir.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree long, digest string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    values = [None if v is None else str(v) for v in row[:5]]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def walk(leaves):
    """(root, siblings of every leaf from the leaf up)."""
    groups, proofs, nodes = [[i] for i in range(len(leaves))], [[] for _ in leaves], list(leaves)
    while len(nodes) > 1:
        up, held = [], []
        for at in range(0, len(nodes), 3):
            run = range(at, min(at + 3, len(nodes)))
            for j in run:
                for leaf in groups[j]:
                    proofs[leaf] += [nodes[k] for k in run if k != j]
            up.append(sha("".join(nodes[k] for k in run)))
            held.append([leaf for j in run for leaf in groups[j]])
        nodes, groups = up, held
    return nodes[0], proofs


def expected(rows):
    parts = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        parts.setdefault(r[1], []).append(r)
    order = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    roots = {s: walk([leaf_of(r) for r in parts[s]]) for s in order}
    root, above = walk([roots[s][0] for s in order])
    out = []
    for i, s in enumerate(order):
        out += [(r[0], leaf_of(r), roots[s][0], root, "".join(p + above[i])) for r, p in zip(parts[s], roots[s][1])]
    return out


@pytest.fixture(scope="module")
def rows():
    made = [(i, f"s{i % 2}" if i % 3 else "big", "en", i, f"text {i}\nend", 1, "x") for i in range(200)]
    made += [(900, None, None, None, None, 1, "x"), (901, "", "", 0, "", 1, "x"), (902, "Zürich", "de", 2, "ü\n", 1, "x")]
    return made + [(None, "big", "en", 1, "no id", 1, "x")] * 2 + [(5, "big", "en", 1, "same id", 1, "x")]


def test_proofs_match_a_plain_tree(spark, scratch, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    received = merkle.row_digest([F.replace("text", F.lit("\n"), F.lit("")) if f == "text" else F.col(f) for f in merkle.FIELDS])
    merkle.build_manifest(docs, scratch + "/m", received, run_levels=2)  # several runs a part
    got = merkle.prove(spark, scratch + "/m", run_levels=2).collect()
    key = lambda r: tuple(str(v) for v in r)
    assert sorted([tuple(r[:5]) for r in got], key=key) == sorted(expected(rows), key=key)
    changed = {r[0] for r in rows if r[4] and "\n" in r[4]}
    for r in got:
        assert r["verified"] == (r["folded_root"] == r["root"])
        if r["doc_id"] != 5:  # one of the two rows with this id has no line feed
            assert r["verified"] == (r["doc_id"] not in changed)


def test_some_rows_alone_get_the_same_proofs(spark, scratch, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    merkle.build_manifest(docs, scratch + "/m")
    every = {(r["doc_id"], r["leaf"]): r["proof"] for r in merkle.prove(spark, scratch + "/m").collect()}
    some = merkle.prove(spark, scratch + "/m", F.col("doc_id") % 7 == 0).collect()
    assert len(some) == len([r for r in rows if r[0] is not None and r[0] % 7 == 0])
    assert all(r["verified"] and every[r["doc_id"], r["leaf"]] == r["proof"] for r in some)


def test_missing_nodes_are_listed_once():
    assert merkle.missing(range(9), 9) == []
    assert merkle.missing([0, 1], 9) == [(0, 2), (1, 1), (1, 2)]
    assert merkle.missing([9], 10) == [(2, 0)]


def test_one_row_and_no_row(spark, scratch):
    one = spark.createDataFrame([(1, "s", "en", 1, "a", 1, "x")], SCHEMA)
    merkle.build_manifest(one, scratch + "/one")
    row = merkle.prove(spark, scratch + "/one").first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == "" and row["verified"]
    merkle.build_manifest(one.limit(0), scratch + "/none")
    assert merkle.prove(spark, scratch + "/none").count() == 0
