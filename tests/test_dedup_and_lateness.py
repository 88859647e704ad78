"""Dedup rules and late flags against brute-force walks over the same rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from weir.operators import dedup, sequences
from weir.plans import jobs, landed

ORDER = ("received_at", "topic", "partition", "offset")


def _us(ts: datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return round(ts.timestamp() * 1_000_000)


def brute_expiry(rows, memory_us):
    """Walk each id's arrivals in order, keeping one when the last kept is >= memory earlier."""
    by_id = defaultdict(list)
    for r in rows:
        by_id[r["event_id"]].append(r)
    kept = set()
    for arrivals in by_id.values():
        arrivals.sort(key=lambda r: (_us(r["received_at"]), r["topic"], r["partition"], r["offset"]))
        last = None
        for r in arrivals:
            t = _us(r["received_at"])
            if last is None or t - last >= memory_us:
                kept.add((r["topic"], r["partition"], r["offset"]))
                last = t
    return kept


def _positions(df):
    return {(r.topic, r.partition, r.offset) for r in df.select("topic", "partition", "offset").collect()}


def _events(spark, times, ids=None):
    base = datetime(2024, 1, 1)
    rows = [((ids or ["x"] * len(times))[i], "s", "2024-01-01T00:00:00Z", {}, "t", 0, i, base + timedelta(seconds=t))
            for i, t in enumerate(times)]
    return spark.createDataFrame(
        rows, "event_id string, source string, timestamp string, payload map<string,string>, topic string, "
        "partition int, offset bigint, received_at timestamp"
    )


@pytest.mark.parametrize("fold_limit", [1000, 1])
def test_expiry_example(spark, fold_limit):
    df = _events(spark, [0, 100, 130, 249, 250])
    kept = dedup.dedup_with_expiry(df, 120, fold_limit=fold_limit)
    assert sorted(r.offset for r in kept.collect()) == [0, 2, 4]


@pytest.mark.parametrize("fold_limit", [1000, 1])
def test_expiry_dense_id_and_ties(spark, fold_limit):
    # one id arriving every 7 s for an hour, another arriving twice at the same instant
    times = [7 * i for i in range(515)] + [50, 50]
    ids = ["hot"] * 515 + ["tie", "tie"]
    df = _events(spark, times, ids)
    got = _positions(dedup.dedup_with_expiry(df, 120, fold_limit=fold_limit))
    assert got == brute_expiry([r.asDict() for r in df.collect()], 120_000_000)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_dedup_with_expiry_matches_walk(spark, tables):
    root = data_root(tables)
    rows = [r.asDict() for r in landed.landed(spark, root).collect()]
    expected = brute_expiry(rows, 120_000_000)
    assert _positions(landed.dedup_with_expiry(spark, root)) == expected
    # the split path for ids with many arrivals gives the same rows
    split = dedup.dedup_with_expiry(landed.landed(spark, root), 120, fold_limit=1)
    assert _positions(split) == expected


@pytest.mark.parametrize("fold_limit", [1000, 2])
def test_kept_rows_tell_first_arrivals(spark, fold_limit):
    df = _events(spark, [300, 0, 100, 200, 5, 6, 9], ["a", "a", "a", "a", "b", "b", None])
    kept = dedup.dedup_with_expiry(df, 120, fold_limit=fold_limit, first_col="first")
    assert {(r["offset"], r["first"]) for r in kept.collect()} == {(1, True), (3, False), (4, True), (6, True)}


def test_large_tables_are_sorted_in_small_tasks(spark, monkeypatch):
    root = data_root("sf0.01")
    listed = lambda df: sorted(map(str, df.collect()))
    expected = listed(landed.late_event_flags(spark, root))
    monkeypatch.setattr(sequences, "TASK_ROWS", 200)
    flags = landed.late_event_flags(spark, root)
    assert flags.rdd.getNumPartitions() >= landed.landed(spark, root).count() / 200
    # whole rows are shuffled as they are, not gathered in arrays first
    assert "ObjectHashAggregate" not in flags._jdf.queryExecution().executedPlan().toString()
    assert listed(flags) == expected


def test_first_arrival_law(spark):
    root = data_root("odd")
    df = landed.landed(spark, root)
    firsts = landed.dedup_first_arrival(spark, root)
    assert firsts.count() == df.select("event_id").distinct().count()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_late_event_flags_match_walk(spark, tables):
    root = data_root(tables)
    times = {(r.topic, r.partition, r.offset): r.event_time for r in landed.derive_event_time(spark, root).collect()}
    rows = sorted(
        (r.asDict() for r in landed.landed(spark, root).collect()),
        key=lambda r: (_us(r["received_at"]), r["topic"], r["partition"], r["offset"]),
    )
    prior = {}
    running = None
    for r in rows:
        pos = (r["topic"], r["partition"], r["offset"])
        prior[pos] = running
        et = _us(times[pos])
        running = et if running is None else max(running, et)
    kept = brute_expiry(rows, 120_000_000)
    got = {(r.topic, r.partition, r.offset): r for r in landed.late_event_flags(spark, root).collect()}
    assert set(got) == kept
    for pos, r in got.items():
        et = _us(times[pos])
        window_end = et - et % 60_000_000 + 60_000_000
        assert _us(r.window_end) == window_end
        assert (None if r.prior_max is None else _us(r.prior_max)) == prior[pos]
        assert r.late == (prior[pos] is not None and prior[pos] >= window_end + 5_000_000)


def test_aggregations_job_matches_walk(spark, scratch):
    root = data_root("odd")
    flags = landed.late_event_flags(spark, root).where(~F.col("late"))
    metrics = {(r.topic, r.partition, r.offset): r.metric for r in landed.extract_metric(spark, root).collect()}
    expected = defaultdict(lambda: [0, 0.0])
    for r in flags.collect():
        key = (r.source, _us(r.window_end) - 60_000_000)
        expected[key][0] += 1
        m = metrics[(r.topic, r.partition, r.offset)]
        if m is not None:
            expected[key][1] += m
    got = jobs.aggregations_job(spark, root, out=scratch).collect()
    assert len(got) == len(expected)
    for r in got:
        count, total = expected[(r.source, _us(r.window_start))]
        assert r.event_count == count
        assert r.metric_sum == pytest.approx(total, rel=1e-9, nan_ok=True)
        assert r.metric_avg == pytest.approx(total / count, rel=1e-9, nan_ok=True)


def test_hot_id_holding_a_third_of_rows(spark):
    """One id with a third of all arrivals takes the split path automatically."""
    n_hot, n_other = 1500, 3000
    times = [2.5 * i for i in range(n_hot)] + [float(i % 400) for i in range(n_other)]
    ids = ["hot"] * n_hot + [f"id-{i % 1200}" for i in range(n_other)]
    df = _events(spark, times, ids)
    kept = dedup.dedup_with_expiry(df, 120)
    assert _positions(kept) == brute_expiry([r.asDict() for r in df.collect()], 120_000_000)
    hot_kept = kept.where(F.col("event_id") == "hot").count()
    assert hot_kept == len(range(0, int(2.5 * n_hot), 120))


def test_workers_hold_one_group_of_ids_of_a_micro_batch(spark):
    df = _events(spark, [float(i) for i in range(3000)], [f"id-{i % 1000}" for i in range(3000)])
    first = dedup.earliest_in_batch(df, dedup.ARRIVAL_ORDER, ("source",), 1_000_000)
    assert "FlatMapGroupsInArrow" in first._jdf.queryExecution().executedPlan().toString()
    got = first.select("event_id", "offset", "writer").collect()
    assert {r.event_id: r.offset for r in got} == {f"id-{i}": i for i in range(1000)} and len(got) == 1000
    assert {r.writer for r in got} == {0}
