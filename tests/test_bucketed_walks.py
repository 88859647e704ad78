"""Bucketed running walks give the same answer whatever the bucket width."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from weir.functions.clock import floor_to
from weir.operators import lateness
from weir.operators.lateness import with_prior_max
from weir.operators.sequences import with_previous

BASE = datetime(2026, 3, 2)


def _rows(spark):
    # made-up arrivals: bursts, gaps, ties in arrival time, event times out of order
    rows = []
    for i in range(400):
        arrival = BASE + timedelta(seconds=(i // 7) * 37 + (i % 3))
        event = arrival - timedelta(seconds=(i * 7919) % 900) + timedelta(seconds=(i % 5) * 60)
        rows.append((f"s{i % 4}", event, "t", i % 3, i, arrival))
    return spark.createDataFrame(
        rows, "source string, event_time timestamp, topic string, partition int, offset bigint, received_at timestamp"
    )


@pytest.mark.parametrize("bucket_us", [1_000, 60_000_000, 3_600_000_000])
def test_prior_max_for_any_bucket_width(spark, bucket_us):
    df = _rows(spark)
    rows = sorted(df.collect(), key=lambda r: (r.received_at, r.topic, r.partition, r.offset))
    expected, running = {}, None
    for r in rows:
        expected[r.offset] = running
        running = r.event_time if running is None else max(running, r.event_time)
    got = {r.offset: r.prior_max for r in with_prior_max(df, bucket_us=bucket_us).collect()}
    assert got == expected


@pytest.mark.parametrize("window_seconds, allowance_seconds", [(60, 5), (10, 0), (60, 90)])
@pytest.mark.parametrize("broadcast_windows", [0, 1_000_000])
def test_late_marks_match_the_running_maximum(spark, monkeypatch, window_seconds, allowance_seconds, broadcast_windows):
    monkeypatch.setattr(lateness, "BROADCAST_WINDOWS", broadcast_windows)
    df = _rows(spark)
    flagged = lateness.flag_late(with_prior_max(df), window_seconds, allowance_seconds)
    expected = {r.offset: r.late for r in flagged.collect()}
    got = {r.offset: r.late for r in lateness.mark_late(df, window_seconds, allowance_seconds).collect()}
    assert got == expected and set(got.values()) == {True, False}


def test_marking_late_events_does_not_shuffle_them(spark):
    marked = lateness.mark_late(_rows(spark))
    assert "Exchange hashpartitioning" not in marked._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("bucket_seconds", [60, 600, 86400])
def test_previous_value_for_any_bucket_width(spark, bucket_seconds):
    df = _rows(spark).select("source", "event_time")
    by_source = {}
    for r in df.collect():
        by_source.setdefault(r.source, []).append(r.event_time)
    expected = set()
    for source, times in by_source.items():
        times.sort()
        for prev, cur in zip(times, times[1:]):
            expected.add((source, cur, prev))
        expected.add((source, times[0], None))
    walked = with_previous(df, ["source"], "event_time", "event_time", floor_to(F.col("event_time"), bucket_seconds))
    got = {(r.source, r.event_time, r.previous) for r in walked.collect()}
    # equal event times may pair in either order; compare the gaps they produce
    gaps = lambda pairs: sorted((s, c - p) for s, c, p in pairs if p is not None and c != p)
    assert gaps(got) == gaps(expected)
    assert sum(p is None for _, _, p in got) == len(by_source)
