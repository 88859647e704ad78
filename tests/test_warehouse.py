"""Star schema, audits, trends, health reports and corrections against plain Python."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from weir.operators import star
from weir.plans import jobs, landed, producers, warehouse

BASE = datetime(2026, 3, 2)
NAN = float("nan")


def test_every_fact_key_has_one_dimension_row(spark, scratch):
    root = data_root("odd")
    weak = lambda text, turn: F.when(turn == 0, F.coalesce(F.length(text), F.lit(-1)) % 7).otherwise(star.member_hash(text, turn))
    for hashed in (star.member_hash, weak):  # under the weak one many names share a hash
        out = f"{scratch}/{hashed is weak}"
        facts = warehouse.build_star_schema(spark, root, out=out, hashed=hashed)
        rows = {(r.topic, r.partition, r.offset): r for r in facts.collect()}
        dims = {n: {r[f"{n}_key"]: r[n] for r in spark.read.parquet(f"{out}/{n}_dim").collect()} for n in ("source", "sensor")}
        kept = landed.dedup_with_expiry(spark, root).collect()
        assert len(rows) == len(kept) and None not in {k for d in dims.values() for k in d}
        assert len(set(dims["source"].values())) == len(dims["source"])
        for e in kept:
            fact = rows[e.topic, e.partition, e.offset]
            assert dims["source"][fact.source_key] == e.source
            assert dims["sensor"][fact.sensor_key] == e.payload.get("sensor")


def test_keys_without_a_member_are_refused(spark):
    facts = spark.createDataFrame([(1,), (2,)], "k long")
    for members in ([(1, "a")], [(1, "a"), (1, "b"), (2, "c")]):
        with pytest.raises(ValueError, match="k"):
            star.check_keys(facts, spark.createDataFrame(members, "k long, name string"), "k")


def test_planted_differences_are_found(spark):
    at = lambda m: (BASE + timedelta(minutes=m), BASE + timedelta(minutes=m + 1))
    inf = math.inf
    stored = [("same", 2, 1.0), ("near", 2, 1e9), ("nan", 1, NAN), ("inf", 1, inf), ("extra", 1, 1.0), ("count", 2, 1.0),
              ("sum", 2, 1.0), ("nan1", 1, NAN), ("inf1", 1, inf), ("zero", 1, 0.0)]
    actual = [("same", 2, 1.0), ("near", 2, 1e9 + 0.5), ("nan", 1, NAN), ("inf", 1, inf), ("missing", 1, 1.0), ("count", 3, NAN),
              ("sum", 2, 1.0 + 1e-8), ("nan1", 1, 5.0), ("inf1", 1, -inf), ("zero", 1, -0.0)]
    frame = lambda rows: spark.createDataFrame(
        [(s, *at(0), n, v) for s, n, v in rows],
        "source string, window_start timestamp, window_end timestamp, event_count long, metric_sum double")
    found = {r.source: r.status for r in warehouse.compare_aggregates(frame(stored), frame(actual)).collect()}
    assert found == {"extra": "extra", "missing": "missing", "count": "count", "sum": "sum", "nan1": "sum", "inf1": "sum"}


def test_reconciling_an_untouched_table_finds_nothing(spark, scratch):
    actual = jobs.aggregate_not_late(jobs.kept_metrics(spark, data_root("odd")))
    stored = jobs.sinks.stage(actual, f"{scratch}/stored")
    assert warehouse.compare_aggregates(stored, actual).isEmpty()


def test_trends_match_a_plain_walk(spark):
    hours = {"a": {0: (2, 4.0), 1: (1, 7.0), 5: (1, NAN), 20: (3, 3.0), 28: (1, 1.0), 29: (1, 2.0), 90: (2, 5.0)}, "b": {3: (1, 1.0)}}
    rows = [(s, BASE + timedelta(hours=h, minutes=m), n, v / 2) for s, at in hours.items() for h, (n, v) in at.items() for m in (0, 59)]
    got = warehouse.hourly_trends(
        spark.createDataFrame(rows, "source string, window_start timestamp, event_count long, metric_sum double")).collect()
    same = lambda x, y: x == y or (x is not None and y is not None and (math.isclose(x, y) or (math.isnan(x) and math.isnan(y))))
    assert len(got) == 8
    for r in got:
        at, hour = hours[r.source], int((r.hour - BASE).total_seconds() // 3600)
        n, v = 2 * at[hour][0], at[hour][1]
        earlier = [h for h in at if h < hour]
        last = at[max(earlier)] if earlier else None
        day = [at[h] for h in at if hour - 24 < h <= hour]
        assert (r.event_count, same(r.metric_sum, v), same(r.metric_avg, v / n)) == (n, True, True)
        assert same(r.previous_avg, last and last[1] / last[0] / 2)
        assert same(r.avg_24h, sum(d[1] for d in day) / sum(2 * d[0] for d in day))


def test_health_adds_up_to_its_tables(spark):
    root = data_root("odd")
    rows = warehouse.hourly_source_health(spark, root).collect()
    total = lambda c: sum(r[c] for r in rows)
    events = landed.landed(spark, root)
    assert len({(r.source, r.hour) for r in rows}) == len(rows)
    assert total("arrivals") == events.count()
    assert total("copies") == events.count() - events.select("event_id").distinct().count()
    assert total("fallback_times") == landed.derive_event_time(spark, root).where("NOT parsed").count()
    assert total("late_events") == landed.late_event_flags(spark, root).where("late").count()
    assert total("dead_letters") == spark.read.parquet(f"{root}/landed_dead_letters.parquet").count()
    assert all(min(r[2:]) >= 0 for r in rows) and any(r.source is None and r.dead_letters for r in rows)


def test_corrections_bring_every_window_to_its_events(spark, scratch):
    root = data_root("odd")
    stored = lambda: {(r.source, r.window_start): r for r in jobs.sinks.read_stored(
        spark, f"{scratch}/aggregations", jobs.AGGREGATIONS_STORED).collect()}
    on_time = jobs.aggregations_job(spark, root, out=scratch)
    before = stored()
    fixed = {(r.source, r.window_start): r for r in warehouse.late_event_corrections(spark, root, out=scratch).collect()}
    after = stored()
    kept = landed.timed(landed.dedup_with_expiry(spark, root)).select("source", "event_time").collect()
    expected = defaultdict(int)
    for e in kept:
        expected[e.source, e.event_time.replace(second=0, microsecond=0)] += 1
    assert {k: r.event_count for k, r in after.items()} == expected and fixed and on_time.count() == len(before)
    assert all(repr(after[k]) == repr(r) for k, r in before.items() if k not in fixed)
    assert sum(r.late_events for r in fixed.values()) == landed.late_event_flags(spark, root).where("late").count()
    warehouse.late_event_corrections(spark, root, out=scratch)
    assert {k: r.event_count for k, r in stored().items()} == expected


def test_corrections_store_a_row_per_window_not_per_event(spark, scratch, monkeypatch):
    """Made-up events: every tenth one arrives an hour late."""
    from weir.schemas import LANDED_EVENTS

    at = lambda i: BASE + timedelta(seconds=i)
    rows = [(f"e{i}", "s", at(i - 3600 * (i % 10 == 9)).isoformat() + "Z", {"value": "1"}, "t", 0, i, at(i)) for i in range(200)]
    spark.createDataFrame(rows, LANDED_EVENTS).write.parquet(f"{scratch}/in/landed_events.parquet")
    staged, stage = [], warehouse.sinks.stage
    monkeypatch.setattr(warehouse.sinks, "stage", lambda df, path: staged.append(stage(df, path)) or staged[-1])
    fixed = warehouse.late_event_corrections(spark, f"{scratch}/in", out=f"{scratch}/out").collect()
    assert sum(r.late_events for r in fixed) == 20
    assert max(df.count() for df in staged) <= 8  # four minutes on time, four late


def test_outliers_match_plain_quartiles(spark):
    root = data_root("odd")
    rows = landed.timed(landed.dedup_first_arrival(spark, root)).collect()
    groups = defaultdict(list)
    for r in rows:
        if r.metric is not None and math.isfinite(r.metric):
            groups[r.source, r.payload.get("sensor"), r.event_time.date()].append(r)
    expected = set()
    for members in groups.values():
        values = sorted(m.metric for m in members)
        q1, q3 = values[math.ceil(len(values) / 4) - 1], values[math.ceil(3 * len(values) / 4) - 1]
        expected |= {(m.topic, m.partition, m.offset) for m in members
                     if m.metric < q1 - 0.5 * (q3 - q1) or m.metric > q3 + 0.5 * (q3 - q1)}
    found = warehouse.reading_outliers_job(spark, root, k=0.5).collect()
    assert expected and {(r.topic, r.partition, r.offset) for r in found} == expected and len(found) == len(expected)


def test_only_changed_data_points_are_published(spark, scratch):
    """Made-up polls of two endpoints."""
    from weir.schemas import REST_RESPONSES

    at = lambda i: BASE + timedelta(hours=9 * i)
    one, two = {"a": 1, "b": "x"}, {"a": 2}
    bodies = [[one], [two, {"b": "x", "a": 1}], None, [two, one], [], [one, one, 3], {"value": 3}, "broken"]
    rows = [(i, "u", at(i), 500 if b is None else 200, None, b if b == "broken" else json.dumps(b)) for i, b in enumerate(bodies)]
    rows += [(100, "v", at(0), 200, None, json.dumps(one)), (101, "v", at(0), 200, None, json.dumps([one, two]))]
    spark.createDataFrame(rows, REST_RESPONSES).write.parquet(f"{scratch}/rest_responses.parquet")
    new = producers.rest_changes_job(spark, scratch, out=f"{scratch}/out").collect()
    assert sorted((r.response_id, r.position) for r in new) == [(0, 0), (1, 0), (5, 0), (5, 1), (5, 2), (100, 0), (101, 1)]
    kept = {r.response_id: r.reason for r in producers.quarantine_rest_polls(spark, scratch, out=f"{scratch}/q").collect()}
    assert kept == {2: "http_status", 7: "unparseable"}
