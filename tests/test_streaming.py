"""Streaming queries: late and duplicate rows across micro-batches, and restarts."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.conftest import data_root
from weir.schemas import LANDED_EVENTS, TOPIC_MESSAGES
from weir.streaming import jobs as streams

BASE = datetime(2024, 1, 1)
# One landed file per micro-batch: (event id, event time in seconds after BASE).
BATCHES = [
    [("a", 1), ("a", 1), ("b", 30)],
    [("c", 200)],
    [("d", 201)],
    [("late", 10), ("open", 185), ("a2", 202), ("c", 200)],
    [("z", 1000)],
    [("y", 1001)],
]


def _land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def test_late_and_duplicate_stream(spark, scratch):
    root = os.path.join(scratch, "landed")
    table = os.path.join(root, "landed_events.parquet")
    out = os.path.join(scratch, "out")
    offset = 0
    for i, batch in enumerate(BATCHES):
        rows = []
        for event_id, seconds in batch:
            ts = (BASE + timedelta(seconds=seconds)).isoformat() + "Z"
            rows.append((event_id, "s", ts, {"value": "1"}, "iot_simulator", 0, offset, BASE + timedelta(seconds=i)))
            offset += 1
        _land(spark, table, rows, LANDED_EVENTS)
        streams._run(streams.start_raw_events_from_landed(spark, root, out))
        streams._run(streams.start_window_aggregations(spark, out))
        late = streams.stream_late_events(spark, root, out=os.path.join(scratch, "late"))
    raw = spark.read.parquet(f"{out}/raw_events")
    assert raw.count() == 9
    assert sorted(r.event_id for r in raw.collect()) == sorted(["a", "b", "c", "d", "late", "open", "a2", "z", "y"])
    aggs = {r.window_start: r.event_count for r in spark.read.parquet(f"{out}/aggregations").collect()}
    assert aggs == {BASE: 2, BASE + timedelta(seconds=180): 4}
    # the one event the aggregates leave out is reported by the side stream
    assert [r.event_id for r in late.collect()] == ["late"]


def _split_topic(spark, src_root, dst_root, parts=3):
    messages = spark.read.schema(TOPIC_MESSAGES).parquet(f"{src_root}/topic_messages.parquet")
    bounds = messages.agg(F.min("timestamp"), F.max("timestamp")).first()
    step = (bounds[1] - bounds[0]) / parts
    folder = os.path.join(dst_root, "topic_messages.parquet")
    cuts = [bounds[0] + step * i for i in range(parts)] + [bounds[1] + timedelta(seconds=1)]
    return [
        messages.where((F.col("timestamp") >= cuts[i]) & (F.col("timestamp") < cuts[i + 1])) for i in range(parts)
    ], folder


def _raw_rows(spark, out):
    df = spark.read.parquet(f"{out}/raw_events").drop("ingested_at")
    return sorted(tuple(sorted(r.asDict().items(), key=lambda kv: kv[0])).__repr__() for r in df.collect())


def test_restart_neither_loses_nor_repeats(spark, scratch):
    parts, _ = _split_topic(spark, data_root("odd"), scratch)
    stopped_root, continuous_root = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    stopped_out, continuous_out = os.path.join(scratch, "a_out"), os.path.join(scratch, "b_out")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(os.path.join(continuous_root, "topic_messages.parquet"))
        time.sleep(0.05)
    streams.stream_ingest_events(spark, continuous_root, continuous_out, max_files_per_trigger=1)
    # the same files landing in two steps, with a stop and restart in between
    parts[0].coalesce(1).write.mode("append").parquet(os.path.join(stopped_root, "topic_messages.parquet"))
    streams.stream_ingest_events(spark, stopped_root, stopped_out, max_files_per_trigger=1)
    for part in parts[1:]:
        time.sleep(0.05)
        part.coalesce(1).write.mode("append").parquet(os.path.join(stopped_root, "topic_messages.parquet"))
    streams.stream_ingest_events(spark, stopped_root, stopped_out, max_files_per_trigger=1)
    assert _raw_rows(spark, stopped_out) == _raw_rows(spark, continuous_out)
    letters = lambda out: sorted(map(repr, spark.read.parquet(f"{out}/dead_letters").collect()))
    assert letters(stopped_out) == letters(continuous_out)
    n_bad = spark.read.parquet(f"{stopped_out}/dead_letters").count()
    messages = spark.read.parquet(f"{data_root('odd')}/topic_messages.parquet")
    assert n_bad == messages.where(F.col("value").isNotNull()).count() - _decodable(spark)


def _decodable(spark):
    from weir.plans import topic

    return topic.decode_messages(spark, data_root("odd")).where(F.col("error_type").isNull()).count()


def _message(event_id, source, value, at, offset, partition=0):
    """A made-up topic record: a plain Avro Event of one payload entry."""
    text = lambda t: bytes([2 * len(t)]) + t.encode()
    body = text(event_id) + text(source) + text("2024-01-01T00:00:00Z") + b"\x02" + text("value") + text(value) + b"\x00"
    return (None, body, "rest_api", partition, offset, BASE + timedelta(seconds=at), 0)


def test_kept_copies_do_not_depend_on_stops(spark, scratch):
    """Copies of one id with different payloads, the one that lands later with the earlier broker time."""
    files = [
        [_message("x", "s", "b", 50, 1), _message("x", "s", "a", 40, 0), _message("y", "s", "1", 41, 2)],
        [_message("x", "s", "c", 10, 0, 1), _message("old", "s", "2", -9000, 1, 1)],  # a partition that lags hours behind
        [_message("y", "s", "3", 60, 3), _message("z", "s", "4", 61, 4)],
    ]
    kept = []
    for name, stops in (("once", False), ("stopped", True)):
        root, out = os.path.join(scratch, name), os.path.join(scratch, name + "_out")
        for rows in files:
            _land(spark, os.path.join(root, "topic_messages.parquet"), rows, TOPIC_MESSAGES)
            if stops:
                streams._run(streams.start_raw_events_from_topic(spark, root, out))
        streams._run(streams.start_raw_events_from_topic(spark, root, out))
        kept.append(_raw_rows(spark, out))
        stored = {r.event_id: r.payload["value"] for r in spark.read.parquet(f"{out}/raw_events").collect()}
        assert stored == {"x": "a", "y": "1", "old": "2", "z": "4"}
    assert kept[0] == kept[1]


def test_old_ids_leave_the_state_and_busy_sources_get_several_writers(spark, scratch):
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    table = os.path.join(root, "topic_messages.parquet")
    _land(spark, table, [_message(f"a{i}", "busy" if i % 10 else f"q{i}", "1", i, i) for i in range(120)], TOPIC_MESSAGES)
    run = lambda: streams.start_raw_events_from_topic(spark, root, out, remember_seconds=1, rows_per_writer=40)
    streams._run(run())
    files = spark.read.parquet(f"{out}/raw_events").select("source", F.input_file_name().alias("file")).distinct()
    per_source = {r["source"]: r["count"] for r in files.groupBy("source").count().collect()}
    assert per_source.pop("busy") > 1 and set(per_source.values()) == {1}
    time.sleep(1.5)
    _land(spark, table, [_message("new", "s", "1", 500, 500)], TOPIC_MESSAGES)
    query = run()
    streams._run(query)
    held = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert held[-1] <= 1  # all 120 earlier ids are gone


def test_stream_flow_counts_match_batch(spark, scratch):
    from weir.plans import topic

    root = data_root("odd")
    batch = {r.topic: r for r in topic.flow_counts(spark, root).collect()}
    stream = {r.topic: r for r in streams.stream_flow_counts(spark, root, out=scratch).collect()}
    assert set(batch) == set(stream)
    for t, b in batch.items():
        s = stream[t]
        assert (s.messages, s.null_messages, s.consumed, s.parse_errors) == (b.messages, b.null_messages, b.consumed, b.parse_errors)
        assert s.messages - s.null_messages == s.consumed + s.parse_errors
        assert s.written <= b.written
    decoded = topic.decode_messages(spark, root).where(F.col("error_type").isNull())
    ids = {r.topic: r[1] for r in decoded.groupBy("topic").agg(F.count_distinct("event_id")).collect()}
    assert sum(s.written for s in stream.values()) >= decoded.select("event_id").distinct().count()
    assert all(stream[t].written >= 1 for t in ids)


def test_stream_producers_match_batch_jobs(spark, scratch):
    from weir.plans import producers

    root = data_root("odd")
    key = lambda r: (r.frame_id, r.event_id, r.timestamp, tuple(sorted(r.payload.items())), bytes(r.value))
    batch = sorted(map(key, producers.socket_producer_job(spark, root).collect()))
    stream = sorted(map(key, streams.stream_socket_to_topic(spark, root, out=scratch).collect()))
    assert batch == stream


def test_stream_windows_match_their_raw_events(spark, scratch):
    """Every window the stream emits holds the count and sum of its stored raw events."""
    from weir.operators import events, windows

    root = data_root("odd")
    emitted = streams.stream_window_aggregations(spark, root, out=scratch).collect()
    raw = events.extract_metric(spark.read.parquet(os.path.join(scratch, "raw_events")))
    expected = {
        (r.source, r.window_start): r
        for r in windows.window_aggregate(raw.withColumnRenamed("timestamp", "event_time"), 60).collect()
    }
    assert emitted
    for r in emitted:
        e = expected[(r.source, r.window_start)]
        assert r.event_count == e.event_count
        assert r.metric_sum == e.metric_sum or (r.metric_sum != r.metric_sum and e.metric_sum != e.metric_sum) or abs(
            r.metric_sum - e.metric_sum
        ) <= 1e-9 * max(1.0, abs(e.metric_sum))
    newest = max(k[1] for k in expected)
    assert all(r.window_start < newest for r in emitted)


def test_stream_progress_carries_flow_counters(spark, scratch):
    from weir.plans import topic

    root = data_root("odd")
    q = streams.start_dead_letters(spark, root, scratch)
    streams._run(q)
    observed = [p["observedMetrics"]["decode"] for p in q.recentProgress if p.get("observedMetrics")]
    batch = {r.topic: r for r in topic.flow_counts(spark, root).collect()}
    assert sum(o["consumed"] for o in observed) == sum(r.consumed for r in batch.values())
    assert sum(o["parse_errors"] for o in observed) == sum(r.parse_errors for r in batch.values())


def test_stream_dead_letters_match_batch(spark, scratch):
    from weir.plans import topic

    root = data_root("odd")
    key = lambda r: (r.original_topic, r.original_partition, r.original_offset, r.error_type, bytes(r.raw_bytes))
    batch = sorted(map(key, topic.split_dead_letters(spark, root).collect()))
    stream = sorted(map(key, streams.stream_dead_letters(spark, root, out=scratch).collect()))
    assert stream == batch


def test_stream_dedup_keeps_every_id_and_respects_the_memory(spark, scratch):
    from collections import defaultdict

    from weir.plans import landed

    root = data_root("odd")
    rows = streams.stream_dedup_events(spark, root, out=scratch).collect()
    ids = {r.event_id for r in landed.landed(spark, root).select("event_id").collect()}
    assert {r.event_id for r in rows} == ids
    # the landed table is one file, so one micro-batch: every id is kept exactly once
    per_id = defaultdict(int)
    for r in rows:
        per_id[r.event_id] += 1
    assert all(n == 1 for n in per_id.values())


def test_stream_rest_producer_matches_batch_job(spark, scratch):
    from weir.plans import producers

    root = data_root("odd")
    key = lambda r: (r.response_id, r.position, r.event_id, r.timestamp, tuple(sorted(r.payload.items())), bytes(r.value))
    batch = sorted(map(key, producers.rest_producer_job(spark, root).collect()))
    stream = sorted(map(key, streams.stream_rest_to_topic(spark, root, out=scratch).collect()))
    assert batch == stream


def test_continuous_ingest_queries_run_side_by_side(spark, scratch):
    root = data_root("sf0.001")
    queries = streams.start_ingest_queries(spark, root, scratch, trigger={"processingTime": "1 second"})
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    raw = spark.read.parquet(os.path.join(scratch, "raw_events"))
    assert raw.count() > 0
    assert all(q.exception() is None for q in queries)


def test_stream_processing_lag_names_the_oldest_event(spark, scratch):
    at = datetime(2026, 3, 2, 12)
    rows = [(f"e{i}", f"s{i % 2}", (at - timedelta(minutes=i)).strftime("%Y-%m-%dT%H:%M:%S+00:00"), {}, "iot_simulator", 0, i, at)
            for i in range(10)]
    _land(spark, f"{scratch}/landed_events.parquet", rows, LANDED_EVENTS)
    found = {r.source: r for r in streams.stream_processing_lag(spark, scratch, out=f"{scratch}/out").collect()}
    assert {s: (r.events, r.worst_event_id) for s, r in found.items()} == {"s0": (5, "e8"), "s1": (5, "e9")}
    for i, r in ((8, found["s0"]), (9, found["s1"])):
        lag = r.written_at - (at - timedelta(minutes=i))
        assert abs(r.max_lag_ms - lag.total_seconds() * 1000) < 60_000 and r.mean_lag_ms <= r.max_lag_ms
