"""Reports without reference SQL, checked against plain-Python walks of the same rows."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import timezone

from pyspark.sql import functions as F

from tests.conftest import data_root
from weir.functions import avro
from weir.plans import landed, producers, topic

ROOT = data_root("sf0.01")


def _hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)


def _decode(value):
    body = value[5:] if len(value) > 5 and value[0] == 0 else value
    try:
        return avro.read_event(body), None
    except avro.AvroReadError as err:
        return None, err.code


def _messages(spark):
    return spark.read.parquet(f"{ROOT}/topic_messages.parquet").collect()


def test_message_format_mix(spark):
    expected = Counter()
    nbytes = Counter()
    for r in _messages(spark):
        v = None if r.value is None else bytes(r.value)
        if v is None:
            fmt = "null"
        elif len(v) == 0:
            fmt = "empty"
        elif _decode(v)[1]:
            fmt = "dead"
        elif len(v) > 5 and v[0] == 0:
            fmt = f"framed_{int.from_bytes(v[1:5], 'big', signed=True)}"
        else:
            fmt = "plain"
        key = (r.topic, r.timestamp.astimezone(timezone.utc).date() if r.timestamp.tzinfo else r.timestamp.date(), fmt)
        expected[key] += 1
        nbytes[key] += 0 if v is None else len(v)
    got = {(r.topic, r.date, r.format): (r.messages, r.bytes) for r in topic.message_format_mix(spark, ROOT).collect()}
    assert got == {k: (expected[k], nbytes[k]) for k in expected}


def test_dead_letter_summary(spark):
    dead, totals, framed = Counter(), Counter(), Counter()
    for r in _messages(spark):
        if r.value is None:
            continue
        v = bytes(r.value)
        h = _hour(r.timestamp)
        totals[(r.topic, h)] += 1
        code = _decode(v)[1]
        if code:
            dead[(r.topic, h, code)] += 1
            framed[(r.topic, h, code)] += int(len(v) > 5 and v[0] == 0)
    got = {(r.topic, r.hour, r.error_type): r for r in topic.dead_letter_summary(spark, ROOT).collect()}
    assert set(got) == set(dead)
    for k, r in got.items():
        assert (r.dead_letters, r.messages, r.framed) == (dead[k], totals[k[:2]], framed[k])
        assert r.share == r.dead_letters / r.messages


def test_flow_counts_law(spark):
    per_topic = defaultdict(lambda: [0, 0, 0, 0])
    for r in _messages(spark):
        c = per_topic[r.topic]
        c[0] += 1
        if r.value is None:
            c[1] += 1
        elif _decode(bytes(r.value))[1]:
            c[3] += 1
        else:
            c[2] += 1
    got = {r.topic: r for r in topic.flow_counts(spark, ROOT).collect()}
    for t, (messages, nulls, consumed, errors) in per_topic.items():
        r = got[t]
        assert (r.messages, r.null_messages, r.consumed, r.parse_errors, r.dead_letters) == (messages, nulls, consumed, errors, errors)
        assert r.written <= r.consumed


def test_distinct_ids_estimate(spark):
    rows = landed.landed(spark, ROOT).select("source", "received_at", "event_id").collect()
    exact = defaultdict(set)
    counts = Counter()
    for r in rows:
        exact[(r.source, _hour(r.received_at))].add(r.event_id)
        counts[(r.source, _hour(r.received_at))] += 1
    got = {(r.source, r.hour): r for r in landed.distinct_ids_approx(spark, ROOT).collect()}
    assert set(got) == set(exact)
    within = 0
    for k, r in got.items():
        assert r.rows == counts[k] and r.distinct_ids <= r.rows
        within += abs(r.distinct_ids - len(exact[k])) <= 0.05 * len(exact[k])
    assert within >= 0.95 * len(got)


def test_lag_percentiles_ranks(spark):
    lags = defaultdict(list)
    firsts = landed.first_arrivals(spark, ROOT).where("parsed").collect()
    for r in firsts:
        lag = math.floor((r.received_at - r.event_time).total_seconds() * 1000 + 1e-6)
        lags[(r.source, _hour(r.received_at))].append(lag)
    got = {(r.source, r.hour): r for r in landed.lag_percentiles(spark, ROOT).collect()}
    assert set(got) == set(lags)
    for k, r in got.items():
        values = sorted(lags[k])
        n = len(values)
        assert r.events == n
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            rank = math.ceil(q * n)
            lo, hi = max(1, math.floor(rank - 0.01 * n)), min(n, math.ceil(rank + 0.01 * n))
            assert v in values[lo - 1:hi], (k, q, v)


def _python_points(body):
    try:
        value = json.loads(body)
    except (TypeError, ValueError):
        return None
    items = value if isinstance(value, list) else [value]
    return [x if isinstance(x, dict) else {"value": x} for x in items]


def test_rest_poll_outcomes(spark):
    rows = spark.read.parquet(f"{ROOT}/rest_responses.parquet").collect()
    expected = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in rows:
        e = expected[(r.endpoint, _hour(r.fetched_at))]
        e[0] += 1
        e[1] += r.http_status >= 400
        if 200 <= r.http_status <= 299:
            points = _python_points(r.body)
            if points is None:
                e[2] += 1
            else:
                e[3] += r.body.strip() == "[]" or json.loads(r.body) == []
                e[4] += len(points)
    got = {(r.endpoint, r.hour): [r.polls, r.http_errors, r.unparseable, r.empty, r.data_points]
           for r in producers.rest_poll_outcomes(spark, ROOT).collect()}
    assert got == {k: v for k, v in expected.items()}


def test_socket_connection_stats(spark):
    rows = {r.frame_id: r for r in spark.read.parquet(f"{ROOT}/socket_frames.parquet").collect()}
    expected = defaultdict(lambda: [0, 0, 0])
    for r in rows.values():
        e = expected[r.connection_id]
        e[0] += 1
        try:
            value = json.loads(r.frame)
            e[1] += isinstance(value, dict)
        except ValueError:
            e[2] += 1
    got = {r.connection_id: [r.frames, r.objects, r.unparsed] for r in producers.socket_connection_stats(spark, ROOT).collect()}
    assert got == dict(expected)


ISO = re.compile(
    r"^(\d{4}-\d{2}-\d{2})[Tt](\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?([Zz]|[+-]\d{2}:\d{2})$"
)


def _instant_us(text):
    """Epoch microseconds (truncated to ms) of a full ISO-8601 instant, else None."""
    from datetime import date

    m = ISO.match(text)
    if not m:
        return None
    day, hh, mm, ss, frac, zone = m.groups()
    try:
        d = date.fromisoformat(day)
    except ValueError:
        return None
    if int(hh) > 23 or int(mm) > 59 or int(ss) > 59:
        return None
    offset = 0
    if zone not in ("Z", "z"):
        sign = -1 if zone[0] == "-" else 1
        oh, om = int(zone[1:3]), int(zone[4:6])
        if oh > 18 or om > 59:
            return None
        offset = sign * (oh * 3600 + om * 60)
    seconds = (d - date(1970, 1, 1)).days * 86400 + int(hh) * 3600 + int(mm) * 60 + int(ss) - offset
    millis = int((frac or ".0")[1:4].ljust(3, "0"))
    return (seconds * 1000 + millis) * 1000


def _us(ts):
    return round(ts.replace(tzinfo=timezone.utc).timestamp() * 1_000_000) if ts.tzinfo is None else round(ts.timestamp() * 1_000_000)


def test_batch_ingest_events_matches_walk(spark, scratch):
    from weir.plans import jobs
    from weir.plans.landed import java_double

    root = data_root("odd")
    good = []
    for r in spark.read.parquet(f"{root}/topic_messages.parquet").collect():
        if r.value is None:
            continue
        event, code = _decode(bytes(r.value))
        if code:
            continue
        arrival = _us(r.timestamp)
        et = _instant_us(event[2])
        if et is None:
            et = arrival - arrival % 1000
        good.append(((arrival, r.topic, r.partition, r.offset), event, et))
    good.sort(key=lambda g: g[0])
    prior, running, last_kept, kept = {}, None, {}, []
    for key, event, et in good:
        prior[key] = running
        running = et if running is None else max(running, et)
        last = last_kept.get(event[0])
        if last is None or key[0] - last >= 120_000_000:
            last_kept[event[0]] = key[0]
            kept.append((key, event, et))
    metric_rows = spark.createDataFrame([(e[3].get("value"),) for _, e, _ in kept], "v string")
    metrics = [r.m for r in metric_rows.select(java_double(F.col("v")).alias("m")).collect()]
    expected = defaultdict(lambda: [0, 0.0])
    for (key, event, et), m in zip(kept, metrics):
        start = et - et % 60_000_000
        if prior[key] is not None and prior[key] >= start + 65_000_000:
            continue
        e = expected[(event[1], start)]
        e[0] += 1
        e[1] += 0.0 if m is None else m
    got = {(r.source, _us(r.window_start)): r for r in jobs.batch_ingest_events(spark, root, out=scratch).collect()}
    assert set(got) == set(expected)
    for k, r in got.items():
        assert r.event_count == expected[k][0]
        assert math.isclose(r.metric_sum, expected[k][1], rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(r.metric_sum) and math.isnan(expected[k][1])
        )
