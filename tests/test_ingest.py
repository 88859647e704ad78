"""Landed REST bodies and socket frames to data points, text payloads and events."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import data_root
from weir.functions import pyjson
from weir.operators import ingest
from weir.plans import producers

REST = "response_id bigint, endpoint string, fetched_at timestamp, http_status int, content_type string, body string"
FRAMES = "frame_id bigint, endpoint string, connection_id bigint, received_at timestamp, frame string"
T0 = datetime(2026, 3, 2)


def _responses(spark, bodies, status=200):
    return spark.createDataFrame([(i, "e", T0, status, None, b) for i, b in enumerate(bodies)], REST)


def _frames(spark, frames):
    return spark.createDataFrame([(i, "e", 1, T0, f) for i, f in enumerate(frames)], FRAMES)


def _points(df, key):
    out = ingest.stringify(df).select(key, "position", "wrapped", "payload").collect()
    return {(r[key], r.position): (r.wrapped, r.payload) for r in out}


def test_rest_bodies(spark):
    bodies = ['[{"id": 1}, {"id": 2}]', '{"price": 100}', "[]", '[1, {"a": 2}, null]', '"plain text"',
              "not json", None, '{"a": 1} x', ' {"a": 1, "a": 2} ', '[[1, 2], NaN]']
    got = _points(ingest.rest_data_points(_responses(spark, bodies)), "response_id")
    assert got == {
        (0, 0): (False, {"id": "1"}), (0, 1): (False, {"id": "2"}),
        (1, 0): (False, {"price": "100"}),
        (3, 0): (True, {"value": "1"}), (3, 1): (False, {"a": "2"}), (3, 2): (True, {"value": "None"}),
        (4, 0): (True, {"value": "plain text"}),
        (8, 0): (False, {"a": "2"}),
        (9, 0): (True, {"value": "[1, 2]"}), (9, 1): (True, {"value": "nan"}),
    }


def test_non_2xx_responses_are_quarantined(spark):
    df = _responses(spark, ['{"a": 1}'], status=503)
    assert ingest.rest_data_points(df).count() == 0
    assert [r.reason for r in ingest.quarantined_responses(df).collect()] == ["HTTP_STATUS"]


def test_socket_frames(spark):
    frames = ['{"sensor": "temp", "value": 22.5}', "hello", "[1, 2]", "42", "", "  ", '{"a": tru', "NaN", "true"]
    points = ingest.socket_data_points(_frames(spark, frames)).withColumn("position", F.lit(0))
    got = {k[0]: v for k, v in _points(points, "frame_id").items()}
    assert got == {
        0: (False, {"sensor": "temp", "value": "22.5"}),
        1: (True, {"value": "hello"}),
        2: (True, {"value": "[1, 2]"}),
        3: (True, {"value": "42"}),
        4: (True, {"value": ""}),
        5: (True, {"value": "  "}),
        6: (True, {"value": '{"a": tru'}),
        7: (True, {"value": "nan"}),
        8: (True, {"value": "True"}),
    }


def test_python_str_of_values(spark):
    body = ('{"s": "x", "i": 3, "f": 22.5, "big": 1e21, "small": 1e-05, "t": true, "n": null, '
            '"o": {"k": [1, "q\'s"]}, "u": "\\u6e29"}')
    got = _points(ingest.rest_data_points(_responses(spark, [body])), "response_id")[(0, 0)][1]
    assert got == {"s": "x", "i": "3", "f": "22.5", "big": "1e+21", "small": "1e-05", "t": "True", "n": "None",
                   "o": "{'k': [1, \"q's\"]}", "u": "温"}


def test_envelopes_one_event_per_point(spark):
    root = data_root("odd")
    points = producers.stringify_payload(spark, root)
    env = producers.build_envelopes(spark, root)
    assert env.count() == points.count()
    assert env.select("event_id").distinct().count() == env.count()
    assert env.where(F.col("topic") != F.col("source")).count() == 0
    assert env.where(~F.col("source").isin("rest_api", "websocket")).count() == 0
    again = {r.event_id for r in producers.build_envelopes(spark, root).collect()}
    assert again == {r.event_id for r in env.collect()}
    bad = env.where(F.col("timestamp").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}Z$") == F.lit(False))
    assert bad.count() == 0


def test_unknown_source_type_fails(spark):
    df = spark.createDataFrame(
        [("ftp", 1, 0, T0, {"a": "b"})], "origin string, id bigint, position int, landed_at timestamp, payload map<string,string>"
    )
    with pytest.raises(PySparkException):
        ingest.build_envelopes(df).collect()


def test_producer_job_messages_decode_back(spark, scratch):
    from weir.functions import avro

    out = producers.socket_producer_job(spark, data_root("odd"), out=scratch).collect()
    assert len(out) == spark.read.parquet(f"{data_root('odd')}/socket_frames.parquet").select("frame_id").distinct().count()
    for r in out:
        assert avro.read_event(bytes(r.value)) == (r.event_id, r.source, r.timestamp, r.payload)


def test_socket_frames_become_one_point_each(spark, scratch):
    frames = ['{"a": 1, "a": 2}', ' {"b": [1, null]} ', "[1, 2]", '"s"', "7", "true", "null", "", " ", "hello", '{"cut": ', "{} x"]
    landed = _frames(spark, frames)
    landed.union(landed.limit(3)).write.parquet(f"{scratch}/socket_frames.parquet")  # some frames landed twice
    rows = producers.normalise_socket_frames(spark, scratch).collect()
    assert sorted(r.frame_id for r in rows) == list(range(len(frames)))
    for r in rows:
        try:
            value = json.loads(frames[r.frame_id])
        except ValueError:
            value = frames[r.frame_id]
        expected = value if isinstance(value, dict) else {"value": value}
        assert (r.wrapped, r.data.toPython()) == (not isinstance(value, dict), expected)


def test_a_batch_of_texts_is_parsed_in_parts():
    import pyarrow as pa

    texts = pa.array([None, "no json", *(f'[{i}, {{"a": NaN}}]' for i in range(1200))])
    got = pyjson.json_items.func(texts)
    assert got.to_pylist()[:3] == [{"ok": False, "is_array": False, "items": None}] * 2 + [
        {"ok": True, "is_array": True, "items": ["0", '{"a": NaN}']}]
    assert len(got) == len(texts) and got[-1].as_py()["items"][0] == "1199"
