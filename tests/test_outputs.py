"""What the jobs write besides their results, and where their arguments end up."""

import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from weir.plans import jobs, producers, topic
from weir.schemas import SCHEMA_VERSIONS
from weir.sources import sinks, tables
from weir.streaming import jobs as streams

ROOT = data_root("sf0.001")


def test_polls_without_data_points_are_quarantined(spark, scratch):
    producers.flatten_rest_bodies(spark, ROOT, out=scratch).count()
    responses = tables.read_table(spark, ROOT, "rest_responses")
    stored = spark.read.parquet(f"{scratch}/quarantined_responses")
    failed = responses.where("NOT http_status BETWEEN 200 AND 299")
    assert stored.where("reason = 'HTTP_STATUS'").count() == failed.count() > 0
    unread = stored.where("reason = 'UNPARSEABLE_BODY'").join(responses, "response_id")
    assert unread.count() > 0 and unread.where(~stored["body"].eqNullSafe(responses["body"])).count() == 0
    polls = producers.rest_poll_outcomes(spark, ROOT).groupBy().sum("unparseable").first()[0]
    assert unread.count() == polls


def test_every_message_goes_to_one_of_two_outputs(spark, scratch):
    letters = topic.split_dead_letters(spark, ROOT, out=scratch)
    events = spark.read.parquet(f"{scratch}/events").select("topic", "partition", "offset")
    read = tables.read_topic(spark, ROOT)
    positions = letters.select("original_topic", "original_partition", "original_offset").union(events)
    assert events.count() > 0 < letters.count()
    assert positions.distinct().count() == positions.count() == read.count()


class _Asked(Exception):
    """Ends a job once it has named its source."""


@pytest.mark.parametrize("job", [jobs.batch_ingest_events, streams.stream_ingest_events])
def test_jobs_read_from_the_broker_they_are_given(spark, scratch, monkeypatch, job):
    asked = {}

    def read_topic(spark, root=None, **options):
        asked.update(options)
        raise _Asked

    monkeypatch.setattr(jobs, "read_topic", read_topic)
    monkeypatch.setattr(streams, "read_topic", read_topic)
    with pytest.raises(_Asked):
        job(spark, None, out=scratch, kafka_servers="broker:9092")
    assert asked["kafka_servers"] == "broker:9092"


def test_stored_tables_take_the_given_format(spark, scratch, monkeypatch):
    """ORC stands in for Delta, whose connector is an extra."""
    out = scratch
    rows = streams.stream_ingest_events(spark, ROOT, out=out, fmt="orc")
    assert rows.count() == spark.read.orc(f"{out}/raw_events").count() > 0
    assert spark.read.orc(f"{out}/dead_letters").count() > 0


def test_rejected_events_are_sent_to_the_broker_too(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(sinks, "publish", lambda df, path, servers: sent.append((df.columns, servers, df)))
    rows = tables.read_table(spark, ROOT, "outbound_events")
    producers.publish_events(rows, [], kafka_servers="broker:9092")
    assert [(c, s) for c, s, _ in sent] == [(["topic", "value"], "broker:9092")] * 2
    assert all(r.topic.endswith(".dlq") for r in sent[1][2].select("topic").distinct().collect())


def _varint(n):
    """Avro length of up to 63 bytes."""
    return bytes([2 * n])


def _text(value):
    return _varint(len(value)) + value.encode()


def test_newer_writers_are_read_field_by_field(spark, scratch):
    """Made-up registry: Event, Event with version, and two later versions with more fields."""
    text = lambda name: {"name": name, "type": "string"}
    fields = [text("event_id"), text("source"), text("timestamp"),
              {"name": "payload", "type": {"type": "map", "values": "string"}}]
    version = {"name": "version", "type": ["null", "string"], "default": None}
    region = {"name": "region", "type": "string", "default": "none"}
    writers = {1: fields, 2: [*fields, version], 3: [*fields, version, region], 4: [*fields, region]}
    registry = [("events", i, i, json.dumps({"type": "record", "name": "Event", "fields": f})) for i, f in writers.items()]
    columns = "subject string, version int, schema_id int, schema_json string"
    stored = spark.createDataFrame(registry, columns)
    for field in SCHEMA_VERSIONS.fieldNames():
        if field not in stored.columns:
            stored = stored.withColumn(field, F.lit(None))
    stored.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMA_VERSIONS]).write.parquet(f"{scratch}/schema_versions.parquet")

    event = _text("e") + _text("s") + _text("2024-01-01T00:00:00Z") + _varint(1) + _text("k") + _text("v") + b"\0"
    ends = {1: b"", 2: b"\0", 3: b"\x02" + _text("v3") + _text("north"), 4: _text("south"), 9: b""}
    rows = [(b"\0" + i.to_bytes(4, "big") + event + end, "t", 0, i) for i, end in ends.items()] + [(event, "t", 0, 100)]
    messages = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")
    messages.write.parquet(f"{scratch}/topic_messages.parquet")
    got = {r.offset: (r.event_id, r.payload, r.version) for r in topic.read_with_newer_schema(spark, scratch).collect()}
    assert got == {i: ("e", {"k": "v"}, "v3" if i == 3 else None) for i in (1, 2, 3, 4, 100)}
