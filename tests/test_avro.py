"""Avro encoding (Spark expressions) and decoding (worker helper) of wire records."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weir.functions import avro
from weir.operators import messages

EVENT_SCHEMA = "event_id string, source string, timestamp string, payload map<string,string>, topic string"


def test_event_byte_vectors(spark):
    df = spark.createDataFrame(
        [("a", "b", "c", {"k": "v"}, "t"), ("a", "b", "c", {}, "t")], EVENT_SCHEMA
    )
    values = [bytes(r.value).hex().upper() for r in messages.encode_events(df).collect()]
    assert values == ["02610262026302026B027600", "02610262026300"]


def test_decode_byte_vectors():
    assert avro.read_event(bytes.fromhex("02610262026302026B027600")) == ("a", "b", "c", {"k": "v"})
    # a map block written with a negative count and a byte size
    assert avro.read_event(bytes.fromhex("0261026202630108026B027600")) == ("a", "b", "c", {"k": "v"})
    assert avro.read_event(bytes.fromhex("02610262026300")) == ("a", "b", "c", {})
    # repeated keys keep the last value; trailing bytes are ignored
    assert avro.read_event(bytes.fromhex("0261026202630402610231026102320000FF")) == ("a", "b", "c", {"a": "2"})


def test_dead_letter_byte_vector(spark):
    df = spark.createDataFrame(
        [("t", -1, -1, "E", "m", bytes.fromhex("0102"))],
        "original_topic string, original_partition int, original_offset bigint, error_type string, "
        "error_message string, raw_bytes binary",
    )
    row = messages.encode_dead_letters(df).collect()[0]
    assert bytes(row.value).hex().upper() == "027401010245026D040102"
    assert row.topic == "t.dlq"
    assert avro.read_dead_letter(bytes(row.value)) == ("t", -1, -1, "E", "m", b"\x01\x02")


def test_long_varints(spark):
    df = spark.createDataFrame([(v,) for v in (0, -1, 1, 63, -64, 64, 300, 2**31 - 1, -(2**63), 2**63 - 1)], "v bigint")
    out = df.select("v", F.expr(avro.avro_long_sql("v")).alias("b")).collect()
    for r in out:
        reader = avro.Reader(bytes(r.b))
        assert reader.long() == r.v
        assert reader.pos == len(bytes(r.b))


def _messages(spark, hexes):
    rows = [("t", 0, i, None if h is None else bytes.fromhex(h)) for i, h in enumerate(hexes)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")


def test_strip_frame_header(spark):
    df = _messages(spark, ["000000002A0A141E", "010203", "0000000001", "", None])
    out = {r.offset: r for r in messages.strip_frame_header(df).collect()}
    assert bytes(out[0].body).hex().upper() == "0A141E" and out[0].framed and out[0].schema_id == 42
    assert bytes(out[1].body).hex() == "010203" and not out[1].framed and out[1].schema_id is None
    assert bytes(out[2].body).hex() == "0000000001" and not out[2].framed
    assert bytes(out[3].body) == b"" and not out[3].framed
    assert 4 not in out


def test_garbage_becomes_dead_letters(spark):
    garbage = ["0102030405060708", "421337", "0908070605", "010203", "0A141E28", ""]
    valid = "02610262026302026B027600"
    df = _messages(spark, garbage + [valid, "0000000001" + valid, None])
    dec = messages.decode_messages(df)
    letters = messages.dead_letters(dec).collect()
    good = messages.good_events(dec).collect()
    assert sorted(r.original_offset for r in letters) == list(range(6))
    for r in letters:
        assert r.error_type.strip() and r.error_message.strip()
        assert bytes(r.raw_bytes).hex().upper() == garbage[r.original_offset].upper()
    assert sorted(r.offset for r in good) == [6, 7]
    assert all((r.event_id, r.payload) == ("a", {"k": "v"}) for r in good)


text = st.text(max_size=30)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(text, text, text, st.dictionaries(st.text(min_size=1, max_size=20), st.text(max_size=100), max_size=10)),
                min_size=1, max_size=25))
def test_roundtrip(spark, events):
    """Decoding an encoded event returns it (unless the framing guess strips it)."""
    rows = [(e[0], e[1], e[2], e[3], "t") for e in events]
    encoded = messages.encode_events(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    for (event_id, source, ts, payload, _), r in zip(rows, encoded):
        value = bytes(r.value)
        if len(value) > 5 and value[0] == 0:
            continue
        assert avro.read_event(value) == (event_id, source, ts, payload)


def test_dead_letters_without_a_position(spark):
    df = spark.createDataFrame([("t", bytes.fromhex("0102")), ("t", bytes.fromhex("02610262026300"))], "topic string, value binary")
    letters = messages.dead_letters(messages.decode_messages(df)).collect()
    assert [(r.original_topic, r.original_partition, r.original_offset, bytes(r.raw_bytes).hex()) for r in letters] == [
        ("t", -1, -1, "0102")
    ]
