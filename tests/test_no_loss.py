"""No event is lost or repeated, whatever order the input lands in."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from weir.functions.parsing import java_double
from weir.functions.pyjson import python_str_fields_of
from weir.operators import messages
from weir.plans import jobs, topic
from weir.sources.tables import read_table
from weir.streaming import jobs as streams


def _land(part, folder, name):
    part.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_partitions_that_land_in_turn_keep_every_id(spark, scratch):
    source = read_table(spark, data_root("sf0.001"), "topic_messages")
    landed, out = f"{scratch}/landed", f"{scratch}/out"
    for parity in (0, 1):  # the second run resumes from the first one's checkpoint
        _land(source.filter(F.col("partition") % 2 == parity), landed, "topic_messages")
        streams._run(streams.start_raw_events_from_topic(spark, landed, out))
    stored = [r.event_id for r in spark.read.parquet(f"{out}/raw_events").select("event_id").collect()]
    good = messages.good_events(messages.decode_messages(source.filter("value IS NOT NULL"), keep=("timestamp",)))
    assert sorted(stored) == sorted(r.event_id for r in good.select("event_id").distinct().collect())


def test_default_dates_cover_all_data(spark, scratch):
    rows = jobs.sql_raw_events_by_date(spark, data_root("sf0.01"), out=scratch)
    stored = spark.read.parquet(f"{scratch}/raw_events")
    assert rows.agg(F.sum("events")).first()[0] == stored.count()
    assert rows.filter("date < '2026-03-02'").count() > 0


def test_encoded_messages_are_written_by_topic(spark, scratch):
    for job, column in ((topic.encode_events, "topic"), (topic.wrap_rejected_events, "dlq_topic"),
                        (topic.encode_dead_letters, "topic")):
        out = f"{scratch}/{job.__name__}"
        rows = job(spark, data_root("sf0.001"), out)
        folders = {d for d in os.listdir(f"{out}/messages") if "=" in d}
        assert folders == {f"{column}={r[0]}" for r in rows.select(column).distinct().collect()} and rows.count() > 0


def test_half_an_emoji_and_line_separators(spark):
    # Texts made up for the test: half a surrogate pair, and numbers before odd line ends.
    assert python_str_fields_of(r'{"a": "\ud83d", "b": "😀"}') == {"a": "�", "b": "😀"}
    rows = spark.createDataFrame([("12",), ("12\x85",), ("12\u2028",), ("12\n",)], "t string")
    assert [r.m for r in rows.select(java_double(F.col("t")).alias("m")).collect()] == [12.0, None, None, 12.0]
