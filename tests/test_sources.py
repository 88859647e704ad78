"""Sinks and stream reads of folder tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from weir.sources import sinks
from weir.sources.tables import read_table, read_table_stream, topic_scan


def test_publish_writes_messages_by_topic(spark, scratch):
    messages = read_table(spark, data_root("sf0.001"), "topic_messages").where(F.col("value").isNotNull())
    path = os.path.join(scratch, "topic")
    sinks.publish(messages.select("topic", "value"), path)
    assert sorted(d for d in os.listdir(path) if d.startswith("topic=")) == sorted(
        f"topic={r.topic}" for r in messages.select("topic").distinct().collect()
    )
    back = spark.read.parquet(path)
    assert sorted(bytes(r.value) for r in back.collect()) == sorted(bytes(r.value) for r in messages.collect())


def test_stream_read_of_a_folder_table(spark, scratch):
    src = read_table(spark, data_root("sf0.001"), "topic_messages")
    src.repartition(3).write.parquet(os.path.join(scratch, "landed", "topic_messages.parquet"))
    stream = topic_scan(read_table_stream(spark, os.path.join(scratch, "landed"), "topic_messages"))
    out = os.path.join(scratch, "out")
    q = sinks.stream_table(stream, out, os.path.join(scratch, "ckpt"))
    q.awaitTermination()
    assert spark.read.parquet(out).count() == src.where(F.col("value").isNotNull()).count()
