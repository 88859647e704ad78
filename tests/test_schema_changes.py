"""Schema migration and dead-letter replay: fields by name, defaults, and what stays unreadable."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from weir.functions.avro import Reader
from weir.plans import topic
from weir.schemas import EVENT_AVRO_SCHEMA, EVENT_V2_AVRO_SCHEMA

V1, V2 = json.loads(EVENT_AVRO_SCHEMA), json.loads(EVENT_V2_AVRO_SCHEMA)
NEWEST = {**V2, "fields": [
    {"name": "priority", "type": "int", "default": 3}, *V2["fields"][::-1],  # fields in another order
    {"name": "tags", "type": {"type": "array", "items": "string"}, "default": ["none"]},
    {"name": "unit", "type": ["null", {"type": "enum", "name": "Unit", "symbols": ["C", "F"]}], "default": None},
    {"name": "reading", "type": {"type": "record", "name": "Reading", "fields": [{"name": "x", "type": "double"}]},
     "default": {"x": 1.5}},
]}
EVENT = {"event_id": "a", "source": "s", "timestamp": "t", "payload": {"k": "v", "é": ""}}


def test_migration_of_the_landed_topic_agrees_with_decoding(spark, scratch):
    root = data_root("odd")
    moved = topic.migrate_topic_schema(spark, root, out=scratch)
    letters = spark.read.parquet(os.path.join(scratch, "dead_letters"))
    messages = spark.read.parquet(f"{root}/topic_messages.parquet").where("value IS NOT NULL")
    assert moved.count() + letters.count() == messages.count()
    plain = topic.decode_messages(spark, root).where("error_type IS NULL")
    fields = ["event_id", "source", "timestamp", F.to_json(F.array_sort(F.map_entries("payload"))).alias("p")]
    position = ["topic", "partition", "offset"]
    assert moved.select(*position, *fields).exceptAll(plain.select(*position, *fields)).count() == 0
