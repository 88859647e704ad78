"""Event-time text and metric text rules, on hand-built rows including odd ones."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from weir.functions.parsing import clamp_window, java_double, parse_instant


def _millis(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(F.unix_millis(parse_instant(F.col("t"))).alias("ms")).collect()
    return [r.ms for r in rows]


def test_full_instants_parse_to_milliseconds(spark):
    texts = ["2024-01-01T00:00:00Z", "2024-06-15T12:30:45Z", "1970-01-01T00:00:00Z", "2024-03-20T10:15:30.500Z",
             "2024-03-20T10:15:30.5009Z", "2024-03-20t10:15:30z", "2024-06-20T23:30:00-01:00",
             "2026-03-02T00:48:35.390263+00:00", "2024-03-20T10:15:30.123456789+05:30"]
    expected = [1704067200000, 1718454645000, 0, 1710929730500, 1710929730500, 1710929730000,
                int(datetime(2024, 6, 21, 0, 30, tzinfo=timezone.utc).timestamp() * 1000),
                int(datetime(2026, 3, 2, 0, 48, 35, 390000, tzinfo=timezone.utc).timestamp() * 1000),
                int(datetime(2024, 3, 20, 4, 45, 30, 123000, tzinfo=timezone.utc).timestamp() * 1000)]
    assert _millis(spark, texts) == expected


@pytest.mark.parametrize("text", [
    "not-a-date", "", "2024", "2024-01-01", "2024-01-01T00:00:00", "2024-02-30T00:00:00Z",
    "2024-01-01T24:00:00Z", "2024-01-01 00:00:00Z", " 2024-01-01T00:00:00Z", "2024-01-01T00:00:00Z ",
    "1772730867", "04/03/2026 03:49", "2024-01-01T00:00Z", "2024-01-01T00:00:60Z", "2024-01-01T00:00:00.Z",
    "2024-01-01T00:00:00.1234567890Z", None,
])
def test_other_text_falls_back(spark, text):
    assert _millis(spark, [text]) == [None]


def _doubles(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r.v for r in df.select(java_double(F.col("t")).alias("v")).collect()]


def test_java_double_literals(spark):
    texts = ["10", "1.5d", "0x1p3", "1e3", " 12.5 ", "+4.25", "7f", "1.0E7", ".5", "5.", "-0x1.8p1", "\t3\n", "1e400"]
    assert _doubles(spark, texts) == [10.0, 1.5, 8.0, 1000.0, 12.5, 4.25, 7.0, 1.0e7, 0.5, 5.0, -3.0, 3.0, math.inf]


def test_java_double_special_values(spark):
    nan, inf, minf = _doubles(spark, ["NaN", "Infinity", "-Infinity"])
    assert math.isnan(nan) and inf == math.inf and minf == -math.inf


@pytest.mark.parametrize("text", [
    "nan", "inf", "infinity", "True", "1_000", "12,5", "−3.2", "１２", "", "  ", "abc", "0x1", "1e",
    "N/A", "None", "null", "[1, 2, 3]", "1.5dd", None,
])
def test_java_double_rejects(spark, text):
    assert _doubles(spark, [text]) == [None]


def test_window_clamp():
    assert [clamp_window(s) for s in (0, 5, 10, 60, 300, 301, 500)] == [10, 10, 10, 60, 300, 300, 300]
