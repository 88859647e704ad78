"""Window aggregates, partial merging and the registry's reader-schema check."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from weir.operators import windows
from weir.plans import topic
from weir.schemas import EVENT_AVRO_SCHEMA, EVENT_V2_AVRO_SCHEMA


def _events(spark, rows):
    return spark.createDataFrame(rows, "source string, event_time timestamp, metric double")


def test_average_divides_by_all_events(spark):
    t = datetime(2024, 1, 1, 0, 0, 10)
    # values 10, "abc" (no metric) and a missing value
    df = _events(spark, [("s", t, 10.0), ("s", t, None), ("s", t, None), ("e", t, None)])
    out = {r.source: r for r in windows.window_aggregate(df, 60).collect()}
    assert (out["s"].event_count, out["s"].metric_sum) == (3, 10.0)
    assert out["s"].metric_avg == pytest.approx(10 / 3)
    assert (out["e"].metric_sum, out["e"].metric_avg) == (0.0, 0.0)


def test_windows_are_half_open_and_epoch_aligned(spark):
    df = _events(spark, [("s", datetime(2024, 1, 1, 0, 0, 59, 999000), 1.0), ("s", datetime(2024, 1, 1, 0, 1), 2.0),
                         ("s", datetime(1969, 12, 31, 23, 59, 30), 3.0)])
    starts = sorted(r.window_start for r in windows.window_aggregate(df, 60).collect())
    assert starts == [datetime(1969, 12, 31, 23, 59), datetime(2024, 1, 1, 0, 0), datetime(2024, 1, 1, 0, 1)]
    seventy = sorted(r.window_start for r in windows.window_aggregate(df, 70).collect())
    assert all(int(s.replace(tzinfo=None).timestamp() - datetime(1970, 1, 1).timestamp()) % 70 == 0 for s in seventy)


def test_nan_propagates(spark):
    t = datetime(2024, 1, 1)
    out = windows.window_aggregate(_events(spark, [("s", t, float("nan")), ("s", t, 1.0)]), 60).collect()[0]
    assert out.metric_sum != out.metric_sum and out.event_count == 2


def test_null_window_bounds_pass_through(spark):
    df = spark.createDataFrame([(None, None, "s", 1, 1.0, 1.0)],
                               "window_start timestamp, window_end timestamp, source string, event_count bigint, "
                               "metric_sum double, metric_avg double")
    row = windows.aggregation_rows(df).collect()[0]
    assert row.window_start is None and row.window_end is None and row.written_at is not None


def test_merging_in_any_grouping_gives_the_same(spark):
    partials = spark.read.parquet(f"{data_root('odd')}/window_partials.parquet")
    whole = {(r.source, r.window_start): (r.event_count, r.metric_sum) for r in windows.merge_partials(partials).collect()}
    # merge each input partition separately first, then merge the merged rows
    halves = [
        windows.merge_partials(partials.where(F.col("partition") % 2 == side))
        .drop("partials").withColumnRenamed("last_written", "written_at").withColumn("partition", F.lit(side))
        for side in (0, 1)
    ]
    staged = windows.merge_partials(halves[0].unionByName(halves[1]))
    again = {(r.source, r.window_start): (r.event_count, r.metric_sum) for r in staged.collect()}
    assert again.keys() == whole.keys()
    for k, (n, s) in whole.items():
        assert again[k][0] == n
        assert again[k][1] == pytest.approx(s, rel=1e-9, nan_ok=True)


def test_reader_schema_check():
    topic.check_reader_schema(EVENT_V2_AVRO_SCHEMA, EVENT_AVRO_SCHEMA)
    required = EVENT_V2_AVRO_SCHEMA.replace(',"default":null', "")
    with pytest.raises(ValueError):
        topic.check_reader_schema(required, EVENT_AVRO_SCHEMA)


def test_read_with_newer_schema(spark):
    root = data_root("odd")
    rows = topic.read_with_newer_schema(spark, root)
    framed = topic.strip_frame_header(spark, root)
    versions = rows.join(framed, ["topic", "partition", "offset"]).groupBy("schema_id").agg(
        F.count_if(F.col("version").isNotNull()).alias("with_version"), F.count(F.lit(1)).alias("n")
    )
    by_id = {r.schema_id: r for r in versions.collect()}
    assert by_id[None].with_version == 0
    assert all(r.with_version == 0 for k, r in by_id.items() if k != 2)
    assert 3 not in by_id
