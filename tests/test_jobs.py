"""Batch jobs: stored tables, reruns, backfills and SQL over partitioned tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from weir.plans import jobs, landed, topic


def _partition_dirs(path, column):
    return sorted(d for d in os.listdir(path) if d.startswith(f"{column}="))


def test_batch_ingest_writes_all_outputs(spark, scratch):
    root = data_root("odd")
    aggs = jobs.batch_ingest_events(spark, root, out=scratch)
    assert aggs.count() > 0
    assert aggs.where(F.col("metric_avg") != F.col("metric_sum") / F.col("event_count")).count() == 0
    for table, column in [("raw_events", "source"), ("aggregations", "source"), ("dead_letters", "original_topic")]:
        assert _partition_dirs(os.path.join(scratch, table), column)
    raw = spark.read.parquet(os.path.join(scratch, "raw_events"))
    counts = {r.topic: r for r in spark.read.parquet(os.path.join(scratch, "flow_counts")).collect()}
    assert sum(c.written for c in counts.values()) == raw.count()
    for c in counts.values():
        assert c.messages - c.null_messages == c.consumed + c.parse_errors
        assert c.written <= c.consumed and c.dead_letters == c.parse_errors
    expected = {r.topic: r.written for r in topic.flow_counts(spark, root).collect()}
    assert {t: c.written for t, c in counts.items()} == expected
    # every decodable id is stored at least once
    decoded_ids = topic.decode_messages(spark, root).where(F.col("error_type").isNull()).select("event_id").distinct()
    assert decoded_ids.join(raw.select("event_id"), "event_id", "left_anti").count() == 0


def test_rerun_replaces_output(spark, scratch):
    root = data_root("sf0.001")
    first = jobs.raw_events_job(spark, root, out=scratch).count()
    jobs.raw_events_job(spark, root, out=scratch)
    assert spark.read.parquet(os.path.join(scratch, "raw_events")).count() == first


def test_backfill_replaces_only_its_dates(spark, scratch):
    root = data_root("sf0.001")
    jobs.batch_ingest_events(spark, root, out=scratch)
    agg_path = os.path.join(scratch, "aggregations")
    before = {r.window_date: r[1] for r in spark.read.parquet(agg_path).groupBy("window_date").count().collect()}
    once = jobs.backfill_date_range(spark, root, "2026-03-03", "2026-03-04", out=scratch)
    once_rows = sorted(map(repr, once.drop("written_at").collect()))
    assert {r.window_start.date().isoformat() for r in once.collect()} <= {"2026-03-03", "2026-03-04"}
    jobs.backfill_date_range(spark, root, "2026-03-03", "2026-03-04", out=scratch)
    after = {r.window_date: r[1] for r in spark.read.parquet(agg_path).groupBy("window_date").count().collect()}
    assert after == before
    again = jobs.backfill_date_range(spark, root, "2026-03-03", "2026-03-04", out=scratch)
    assert sorted(map(repr, again.drop("written_at").collect())) == once_rows


def test_backfill_empties_partitions_without_events(spark, scratch):
    """Rows made up for a source that the topic no longer holds: gone inside the range, kept outside."""
    root = data_root("sf0.001")
    old = spark.createDataFrame(
        [("x", source, None, date, {}, None) for source in ("it's = gone/1", "other") for date in ("2026-03-03", "2026-03-20")],
        jobs.RAW_EVENTS)
    jobs._store_raw_events(old, scratch)
    jobs.backfill_date_range(spark, root, "2026-03-03", "2026-03-04", out=scratch)
    stored = jobs.sinks.read_stored(spark, f"{scratch}/raw_events", jobs.RAW_EVENTS).where("event_id = 'x'")
    assert {(r.source, r.date) for r in stored.collect()} == {("it's = gone/1", "2026-03-20"), ("other", "2026-03-20")}


def test_sql_over_raw_events_prunes_partitions(spark, scratch):
    root = data_root("sf0.01")
    df = jobs.sql_raw_events_by_date(spark, root, "2026-03-03", "2026-03-04", out=scratch)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "date" in plan
    rows = df.collect()
    assert {r.date for r in rows} == {"2026-03-03", "2026-03-04"}
    kept = landed.dedup_with_expiry(spark, root)
    kept = landed.events.derive_event_time(kept)
    expected = kept.where(F.date_format("event_time", "yyyy-MM-dd").isin("2026-03-03", "2026-03-04"))
    assert sum(r.events for r in rows) == expected.count()


def test_per_window_layout(spark, scratch):
    root = data_root("sf0.001")
    rows = jobs.aggregations_job(spark, root, out=scratch, layout="per_window").count()
    source_dirs = _partition_dirs(os.path.join(scratch, "aggregations"), "source")
    window_dirs = sum(len(_partition_dirs(os.path.join(scratch, "aggregations", d), "window_start")) for d in source_dirs)
    assert window_dirs == rows


def test_dead_letters_job_counts_parse_errors(spark, scratch):
    root = data_root("odd")
    letters = jobs.dead_letters_job(spark, root, out=scratch)
    counts = spark.read.parquet(os.path.join(scratch, "parse_errors")).collect()
    assert sum(r.parse_errors for r in counts) == letters.count() > 0
    assert letters.where(F.trim("error_type") == "").count() == 0
    assert _partition_dirs(os.path.join(scratch, "dead_letters"), "original_topic")
