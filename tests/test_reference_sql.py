"""Queries compared with their reference SQL on DuckDB, on clean and dirty tables."""

from __future__ import annotations

import pytest

from tests.conftest import compare_with_sql, data_root, duck
from weir.plans import jobs, landed, topic

WALL_CLOCK = {"written_at", "ingested_at"}

CASES = [
    ("derive_event_time", landed.derive_event_time, landed.DERIVE_EVENT_TIME_SQL),
    ("shape_raw_event_rows", landed.shape_raw_event_rows, landed.SHAPE_RAW_EVENT_ROWS_SQL),
    ("extract_metric", landed.extract_metric, landed.EXTRACT_METRIC_SQL),
    ("dedup_first_arrival", landed.dedup_first_arrival, landed.DEDUP_FIRST_ARRIVAL_SQL),
    ("duplicate_report", landed.duplicate_report, landed.DUPLICATE_REPORT_SQL),
    ("conflicting_duplicates", landed.conflicting_duplicates, landed.CONFLICTING_DUPLICATES_SQL),
    ("payload_key_profile", landed.payload_key_profile, landed.PAYLOAD_KEY_PROFILE_SQL),
    ("event_time_quality", landed.event_time_quality, landed.EVENT_TIME_QUALITY_SQL),
    ("processing_lag", landed.processing_lag, landed.PROCESSING_LAG_SQL),
    ("partition_watermark_lag", landed.partition_watermark_lag, landed.PARTITION_WATERMARK_LAG_SQL),
    ("source_name_variants", landed.source_name_variants, landed.SOURCE_NAME_VARIANTS_SQL),
    ("window_metrics", landed.window_metrics, landed.WINDOW_METRICS_SQL),
    ("window_metrics_by_sensor", landed.window_metrics_by_sensor, landed.WINDOW_METRICS_BY_SENSOR_SQL),
    ("source_activity_gaps", landed.source_activity_gaps, landed.SOURCE_ACTIVITY_GAPS_SQL),
    ("top_sources_per_day", landed.top_sources_per_day, landed.TOP_SOURCES_PER_DAY_SQL),
    ("window_coverage", landed.window_coverage, landed.WINDOW_COVERAGE_SQL),
    ("dedup_with_expiry", landed.dedup_with_expiry, landed.DEDUP_WITH_EXPIRY_SQL),
    ("late_event_flags", landed.late_event_flags, landed.LATE_EVENT_FLAGS_SQL),
    ("merge_window_partials", jobs.merge_window_partials, jobs.MERGE_WINDOW_PARTIALS_SQL),
    ("rollup_partials_hourly", jobs.rollup_partials_hourly, jobs.ROLLUP_PARTIALS_HOURLY_SQL),
    ("topic_scan", topic.topic_scan, topic.TOPIC_SCAN_SQL),
    ("latest_schema_per_subject", topic.latest_schema_per_subject, topic.LATEST_SCHEMA_PER_SUBJECT_SQL),
    ("partition_offset_audit", topic.partition_offset_audit, topic.PARTITION_OFFSET_AUDIT_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, tables, name, query, sql):
    root = data_root(tables)
    df = query(spark, root)
    columns = [c for c in df.columns if c not in WALL_CLOCK]
    compare_with_sql(df, duck(root), sql, columns, f"{name}@{tables}")


@pytest.mark.parametrize("name,job,sql", [
    ("raw_events_job", jobs.raw_events_job, jobs.RAW_EVENTS_JOB_SQL),
    ("aggregations_job", jobs.aggregations_job, jobs.AGGREGATIONS_JOB_SQL),
    ("sql_raw_events_by_date", jobs.sql_raw_events_by_date, jobs.SQL_RAW_EVENTS_BY_DATE_SQL),
], ids=["raw_events_job", "aggregations_job", "sql_raw_events_by_date"])
def test_job_matches_reference_sql(spark, scratch, name, job, sql):
    root = data_root("odd")
    df = job(spark, root, out=scratch)
    columns = [c for c in df.columns if c not in WALL_CLOCK]
    compare_with_sql(df, duck(root), sql, columns, name)


def test_sql_daily_source_summary(spark, scratch):
    root = data_root("sf0.01")
    df = jobs.sql_daily_source_summary(spark, root, out=scratch)
    compare_with_sql(df, duck(root), jobs.SQL_DAILY_SOURCE_SUMMARY_SQL, label="sql_daily_source_summary")
