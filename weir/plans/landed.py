"""Queries over ``landed_events``: event times, dedup, lateness and reports.

Each function takes a session and the folder holding the landed tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weir.functions.clock import floor_to, millis_between, utc_date, utc_hour
from weir.functions.parsing import clamp_window, java_double
from weir.operators import dedup, events, lateness, metrics, windows
from weir.sources.tables import read_table

POSITION = ["topic", "partition", "offset"]
LANDED_COLUMNS = ["event_id", "source", "timestamp", "payload", "topic", "partition", "offset", "received_at"]
# Dedup memory of the stream job: the window plus 60 s.
MEMORY_EXTRA_SECONDS = 60


def landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed_events table under ``root``."""
    return read_table(spark, root, "landed_events")


def timed(df: DataFrame) -> DataFrame:
    """Events with ``event_time`` (arrival-time fallback), ``parsed`` and, with a payload, ``metric``."""
    df = events.derive_event_time(df, "timestamp", "received_at")
    return events.extract_metric(df) if "payload" in df.columns else df


# Columns that reports on times, and those on metrics, carry through the dedup shuffle.
TIME_COLUMNS = ("source", "event_time", "parsed", "received_at")
METRIC_COLUMNS = ("source", "event_time", "metric")


def first_arrivals(spark: SparkSession, root: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The first arrival of each id with time and metric; ``columns`` are all that is shuffled."""
    return dedup.first_arrival(timed(landed(spark, root)), columns=columns)


def derive_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Event time (ms) of every landed row and whether its own text parsed."""
    df = events.derive_event_time(landed(spark, root))
    return df.select(*POSITION, "event_time", "parsed")


def shape_raw_event_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row shaped as a raw_events row (typed time, UTC date, ingest time)."""
    df = events.derive_event_time(landed(spark, root))
    return events.shape_raw_event_rows(df, keep=tuple(POSITION))


def extract_metric(spark: SparkSession, root: str) -> DataFrame:
    """The metric of every landed row: ``payload["value"]`` under the Java double rule."""
    return events.extract_metric(landed(spark, root)).select(*POSITION, "metric")


def dedup_first_arrival(spark: SparkSession, root: str) -> DataFrame:
    """The earliest arrival of every event id, with all its columns."""
    return dedup.first_arrival(landed(spark, root)).select(*LANDED_COLUMNS)


def dedup_with_expiry(spark: SparkSession, root: str, window_seconds: int = 60) -> DataFrame:
    """Arrivals kept by the stream job's dedup: memory of window + 60 s after each kept copy."""
    memory = window_seconds + MEMORY_EXTRA_SECONDS
    return dedup.dedup_with_expiry(landed(spark, root), memory).select(*LANDED_COLUMNS)


def late_event_flags(
    spark: SparkSession, root: str, window_seconds: int = 60, allowance_seconds: int = 5
) -> DataFrame:
    """Kept arrivals with their window end, the prior maximum event time and ``late``."""
    df = events.derive_event_time(landed(spark, root)).select(*POSITION, "event_id", "source", "event_time", "received_at")
    timed_rows = lateness.with_prior_max(df, "event_time")
    kept = dedup.dedup_with_expiry(timed_rows, window_seconds + MEMORY_EXTRA_SECONDS, arrivals=df)
    flagged = lateness.flag_late(kept, window_seconds, allowance_seconds)
    return flagged.select(*POSITION, "event_id", "source", "event_time", "window_end", "prior_max", "late")


def _content(prefix: str = ""):
    """(source, timestamp, payload as sorted entries): equal content, equal value."""
    return F.struct(
        F.col(f"{prefix}source").alias("source"),
        F.col(f"{prefix}timestamp").alias("timestamp"),
        F.array_sort(F.map_entries(F.col(f"{prefix}payload"))).alias("payload"),
    )


def duplicate_report(spark: SparkSession, root: str, memory_seconds: int = 120) -> DataFrame:
    """Hourly per-source arrivals, copies, copies inside the memory, changed copies."""
    df = landed(spark, root).withColumn("_content", _content())
    firsts = dedup.first_arrival(df.select("event_id", *POSITION, "received_at", "_content")).select(
        "event_id",
        F.struct(*POSITION).alias("_first_pos"),
        F.col("received_at").alias("_first_at"),
        F.col("_content").alias("_first_content"),
    )
    # One row per id on the right; adaptive execution splits a hot id's partition.
    joined = df.join(firsts, "event_id")
    copy = F.struct(*POSITION) != F.col("_first_pos")
    within = copy & (F.unix_micros("received_at") - F.unix_micros("_first_at") < memory_seconds * 1_000_000)
    changed = copy & (F.col("_content") != F.col("_first_content"))
    return joined.groupBy("source", utc_hour(F.col("received_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(copy).alias("copies"),
        F.count_if(within).alias("copies_within"),
        F.count_if(changed).alias("copies_changed"),
    )


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Ids delivered more than once with at least two distinct contents."""
    df = landed(spark, root)
    per_id = df.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(_content()).alias("versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per_id.where(F.col("versions") >= 2)


def payload_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per source and payload key: rows holding it, numeric values, longest value."""
    entries = landed(spark, root).select("source", F.explode("payload").alias("key", "value"))
    return entries.groupBy("source", "key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(java_double(F.col("value")).isNotNull()).alias("numeric"),
        F.max(F.char_length("value")).cast("int").alias("max_length"),
    )


def event_time_quality(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-source counts of fallback times, times ahead of and far behind arrival."""
    df = events.derive_event_time(landed(spark, root))
    behind_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    parsed = F.col("parsed")
    return df.groupBy("source", utc_date(F.col("received_at")).alias("date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(~parsed).alias("fallback"),
        F.count_if(parsed & (F.col("event_time") > F.col("received_at"))).alias("ahead"),
        F.count_if(parsed & (behind_us > 600 * 1_000_000)).alias("behind_10m"),
        F.max(F.when(parsed, millis_between(F.col("received_at"), F.col("event_time")))).alias("max_behind_ms"),
    )


def _lags(spark: SparkSession, root: str) -> DataFrame:
    df = first_arrivals(spark, root, TIME_COLUMNS).where(F.col("parsed"))
    return df.withColumn("lag_ms", millis_between(F.col("received_at"), F.col("event_time")))


def processing_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per source: the worst arrival lag, the event that had it, and the mean lag."""
    firsts = first_arrivals(spark, root, TIME_COLUMNS).where(F.col("parsed"))
    return metrics.lag_by_source(firsts, "event_time", "received_at")


# Rank error of the quantile sketch: 1 / accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Hourly per-source lag quantiles from a mergeable sketch (no full sort)."""
    df = _lags(spark, root)
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    out = df.groupBy("source", utc_hour(F.col("received_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), q.alias("_q")
    )
    return out.select(
        "source", "hour", "events",
        F.col("_q")[0].cast("bigint").alias("p50_ms"),
        F.col("_q")[1].cast("bigint").alias("p95_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_ms"),
    )


# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.02


def distinct_ids_approx(spark: SparkSession, root: str) -> DataFrame:
    """Hourly per-source row count and HyperLogLog++ estimate of distinct ids."""
    df = landed(spark, root)
    out = df.groupBy("source", utc_hour(F.col("received_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("event_id", DISTINCT_RSD).alias("_est"),
    )
    return out.select("source", "hour", "rows", F.least("_est", "rows").alias("distinct_ids"))


def partition_watermark_lag(spark: SparkSession, root: str, allowance_seconds: int = 5) -> DataFrame:
    """How far each partition's newest event time trails its topic's newest."""
    df = events.derive_event_time(landed(spark, root))
    per_partition = df.groupBy("topic", "partition").agg(F.max("event_time").alias("max_event_time"))
    topic_max = F.max("max_event_time").over(Window.partitionBy("topic"))
    behind = millis_between(topic_max, F.col("max_event_time"))
    return per_partition.select(
        "topic", "partition", "max_event_time", behind.alias("behind_ms"),
        (behind > allowance_seconds * 1000).alias("behind_allowance"),
    )


def source_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Source spellings that collide after trimming white space and lower-casing."""
    per_source = landed(spark, root).groupBy("source").agg(F.count(F.lit(1)).alias("events"))
    # white space in the Unicode sense, as Python's str.strip() removes it
    norm = F.lower(F.regexp_replace("source", r"(?U)^\s+|\s+$", ""))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("norm"))
    out = per_source.withColumn("norm", norm).withColumn("spellings", spellings)
    return out.where(F.col("spellings") >= 2).select("source", "norm", "events", "spellings")


def window_metrics(spark: SparkSession, root: str, window_seconds: int = 60) -> DataFrame:
    """Count, sum and average per source and tumbling window over first arrivals."""
    w = clamp_window(window_seconds)
    return windows.aggregation_rows(windows.window_aggregate(first_arrivals(spark, root, METRIC_COLUMNS), w))


def window_metrics_by_sensor(spark: SparkSession, root: str, window_seconds: int = 60) -> DataFrame:
    """Count, sum and average per source, sensor and 60 s window over first arrivals."""
    df = timed(landed(spark, root)).withColumn("sensor", F.try_element_at("payload", F.lit("sensor")))
    df = dedup.first_arrival(df, columns=(*METRIC_COLUMNS, "sensor"))
    agg = windows.window_aggregate(df, window_seconds, keys=("source", "sensor"))
    return agg.select("source", "sensor", "window_start", "window_end", "event_count", "metric_sum", "metric_avg")


def source_activity_gaps(spark: SparkSession, root: str, gap_minutes: int = 10) -> DataFrame:
    """Quiet stretches longer than the threshold between consecutive event times.

    Events are reduced to the first and last time in each stretch of the threshold's
    length: no gap fits inside one, so only neighbouring stretches are compared.
    """
    stretch = floor_to(F.col("event_time"), gap_minutes * 60)
    busy = first_arrivals(spark, root, TIME_COLUMNS).groupBy("source", stretch.alias("stretch")).agg(
        F.min("event_time").alias("gap_end"), F.max("event_time").alias("last_time")
    )
    before = F.lag("last_time").over(Window.partitionBy("source").orderBy("stretch"))
    gap_ms = millis_between(F.col("gap_end"), F.col("gap_start"))
    return busy.withColumn("gap_start", before).where(gap_ms > gap_minutes * 60_000).select(
        "source", "gap_start", "gap_end", gap_ms.alias("gap_ms")
    )


def top_sources_per_day(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The busiest sources of each UTC day by deduplicated event count."""
    counts = first_arrivals(spark, root, TIME_COLUMNS).groupBy(utc_date(F.col("event_time")).alias("date"), "source").agg(
        F.count(F.lit(1)).alias("events")
    )
    rank = F.row_number().over(Window.partitionBy("date").orderBy(F.col("events").desc(), F.col("source")))
    ranked = counts.withColumn("rank", rank.cast("int"))
    return ranked.where(F.col("rank") <= top).select("date", "rank", "source", "events")


def window_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-source count of minute windows with data, the busiest one, numeric share."""
    df = first_arrivals(spark, root, METRIC_COLUMNS)
    per_window = df.groupBy("source", floor_to(F.col("event_time"), 60).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.count("metric").alias("numeric")
    )
    daily = per_window.groupBy("source", utc_date(F.col("window_start")).alias("date")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("n").alias("events"),
        F.max("n").alias("max_per_window"),
        F.sum("numeric").alias("_numeric"),
    )
    return daily.select(
        "source", "date", "windows", "events", "max_per_window",
        (F.col("_numeric") / F.col("events")).alias("numeric_share"),
    )


# --- reference SQL ------------------------------------------------------------------
# The same results stated in DuckDB SQL over the landed tables (registered as
# views under their names, session time zone UTC). Tests compare each query
# with its statement. Timestamps are compared as epoch microseconds.


def _iso_instant_sql(text: str) -> str:
    """DuckDB: epoch microseconds (truncated to ms) of full ISO-8601 text, else NULL."""
    ok = (
        f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[Tt]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
        f"(\\.[0-9]{{1,9}})?([Zz]|[+-](0[0-9]|1[0-7]|18):[0-5][0-9])') AND try_cast(substr({text}, 1, 10) AS DATE) IS NOT NULL"
    )
    day = f"date_diff('day', DATE '1970-01-01', try_cast(substr({text}, 1, 10) AS DATE))"
    hms = (
        f"(CAST(substr({text}, 12, 2) AS BIGINT) * 3600 + CAST(substr({text}, 15, 2) AS BIGINT) * 60"
        f" + CAST(substr({text}, 18, 2) AS BIGINT))"
    )
    frac = f"CAST(rpad(regexp_extract({text}, '\\.([0-9]+)', 1), 3, '0')[1:3] AS BIGINT)"
    zone = f"regexp_extract({text}, '([+-])([0-9]{{2}}):([0-9]{{2}})$', ['s', 'h', 'm'])"
    offset = (
        f"CASE WHEN upper(right({text}, 1)) = 'Z' THEN 0 ELSE "
        f"(CASE WHEN {zone}.s = '-' THEN -1 ELSE 1 END) * (CAST({zone}.h AS BIGINT) * 3600 + CAST({zone}.m AS BIGINT) * 60) END"
    )
    millis = f"(({day}) * 86400 + {hms} - ({offset})) * 1000 + {frac}"
    return f"CASE WHEN {ok} THEN ({millis}) * 1000 END"


def _event_time_us_sql(text: str, fallback: str) -> str:
    return f"coalesce({_iso_instant_sql(text)}, (epoch_us({fallback}) // 1000) * 1000)"


# A Java double literal (same grammar as the Spark expression) in DuckDB.
_JAVA_DOUBLE_RE = (
    "[\\x00-\\x20]*([+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
    "|0[xX]([0-9a-fA-F]+\\.?[0-9a-fA-F]*|\\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\\x00-\\x20]*"
)


def _java_double_sql(text: str) -> str:
    core = f"regexp_extract({text}, '^{_JAVA_DOUBLE_RE}$', 1)"
    sign = f"(CASE WHEN {core}[1:1] = '-' THEN -1.0 ELSE 1.0 END)"
    body = f"ltrim({core}, '+-')"
    hexint = f"regexp_extract({body}, '^0[xX]([0-9a-fA-F]*)', 1)"
    hexfrac = f"regexp_extract({body}, '\\.([0-9a-fA-F]*)[pP]', 1)"
    hexexp = f"CAST(regexp_extract({body}, '[pP]([+-]?[0-9]+)', 1) AS INTEGER)"
    hexval = (
        f"CAST(CAST('0x' || {hexint} || {hexfrac} AS HUGEINT) AS DOUBLE)"
        f" * pow(2.0, {hexexp} - 4 * length({hexfrac}))"
    )
    return (
        f"CASE WHEN NOT regexp_full_match({text}, '{_JAVA_DOUBLE_RE}') THEN NULL "
        f"WHEN {body} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN {body} = 'Infinity' THEN {sign} * CAST('Infinity' AS DOUBLE) "
        f"WHEN regexp_matches({body}, '^0[xX]') THEN {sign} * {hexval} "
        f"ELSE CAST(regexp_replace({core}, '[fFdD]$', '') AS DOUBLE) END"
    )


_FIRST_ARRIVALS_SQL = """
first_arrivals AS (
  SELECT * FROM landed_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, topic, "partition", "offset") = 1
)"""

_TIMED_FIRSTS_SQL = (
    _FIRST_ARRIVALS_SQL
    + f""",
timed AS (
  SELECT *, {_event_time_us_sql('"timestamp"', 'received_at')} AS et_us,
         {_java_double_sql("payload['value']")} AS metric
  FROM first_arrivals
)"""
)

DERIVE_EVENT_TIME_SQL = f"""
SELECT topic, "partition", "offset",
       make_timestamp({_event_time_us_sql('"timestamp"', 'received_at')}) AS event_time,
       {_iso_instant_sql('"timestamp"')} IS NOT NULL AS parsed
FROM landed_events
"""

EXTRACT_METRIC_SQL = f"""
SELECT topic, "partition", "offset", {_java_double_sql("payload['value']")} AS metric FROM landed_events
"""

DEDUP_FIRST_ARRIVAL_SQL = f"""
WITH {_FIRST_ARRIVALS_SQL}
SELECT event_id, source, "timestamp", payload, topic, "partition", "offset", received_at FROM first_arrivals
"""

DUPLICATE_REPORT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, topic, "partition", "offset") AS rn,
         first_value(received_at) OVER (PARTITION BY event_id ORDER BY received_at, topic, "partition", "offset") AS first_at,
         first_value(struct_pack(s := source, t := "timestamp", p := list_sort(map_entries(payload))))
           OVER (PARTITION BY event_id ORDER BY received_at, topic, "partition", "offset") AS first_content
  FROM landed_events
)
SELECT source, time_bucket(INTERVAL 1 HOUR, received_at) AS hour,
       count(*) AS arrivals,
       count(*) FILTER (WHERE rn > 1) AS copies,
       count(*) FILTER (WHERE rn > 1 AND epoch_us(received_at) - epoch_us(first_at) < 120000000) AS copies_within,
       count(*) FILTER (WHERE rn > 1 AND struct_pack(s := source, t := "timestamp", p := list_sort(map_entries(payload))) <> first_content) AS copies_changed
FROM ranked GROUP BY 1, 2
"""

CONFLICTING_DUPLICATES_SQL = """
SELECT event_id, count(*) AS copies,
       count(DISTINCT struct_pack(s := source, t := "timestamp", p := list_sort(map_entries(payload)))) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM landed_events GROUP BY event_id
HAVING count(DISTINCT struct_pack(s := source, t := "timestamp", p := list_sort(map_entries(payload)))) >= 2
"""

PAYLOAD_KEY_PROFILE_SQL = f"""
WITH entries AS (
  SELECT source, unnest(map_keys(payload)) AS k, unnest(map_values(payload)) AS v FROM landed_events
)
SELECT source, k AS "key", count(*) AS "rows",
       count(*) FILTER (WHERE ({_java_double_sql('v')}) IS NOT NULL) AS numeric,
       max(length(v)) AS max_length
FROM entries GROUP BY 1, 2
"""

EVENT_TIME_QUALITY_SQL = f"""
WITH t AS (
  SELECT source, received_at, {_iso_instant_sql('"timestamp"')} AS et_us FROM landed_events
)
SELECT source, CAST(received_at AS DATE) AS date, count(*) AS events,
       count(*) FILTER (WHERE et_us IS NULL) AS fallback,
       count(*) FILTER (WHERE et_us > epoch_us(received_at)) AS ahead,
       count(*) FILTER (WHERE epoch_us(received_at) - et_us > 600000000) AS behind_10m,
       max(CAST(floor((epoch_us(received_at) - et_us) / 1000.0) AS BIGINT)) AS max_behind_ms
FROM t GROUP BY 1, 2
"""

PROCESSING_LAG_SQL = f"""
WITH {_FIRST_ARRIVALS_SQL},
lags AS (
  SELECT source, event_id, CAST(floor((epoch_us(received_at) - ({_iso_instant_sql('"timestamp"')})) / 1000.0) AS BIGINT) AS lag_ms
  FROM first_arrivals WHERE ({_iso_instant_sql('"timestamp"')}) IS NOT NULL
)
SELECT source, count(*) AS events, max(lag_ms) AS max_lag_ms,
       arg_min(event_id, struct_pack(a := -lag_ms, b := event_id)) AS worst_event_id,
       avg(lag_ms) AS mean_lag_ms
FROM lags GROUP BY source
"""

PARTITION_WATERMARK_LAG_SQL = f"""
WITH p AS (
  SELECT topic, "partition", max({_event_time_us_sql('"timestamp"', 'received_at')}) AS m FROM landed_events GROUP BY 1, 2
)
SELECT topic, "partition", make_timestamp(m) AS max_event_time, (max(m) OVER (PARTITION BY topic) - m) // 1000 AS behind_ms,
       (max(m) OVER (PARTITION BY topic) - m) // 1000 > 5000 AS behind_allowance
FROM p
"""

SOURCE_NAME_VARIANTS_SQL = """
WITH s AS (
  SELECT source, lower(regexp_replace(source, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) AS norm, count(*) AS events
  FROM landed_events GROUP BY source
)
SELECT source, norm, events, spellings FROM (
  SELECT *, count(*) OVER (PARTITION BY norm) AS spellings FROM s
) WHERE spellings >= 2
"""

WINDOW_METRICS_SQL = f"""
WITH {_TIMED_FIRSTS_SQL}
SELECT make_timestamp((et_us // 60000000) * 60000000) AS window_start,
       make_timestamp((et_us // 60000000) * 60000000 + 60000000) AS window_end,
       source, count(*) AS event_count, coalesce(sum(metric), 0.0) AS metric_sum,
       coalesce(sum(metric), 0.0) / count(*) AS metric_avg
FROM timed GROUP BY 1, 2, 3
"""

WINDOW_METRICS_BY_SENSOR_SQL = f"""
WITH {_TIMED_FIRSTS_SQL}
SELECT source, payload['sensor'] AS sensor, make_timestamp((et_us // 60000000) * 60000000) AS window_start,
       make_timestamp((et_us // 60000000) * 60000000 + 60000000) AS window_end,
       count(*) AS event_count, coalesce(sum(metric), 0.0) AS metric_sum,
       coalesce(sum(metric), 0.0) / count(*) AS metric_avg
FROM timed GROUP BY 1, 2, 3, 4
"""

SOURCE_ACTIVITY_GAPS_SQL = f"""
WITH {_TIMED_FIRSTS_SQL},
seq AS (SELECT source, et_us, lag(et_us) OVER (PARTITION BY source ORDER BY et_us) AS prev FROM timed)
SELECT source, make_timestamp(prev) AS gap_start, make_timestamp(et_us) AS gap_end, (et_us - prev) // 1000 AS gap_ms
FROM seq WHERE (et_us - prev) // 1000 > 600000
"""

TOP_SOURCES_PER_DAY_SQL = f"""
WITH {_TIMED_FIRSTS_SQL},
c AS (SELECT CAST(make_timestamp(et_us) AS DATE) AS date, source, count(*) AS events FROM timed GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY events DESC, source) AS rank FROM c)
SELECT date, CAST(rank AS INTEGER) AS rank, source, events FROM r WHERE rank <= 10
"""

WINDOW_COVERAGE_SQL = f"""
WITH {_TIMED_FIRSTS_SQL},
w AS (SELECT source, (et_us // 60000000) * 60000000 AS ws, count(*) AS n, count(metric) AS numeric FROM timed GROUP BY 1, 2)
SELECT source, CAST(make_timestamp(ws) AS DATE) AS date, count(*) AS windows, sum(n) AS events,
       max(n) AS max_per_window, sum(numeric) / sum(n) AS numeric_share
FROM w GROUP BY 1, 2
"""

# Expiry dedup stated as a walk: each arrival points to the first later arrival
# of its id at least the memory (120 s) after it; kept arrivals are the chain
# that starts at the id's first arrival.
_KEPT_ARRIVALS_SQL = """
arrivals AS (
  SELECT *, epoch_us(received_at) AS t_us,
         row_number() OVER (PARTITION BY event_id ORDER BY received_at, topic, "partition", "offset") AS rn
  FROM landed_events
),
successors AS (
  SELECT a.event_id, a.rn, min(b.rn) AS next_rn
  FROM arrivals a LEFT JOIN arrivals b ON a.event_id = b.event_id AND b.t_us >= a.t_us + 120000000
  GROUP BY a.event_id, a.rn
),
chain(event_id, rn) AS (
  SELECT event_id, 1 FROM arrivals WHERE rn = 1
  UNION ALL
  SELECT s.event_id, s.next_rn FROM chain c JOIN successors s ON s.event_id = c.event_id AND s.rn = c.rn
  WHERE s.next_rn IS NOT NULL
),
kept AS (SELECT a.* FROM arrivals a JOIN chain c ON a.event_id = c.event_id AND a.rn = c.rn)"""

DEDUP_WITH_EXPIRY_SQL = f"""
WITH RECURSIVE {_KEPT_ARRIVALS_SQL}
SELECT event_id, source, "timestamp", payload, topic, "partition", "offset", received_at FROM kept
"""

LATE_EVENT_FLAGS_SQL = f"""
WITH RECURSIVE {_KEPT_ARRIVALS_SQL},
timed AS (
  SELECT topic, "partition", "offset", {_event_time_us_sql('"timestamp"', 'received_at')} AS et_us,
         max({_event_time_us_sql('"timestamp"', 'received_at')}) OVER (
           ORDER BY received_at, topic, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
         ) AS prior_us
  FROM landed_events
)
SELECT k.topic, k."partition", k."offset", k.event_id, k.source, make_timestamp(t.et_us) AS event_time,
       make_timestamp((t.et_us // 60000000) * 60000000 + 60000000) AS window_end,
       make_timestamp(t.prior_us) AS prior_max,
       coalesce(t.prior_us >= (t.et_us // 60000000) * 60000000 + 65000000, false) AS late
FROM kept k JOIN timed t USING (topic, "partition", "offset")
"""

SHAPE_RAW_EVENT_ROWS_SQL = f"""
SELECT topic, "partition", "offset", event_id, source,
       make_timestamp({_event_time_us_sql('"timestamp"', 'received_at')}) AS "timestamp",
       strftime(make_timestamp({_event_time_us_sql('"timestamp"', 'received_at')}), '%Y-%m-%d') AS date, payload
FROM landed_events
"""
