"""Time expressions that do not depend on the session time zone.

Buckets are computed on epoch microseconds, so windows, hours and dates are
aligned to 1970-01-01T00:00:00Z whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def floor_to(ts: Column, seconds: int | Column) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    step = (seconds if isinstance(seconds, Column) else F.lit(seconds)).cast("bigint") * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def add_seconds(ts: Column, seconds: int | Column) -> Column:
    """A timestamp moved by ``seconds``."""
    step = (seconds if isinstance(seconds, Column) else F.lit(seconds)).cast("bigint") * MICROS_PER_SECOND
    return F.timestamp_micros(F.unix_micros(ts) + step)


def utc_hour(ts: Column) -> Column:
    """A timestamp rounded down to its UTC hour."""
    return floor_to(ts, 3600)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, as a DATE."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (86400 * MICROS_PER_SECOND)).cast("int"))


def utc_date_text(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, as yyyy-MM-dd text."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def to_millis(ts: Column) -> Column:
    """Truncate a timestamp to whole milliseconds (towards the past)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(1000)))


def millis_between(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later`` (negative when reversed)."""
    return F.unix_millis(later) - F.unix_millis(earlier)


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 text of a timestamp in UTC with microseconds and a Z zone."""
    micros = F.unix_micros(ts)
    day = F.date_format(utc_date(ts), "yyyy-MM-dd")
    of_day = F.pmod(micros, F.lit(86400 * MICROS_PER_SECOND))
    hh = F.lpad((of_day / (3600 * MICROS_PER_SECOND)).cast("bigint").cast("string"), 2, "0")
    mm = F.lpad((F.pmod(of_day, F.lit(3600 * MICROS_PER_SECOND)) / (60 * MICROS_PER_SECOND)).cast("bigint").cast("string"), 2, "0")
    ss = F.lpad((F.pmod(of_day, F.lit(60 * MICROS_PER_SECOND)) / MICROS_PER_SECOND).cast("bigint").cast("string"), 2, "0")
    frac = F.lpad(F.pmod(of_day, F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0")
    return F.concat(day, F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss, F.lit("."), frac, F.lit("Z"))
