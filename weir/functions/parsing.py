"""Parsing rules for event time text and metric text.

Both rules follow the Java library calls the stream job is specified by:
``Instant.parse`` for event times and ``Double.parseDouble`` for metric values.
They are plain column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weir.functions.clock import to_millis

# A full ISO-8601 instant: date, 'T', time with seconds, optional 1-9 fraction
# digits, then 'Z' or a +HH:MM / -HH:MM offset. T and Z may be lower case.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?([Zz]|[+-][0-9]{2}:[0-9]{2})$"
)
# Datetime pattern applied after the shape check; the strict resolver rejects
# impossible dates (Feb 30), hour 24 and second 60.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def parse_instant(text: Column) -> Column:
    """Instant of full ISO-8601 text, truncated to milliseconds; null otherwise."""
    parsed = F.try_to_timestamp(F.upper(text), F.lit(ISO_INSTANT_FORMAT))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), to_millis(parsed))


def event_time(text: Column, fallback: Column) -> Column:
    """Event time of an event: its parsed text, else the fallback time (ms)."""
    return F.coalesce(parse_instant(text), to_millis(fallback))


# The grammar of a Java double literal: leading and trailing characters up to
# U+0020 are ignored; then an optional sign and NaN or Infinity, a decimal with
# optional exponent and d/D/f/F suffix, or a hexadecimal float with a binary
# exponent. Anything else (nan, inf, 1_000, 12,5, Unicode digits) is rejected.
JAVA_DOUBLE_PATTERN = (
    r"^[\x00-\x20]*([+-]?(NaN|Infinity"
    r"|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x00-\x20]*\z"
)


def java_double(text: Column) -> Column:
    """Double value of text under the Java literal grammar; null when rejected.

    Spark's string-to-double cast reads the same literal forms (it is built on
    the same parser) but also accepts ``nan``, ``inf`` and ``infinity``, so the
    shape is checked first and only the matched literal is cast.
    """
    core = F.regexp_extract(text, JAVA_DOUBLE_PATTERN, 1)
    return F.when(text.rlike(JAVA_DOUBLE_PATTERN), core.try_cast("double"))


def metric(payload: Column) -> Column:
    """The metric of an event: ``payload["value"]`` under the Java double rule."""
    return java_double(F.try_element_at(payload, F.lit("value")))


def clamp_window(seconds: int) -> int:
    """Window size in seconds, clamped to 10..300 as the stream job does."""
    return min(max(int(seconds), 10), 300)
