"""Column expressions shared by the operators."""

from weir.functions.clock import (
    add_seconds,
    floor_to,
    iso_utc_text,
    millis_between,
    to_millis,
    utc_date,
    utc_date_text,
    utc_hour,
)
from weir.functions.parsing import clamp_window, event_time, java_double, metric, parse_instant

__all__ = [
    "add_seconds",
    "clamp_window",
    "event_time",
    "floor_to",
    "iso_utc_text",
    "java_double",
    "metric",
    "millis_between",
    "parse_instant",
    "to_millis",
    "utc_date",
    "utc_date_text",
    "utc_hour",
]
