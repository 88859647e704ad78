"""DataFrame -> DataFrame operators of the ingest and metrics pipeline."""

from weir.operators.dedup import dedup_with_expiry, first_arrival
from weir.operators.events import derive_event_time, extract_metric, shape_raw_event_rows
from weir.operators.lateness import flag_late, mark_late, with_prior_max
from weir.operators.windows import aggregation_rows, merge_partials, rollup_hourly, window_aggregate

__all__ = [
    "aggregation_rows",
    "dedup_with_expiry",
    "derive_event_time",
    "extract_metric",
    "first_arrival",
    "flag_late",
    "mark_late",
    "merge_partials",
    "rollup_hourly",
    "shape_raw_event_rows",
    "window_aggregate",
    "with_prior_max",
]
