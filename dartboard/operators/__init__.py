"""DataFrame -> DataFrame building blocks."""

from dartboard.operators.cleaning import (
    accepted_reports,
    latest_attempts,
    point_outcomes,
    point_totals,
    report_totals,
    success_reports,
)
from dartboard.operators.estimate import (
    count_hits,
    flag_within_radius,
    label_estimate,
    monte_carlo_estimate,
    scaled_ratio,
    uniform_columns,
)
from dartboard.operators.trials import fresh_slice_hits, keyed_slice_hits, serve_scales

__all__ = [
    "accepted_reports",
    "count_hits",
    "flag_within_radius",
    "fresh_slice_hits",
    "keyed_slice_hits",
    "label_estimate",
    "latest_attempts",
    "monte_carlo_estimate",
    "point_outcomes",
    "point_totals",
    "report_totals",
    "scaled_ratio",
    "serve_scales",
    "success_reports",
    "uniform_columns",
]
