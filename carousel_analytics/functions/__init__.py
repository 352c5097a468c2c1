"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from carousel_analytics.functions.columns import (
    flatten_event_data,
    normalized_offer,
    zero_fill,
)
from carousel_analytics.functions.dates import (
    in_range,
    week_start,
)

__all__ = [
    "flatten_event_data",
    "in_range",
    "normalized_offer",
    "week_start",
    "zero_fill",
]
