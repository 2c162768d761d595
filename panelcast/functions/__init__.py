"""Column helpers: time-text parsing, calendar and cyclical terms, statistics."""

from panelcast.functions.stats import regression_metric_columns
from panelcast.functions.timeparts import (
    calendar_columns,
    compose_timestamp,
    cyclical,
    cyclical_columns,
    day_of_week,
    day_start,
    hour_from_text,
    hour_of_day,
    is_weekend,
    parse_day,
    timestamp_from_text,
)

__all__ = [
    "calendar_columns",
    "cyclical",
    "cyclical_columns",
    "day_of_week",
    "day_start",
    "hour_of_day",
    "is_weekend",
    "parse_day",
    "regression_metric_columns",
    "timestamp_from_text",
]
