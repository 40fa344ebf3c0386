"""Column expressions used across the pipeline. All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from ledgerline.functions.numbers import is_number, parse_number
from ledgerline.functions.timefmt import (
    BASE_TIME_SECONDS,
    day_label,
    event_time,
    hour_label,
    hour_start,
    is_event_time_text,
    unix_hours,
)

__all__ = [
    "BASE_TIME_SECONDS",
    "day_label",
    "event_time",
    "hour_label",
    "hour_start",
    "is_event_time_text",
    "is_number",
    "parse_number",
    "unix_hours",
]
