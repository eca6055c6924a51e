"""Column expressions shared by the jobs; all run inside Spark's codegen."""

from fleetzones.functions.text import strip_ctl, parse_decimal, parse_number, is_plain_decimal
from fleetzones.functions.time import (
    utc_date, utc_hour, hour_of_day, window_floor, minus_minutes, plus_minutes, as_timestamp,
)
from fleetzones.functions.geo import haversine_m, is_finite

__all__ = [
    "strip_ctl", "parse_decimal", "parse_number", "is_plain_decimal",
    "utc_date", "utc_hour", "hour_of_day", "window_floor", "minus_minutes", "plus_minutes",
    "as_timestamp", "haversine_m", "is_finite",
]
