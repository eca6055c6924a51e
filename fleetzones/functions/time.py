"""Time arithmetic that does not depend on the session time zone.

Dates, hours and window starts are computed from epoch seconds, so they are
UTC whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_timestamp(value) -> Column:
    """A literal instant from a datetime (naive means UTC) or ISO text in UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")


def utc_date(c) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def utc_hour(c) -> Column:
    """Timestamp truncated to the hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(c)) / 3600) * 3600)


def hour_of_day(c) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(_col(c)) / 3600), F.lit(24)).cast("int")


def window_floor(c, minutes: int) -> Column:
    """Start of the half-open window [k*W, (k+1)*W) holding the time, aligned to midnight UTC."""
    w = int(minutes) * 60
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(c)) / w) * w)


def minus_minutes(c, minutes) -> Column:
    return _col(c) - F.make_dt_interval(mins=F.lit(int(minutes)))


def plus_minutes(c, minutes) -> Column:
    return _col(c) + F.make_dt_interval(mins=F.lit(int(minutes)))
