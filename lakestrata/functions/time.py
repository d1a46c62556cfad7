"""Calendar helpers that read instants in UTC whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``."""
    return F.convert_timezone(None, F.lit("UTC"), ts)


def utc_date(ts: Column) -> Column:
    return F.to_date(utc_wall_clock(ts))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: Column) -> Column:
    return F.year(utc_wall_clock(ts))


def utc_hour_start(ts: Column) -> Column:
    """The instant at which the UTC hour holding ``ts`` starts."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def hours_between(later: Column, earlier: Column) -> Column:
    """Signed distance in hours, microsecond precise, as double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def days_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_DAY))


def utc_instant(text: str) -> Column:
    """A timestamp literal read in UTC, e.g. ``utc_instant("2026-01-01 00:00:00")``."""
    return F.to_timestamp(F.lit(text + "+00"), "yyyy-MM-dd HH:mm:ssX")
