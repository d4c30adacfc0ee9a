"""Calendar parts of UTC instants that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(ts) / SECONDS_PER_HOUR), 24).cast("int")


def hour_bucket(ts: Column) -> Column:
    """Index of the UTC hour since the epoch."""
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_HOUR)


def hour_start(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.timestamp_seconds(hour_bucket(ts) * SECONDS_PER_HOUR)


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, with the fraction kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
