"""Helpers for TIMESTAMP_NTZ values, where a day is always 86,400 seconds regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.schemas import TIMESTAMP_NTZ

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to an exact number of microseconds."""
    return duration // MICROSECOND


def epoch_micros(time: Column) -> Column:
    """Return microseconds since the Unix epoch. ``unix_micros`` would depend on the session time zone and DST."""
    return F.call_function("div", time - timestamp_literal(EPOCH), F.lit(MICROSECOND))


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC, as stored in the tables. Naive input is returned unchanged."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a TIMESTAMP_NTZ literal."""
    return F.lit(to_naive_utc(timestamp).isoformat(sep=" ")).cast(TIMESTAMP_NTZ)


def run_timestamp(run_time: datetime | None = None) -> Column:
    """Return the run's UTC timestamp as a literal, so it is identical across output tables and task retries."""
    return timestamp_literal(run_time or datetime.now(timezone.utc))


def shift_time(
    time: Column,
    *,
    days: Column | int = 0,
    hours: Column | int = 0,
    seconds: Column | int = 0,
) -> Column:
    """Add a fixed-length interval to ``time``."""
    return time + F.make_dt_interval(
        F.lit(days), F.lit(hours), F.lit(0), F.lit(seconds)
    )
