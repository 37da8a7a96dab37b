"""Timestamp and UTC date helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def instant(moment: datetime) -> Column:
    """Return a timestamp literal, treating a naive ``moment`` as UTC."""
    aware_dt = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit(to_micros(aware_dt - EPOCH)))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def in_time_range(ts: str, start: datetime | None, end: datetime | None) -> Column:
    """Check whether ``start <= ts < end``. A bound of ``None`` means unbounded."""
    in_range = F.lit(True)
    if start is not None:
        in_range &= F.col(ts) >= instant(start)
    if end is not None:
        in_range &= F.col(ts) < instant(end)
    return in_range
