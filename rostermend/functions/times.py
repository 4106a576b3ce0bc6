"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

from rostermend.functions import ColumnOrName


def time_slot(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the time bucket index since the epoch. ``width`` is truncated to whole seconds."""
    return floor(unix_seconds(timestamp) / int(width.total_seconds()))


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(time_slot(timestamp, timedelta(days=1)).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    return pmod(time_slot(timestamp, timedelta(hours=1)), lit(24))


def utc_week_start(timestamp: ColumnOrName) -> Column:
    """Return the start date (Monday) of the timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def add_duration(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed duration. An interval would be affected by DST in the session time zone."""
    return timestamp_micros(
        unix_micros(timestamp) + duration // timedelta(microseconds=1)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, rounded down."""
    return floor((unix_micros(end) - unix_micros(start)) / 1_000_000)
