"""UTC date and time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    current_timestamp,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime | None) -> Column:
    """Convert a datetime to a timestamp column, treating naive values as UTC and None as now."""
    if dt is None:
        return current_timestamp()
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, avoiding the DST effects of interval arithmetic."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def micros_to_seconds(microseconds: Column) -> Column:
    """Convert microseconds to fractional seconds."""
    return microseconds / to_micros(SECOND)


def slot(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of a timestamp's epoch-aligned time bucket of the given width."""
    epoch_micros = unix_micros(timestamp)
    width_micros = lit(to_micros(width))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of a time bucket."""
    return timestamp_micros(bucket_index.cast("long") * to_micros(width))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return time_bucket_start(slot(timestamp, HOUR), HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(slot(timestamp, DAY).cast("int"))


def monday_of(date: Column | str) -> Column:
    """Truncate a date to the start of its week (Monday)."""
    return trunc(date, "week")
