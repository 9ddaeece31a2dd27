"""UTC timestamp arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the epoch to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def timestamp_literal(dt: datetime) -> Column:
    """Convert ``dt`` to a timestamp literal."""
    return timestamp_micros(lit((as_utc(dt) - EPOCH) // MICROSECOND))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift ``timestamp`` by an exact duration; a day is always 24 hours."""
    return timestamp_micros(unix_micros(timestamp) + offset // MICROSECOND)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of ``unit``."""
    return (unix_micros(end) - unix_micros(start)) / (unit // MICROSECOND)


def period_number(timestamp: Column | str, period_length: timedelta) -> Column:
    """Count the whole periods from the epoch to ``timestamp``; ``period_length`` must be whole seconds."""
    return floor(unix_seconds(timestamp) / (period_length // SECOND))


def period_start(period: Column, period_length: timedelta) -> Column:
    """Return the start timestamp for the given period number."""
    return timestamp_seconds(period * (period_length // SECOND))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour in UTC."""
    return period_start(period_number(timestamp, HOUR), HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def parse_time(text: Column, time_format: str, time_zone: str = "UTC") -> Column:
    """Parse all of ``text`` as a local time in ``time_zone``; return null if it is invalid."""
    # An explicit era makes years start at 1, so year 0 is rejected like any other invalid date.
    return try_to_timestamp(
        concat(text, lit(f" AD {time_zone}")), lit(f"{time_format} G VV")
    )
