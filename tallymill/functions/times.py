"""Date and timestamp functions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from tallymill.functions.fields import matches

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
_MICROS_PER_SECOND = 1_000_000

_DAY_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SECOND_PATTERN = _DAY_PATTERN + "T[0-9]{2}:[0-9]{2}:[0-9]{2}"
_TIMESTAMP_PATTERN = _SECOND_PATTERN + r"\.[0-9]{6}Z"


def parse_day(text: Column) -> Column:
    """Parse a date formatted exactly like `2025-03-03`; null if invalid."""
    return when(matches(text, _DAY_PATTERN), text.try_cast("date"))


def parse_timestamp_micros(text: Column) -> Column:
    """Parse a timestamp formatted exactly like `2025-03-03T15:23:20.164989Z`; null if invalid."""
    return when(matches(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def parse_timestamp_seconds(text: Column) -> Column:
    """Parse a timestamp formatted exactly like `2025-03-03T15:23:20Z`; null if invalid."""
    return when(matches(text, f"{_SECOND_PATTERN}Z"), text.try_cast("timestamp_ltz"))


def floor_time(timestamp: Column, seconds: int) -> Column:
    """Round the timestamp down to a multiple of `seconds` since the Unix epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * _MICROS_PER_SECOND)))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of the timestamp, from 0 to 23."""
    return floor(pmod(unix_seconds(timestamp), lit(DAY)) / HOUR).cast("int")


def is_within_seconds(start_time: Column, end_time: Column, seconds: int) -> Column:
    """Check whether `end_time` is at most `seconds` after `start_time`."""
    return (
        unix_micros(end_time) - unix_micros(start_time) <= seconds * _MICROS_PER_SECOND
    )
