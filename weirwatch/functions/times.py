"""Arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``).

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert these through the session time zone and
give wrong results around daylight saving transitions. The arithmetic here is independent of that zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86_400

# Gateways do not zero-pad fields. Any trailing fractional seconds or zone offset is dropped, not applied.
DEVICE_TIME_PATTERN = r"\A((?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})(?:[.Z+-]|\z)"


def device_time(text: Column) -> Column:
    """The time in a text such as ``2024-1-5T8:3:0.9Z``; null unless it is a real date and time."""
    return F.regexp_extract(text, DEVICE_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def clock_time(moment: date) -> Column:
    """Convert a Python date or datetime to a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def to_day(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(timestamp_col).cast("date")


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole wall-clock seconds since 1970-01-01."""
    return F.unix_timestamp(timestamp)


def from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Inverse of :func:`to_epoch_seconds`."""
    return add_seconds(clock_time(date(1970, 1, 1)), seconds)


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``timestamp``."""
    return F.timestamp_add("SECOND", F.lit(seconds), timestamp)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, rounded down."""
    start, end = (
        F.col(timestamp) if isinstance(timestamp, str) else timestamp
        for timestamp in (start, end)
    )
    truncated_seconds = (end - start).cast("long")
    return truncated_seconds - (
        (end < start) & (add_seconds(start, truncated_seconds) != end)
    ).cast("long")


def floor_period(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``timestamp`` (start inclusive)."""
    return F.floor(to_epoch_seconds(timestamp) / period_seconds)


def ceil_period(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the first fixed-length period that starts at or after ``timestamp``."""
    seconds = to_epoch_seconds(timestamp)
    is_past_start = (seconds % period_seconds != 0) | (
        timestamp > from_seconds(seconds)
    )
    return floor_period(timestamp, period_seconds) + is_past_start.cast("long")


def period_to_timestamp(period_col: str, period_seconds: int) -> Column:
    """Convert the period index in ``period_col`` to the period's start timestamp."""
    return from_seconds(F.col(period_col) * period_seconds)


def truncate_to_seconds(timestamp: Column) -> Column:
    """Convert any timestamp to ``TIMESTAMP_NTZ`` in the session time zone, dropping fractional seconds."""
    return from_seconds(to_epoch_seconds(timestamp.cast("timestamp_ntz")))


def current_local_time() -> Column:
    """Return the local time at query execution, truncated to seconds."""
    return truncate_to_seconds(F.localtimestamp())
