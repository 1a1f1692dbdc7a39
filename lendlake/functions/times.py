"""Arithmetic on UTC timestamps stored as `timestamp_ntz`.

`date_trunc` and `unix_micros` convert through the session time zone, which shifts times that fall
in a daylight-saving gap. These functions use intervals instead and work in any session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, when

EPOCH = date(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal, treating a date as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def count_whole_units(interval: Column, unit: timedelta) -> Column:
    """Return the number of whole units in an interval, truncated towards zero."""
    return call_function("div", interval, lit(unit))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the timestamp's bucket, counting buckets of `width` from the epoch."""
    return count_whole_units(timestamp - timestamp_ntz_lit(EPOCH), width)


def floor_time(timestamp: Column, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its bucket."""
    return timestamp_ntz_lit(EPOCH) + lit(width) * time_bucket(timestamp, width)


def floor_seconds(interval: Column) -> Column:
    """Convert an interval to whole seconds, rounding towards negative infinity."""
    seconds = count_whole_units(interval, SECOND)
    return when(lit(SECOND) * seconds > interval, seconds - 1).otherwise(seconds)
