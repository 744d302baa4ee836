"""Date and time expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    try_multiply,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from tillhouse.functions.columns import (
    ColumnOrName,
    as_column,
    floor_div,
    truncating_div,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
NANOS_PER_MICRO = 1_000
NANOS_PER_SECOND = 1_000_000_000

# Spark's cast also accepts year-only and time-only strings, so validate the format first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY_PATTERN = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_NAIVE_TIMESTAMP_PATTERN = rf"^\s*{_DATE_PATTERN}(?:{_TIME_OF_DAY_PATTERN})?\s*$"
_ZONED_TIMESTAMP_PATTERN = (
    rf"^\s*{_DATE_PATTERN}{_TIME_OF_DAY_PATTERN}(?:Z|[+-]\d\d(?::?\d\d)?)\s*$"
)


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO date or datetime string as a timestamp, returning null if it is invalid.

    Surrounding whitespace is ignored. The time defaults to midnight and the offset to UTC.
    """
    value = as_column(text)
    return when(
        value.rlike(_NAIVE_TIMESTAMP_PATTERN),
        from_naive_utc(value.try_cast("timestamp_ntz")),
    ).when(value.rlike(_ZONED_TIMESTAMP_PATTERN), value.try_cast("timestamp"))


def from_naive_utc(naive_timestamp: ColumnOrName) -> Column:
    """Convert a `timestamp_ntz` to a timestamp, interpreting it as UTC."""
    # A cast, like timestamp_diff, would apply the session time zone and its DST transitions.
    elapsed = as_column(naive_timestamp) - lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_micros(truncating_div(elapsed, expr("INTERVAL 1 MICROSECOND")))


def format_utc(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as an ISO string in UTC that round-trips through `parse_time`."""
    micros_of_day = pmod(
        unix_micros(timestamp), lit(SECONDS_PER_DAY * MICROS_PER_SECOND)
    )
    midnight = utc_day(timestamp).cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", micros_of_day, midnight).cast("string")


def nanos_to_time(nanos: ColumnOrName) -> Column:
    """Convert epoch nanoseconds to a timestamp, truncating toward zero to microseconds."""
    return timestamp_micros(truncating_div(nanos, NANOS_PER_MICRO))


def nanos_to_whole_seconds(nanos: ColumnOrName) -> Column:
    """Convert epoch nanoseconds to a timestamp, truncating toward zero to whole seconds."""
    return timestamp_seconds(truncating_div(nanos, NANOS_PER_SECOND))


def time_to_nanos(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch nanoseconds, returning null on 64-bit overflow."""
    return try_multiply(unix_micros(timestamp), lit(NANOS_PER_MICRO))


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the epoch."""
    return floor_div(unix_seconds(timestamp), bucket_seconds)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def start_of_day(day: ColumnOrName | date) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    value = (
        lit(day.isoformat()).cast("date") if isinstance(day, date) else as_column(day)
    )
    return timestamp_seconds(unix_date(value).cast("long") * SECONDS_PER_DAY)


def days_before(day: date, timestamp: ColumnOrName) -> Column:
    """Return the number of calendar days from the timestamp's UTC date to `day`."""
    return datediff(lit(day.isoformat()).cast("date"), utc_day(timestamp))


def plus_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, independent of daylight saving time."""
    return plus_micros(timestamp, seconds * MICROS_PER_SECOND)


def plus_micros(timestamp: ColumnOrName, micros: int) -> Column:
    """Add microseconds to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return unix_seconds(end) - unix_seconds(start)
