"""Helpers for timezone-naive timestamps. None of them depend on the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlake.functions.text import as_column, null_unless_full_match

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTION = r"(?:\.[0-9]++)?"
_OFFSET = r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])"


def time_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed to be UTC."""
    naive_utc = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return F.lit(naive_utc.isoformat()).cast("timestamp_ntz")


def minutes(count: Column | int) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.make_dt_interval(mins=F.lit(count))


def start_of_minute(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the minute."""
    return as_column(timestamp) - F.make_dt_interval(
        secs=F.extract(F.lit("second"), timestamp)
    )


def month_label(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.substring_index(as_column(timestamp).cast("date").cast("string"), "-", 2)


def calendar_hour(
    year: Column, month: Column, day: Column, hour: Column | int = 0
) -> Column:
    """Return the start of the given hour, or null unless the parts form a valid Gregorian date in years 1 to 9999."""
    timestamp = F.try_make_timestamp_ntz(
        year, month, day, F.lit(hour), F.lit(0), F.lit(0)
    )
    return F.when(year.between(1, 9999), timestamp)


def parse_local_time(text: Column | str) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if invalid."""
    return null_unless_full_match(text, f"{_DATE} {_TIME}").try_cast("timestamp_ntz")


def parse_iso_wall_clock(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp as wall-clock time, ignoring fractional seconds and any UTC offset."""
    return F.substring(
        null_unless_full_match(text, f"{_DATE}T{_TIME}{_FRACTION}{_OFFSET}?"), 1, 19
    ).try_cast("timestamp_ntz")


def parse_iso_utc(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp and convert it to UTC. Return null if it has neither ``Z`` nor an offset."""
    instant = null_unless_full_match(
        text, f"{_DATE}T{_TIME}{_FRACTION}{_OFFSET}"
    ).try_cast("timestamp")
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), time_literal(datetime(1970, 1, 1))
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast("double")
