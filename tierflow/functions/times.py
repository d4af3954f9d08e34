"""Arithmetic on local timestamps (`timestamp_ntz`), independent of the session time zone."""

from datetime import timedelta

from tierflow.functions.sql import timestamp_ntz_literal

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
CLOCK_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Sentinel `valid_to` for the current version of a record.
OPEN_END = timestamp_ntz_literal("9999-12-31")

_ORIGIN = timestamp_ntz_literal("0001-01-01")


def interval(duration: timedelta) -> str:
    return f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS"


def microseconds_between(start: str, end: str) -> str:
    """Return the microseconds from `start` to `end`. `timestampdiff` would be wrong across DST transitions."""
    return f"(({end} - {start}) DIV INTERVAL 1 MICROSECOND)"


def seconds_between(start: str, end: str) -> str:
    """Return the fractional seconds from `start` to `end`."""
    return f"({microseconds_between(start, end)} / 1e6)"


def minutes_between(start: str, end: str) -> str:
    """Return the fractional minutes from `start` to `end`."""
    return f"({microseconds_between(start, end)} / 6e7)"


def time_bucket(timestamp: str, microseconds: int | str) -> str:
    """Return the index of the bucket containing `timestamp`, where each bucket is `microseconds` wide."""
    return f"({microseconds_between(_ORIGIN, timestamp)} DIV ({microseconds}))"


def week_start(timestamp: str) -> str:
    """Return the date of the Monday on or before `timestamp`."""
    return f"trunc(date({timestamp}), 'week')"
