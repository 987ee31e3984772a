"""Timestamp, epoch and duration conversions that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_millis,
    try_multiply,
    unix_seconds,
    when,
)

MILLIS_PER_UNIT = {"ms": 1, "s": 1000}

_SECONDS_PER_DAY = 24 * 60 * 60
_YEAR_3000_MILLIS = int(datetime(3000, 1, 1, tzinfo=timezone.utc).timestamp()) * 1000
# Timestamps are 64-bit microsecond values; this limit leaves headroom for window bounds.
_MAX_ABS_MILLIS = 92 * 10**14


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def epoch_instant(number: Column, unit: str = "ms", any_year: bool = False) -> Column:
    """Convert epoch milliseconds or seconds to a timestamp.

    Values outside the years 1970 to 2999 are treated as invalid and return null. With
    ``any_year``, only values outside the supported timestamp range return null.
    """
    if unit not in MILLIS_PER_UNIT:
        raise ValueError(
            f"The epoch unit must be one of {list(MILLIS_PER_UNIT)}, not {unit!r}."
        )
    scale = MILLIS_PER_UNIT[unit]
    start_ms, end_ms = (
        (-_MAX_ABS_MILLIS, _MAX_ABS_MILLIS) if any_year else (0, _YEAR_3000_MILLIS)
    )
    in_range = (number >= start_ms // scale) & (number < end_ms // scale)
    return when(in_range, timestamp_millis(try_multiply(number, lit(scale))))


def to_millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_millis(duration)} milliseconds"
