"""Tumbling windows over any timestamp column, with watermarks to evict streaming state."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    greatest,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
    window,
)

from tallymill.functions.time import to_interval_string, to_millis

# Applies a watermark to a DataFrame, given a timestamp column and the allowed lateness.
Watermark = Callable[[DataFrame, str, timedelta], DataFrame]


def trailing_watermark(rows: DataFrame, time: str, lateness: timedelta) -> DataFrame:
    """Set a watermark ``lateness`` behind the latest event time. No-op for batch DataFrames."""
    return rows.withWatermark(time, to_interval_string(lateness))


def per_tumbling_window(
    rows: DataFrame,
    time: str,
    duration: timedelta,
    key: str,
    aggregates: Sequence[Column],
    lateness: timedelta,
    watermark: Watermark = trailing_watermark,
) -> DataFrame:
    """Aggregate by ``window_start`` and key over tumbling windows of the ``time`` column.

    Streaming queries evict windows that are ``lateness`` behind the latest event time. The
    watermark starts at the epoch and would drop older rows, such as Kafka records without a
    timestamp. These are clamped to the epoch for watermarking but keep their original windows.
    """
    millis = unix_millis(time)
    windowed = rows.withColumns(
        {
            "window_start": timestamp_millis(
                millis - pmod(millis, lit(to_millis(duration)))
            ),
            "judged_at": timestamp_millis(greatest(millis, lit(0))),
        }
    )
    watermarked = watermark(windowed, "judged_at", lateness)
    grouped = watermarked.groupBy(
        window("judged_at", to_interval_string(duration)), "window_start", key
    )
    return grouped.agg(*aggregates).drop("window")
