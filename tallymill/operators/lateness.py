"""Late data analysis: purchases dropped by the watermark, and the arrival delays that cause it.

A stream drops late records silently. These operators identify them from the topic log, assuming a
trigger interval of ``pace`` (by default, one micro-batch per UTC day). A batch's watermark is the
maximum event time of earlier batches minus the allowed lateness, and a purchase is late if its
window ended at or before that watermark.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from tallymill.errors import JobError
from tallymill.functions.time import to_millis, utc_date
from tallymill.operators.purchase_totals import (
    WINDOW_TOTALS_GROUP,
    Windowing,
    roll_up,
    purchase_measures,
    with_window_bounds,
)
from tallymill.operators.quantiles import with_quantiles
from tallymill.operators.tallies import aggregate_to_rows
from tallymill.scaling import broadcast_if_small
from tallymill.session import truncate_lineage
from tallymill.sources.topics import RECORD_ID_COLUMNS

DAILY = timedelta(days=1)
LATENESS_CHOICES = (
    timedelta(minutes=1),
    timedelta(minutes=10),
    timedelta(hours=1),
    timedelta(hours=6),
    timedelta(days=1),
    timedelta(days=2),
)


def _with_batch(purchases: DataFrame, pace: timedelta) -> DataFrame:
    if to_millis(pace) < 1:
        raise JobError(
            "The pace must be the time between the stream's batches, and a millisecond at least. "
            "For a stream without a fixed pace, a repair of its totals finds what it dropped."
        )
    return purchases.withColumn(
        "batch", floor(unix_millis("appended_at") / to_millis(pace))
    )


def _with_prior_max_event_time(df: DataFrame) -> DataFrame:
    """Add ``newest_before``, the maximum event time of earlier batches (null in the first batch).

    A single-partition window is safe because the batch count grows with time, not data volume.
    """
    batch_max_times = df.groupBy("batch").agg(F.max("event_time").alias("newest"))
    prior_batches = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    prior_max_times = batch_max_times.select(
        "batch", F.max("newest").over(prior_batches).alias("newest_before")
    )
    return df.join(broadcast_if_small(prior_max_times), "batch")


def _watermark(lateness: timedelta) -> Column:
    return timestamp_millis(unix_millis("newest_before") - to_millis(lateness))


def _is_late(lateness: timedelta) -> Column:
    return coalesce(col("window_end") <= _watermark(lateness), lit(False))


def late_purchases(
    purchases: DataFrame, windowing: Windowing, pace: timedelta = DAILY
) -> DataFrame:
    """Return the purchases that the stream drops, with their partition and offset for replay.

    A purchase older than the watermark is not late if its window is still open. Purchases are
    decoded once, materialized with only the required columns, and never shuffled.
    """
    output_cols = [*RECORD_ID_COLUMNS, "user_id", "amount", "event_time"]
    projected = truncate_lineage(
        _with_batch(purchases, pace).select(*output_cols, "batch")
    )
    with_prior_max = _with_prior_max_event_time(projected)
    windowed = with_window_bounds(
        with_prior_max.withColumn("window", windowing.window())
    )
    watermark = _watermark(windowing.lateness).alias("watermark_time")
    late_records = windowed.filter(_is_late(windowing.lateness))
    return late_records.select(*output_cols, watermark)


def _batch_partial_totals(
    purchases: DataFrame, windowing: Windowing, pace: timedelta, *group_cols: str
) -> DataFrame:
    """Compute partial totals per batch and window. Each is entirely late or entirely on time, and
    the watermarks can be derived from them too, so purchases are decoded only once."""
    grouped = _with_batch(purchases, pace).groupBy(
        windowing.window(), "batch", *group_cols
    )
    partial_totals = grouped.agg(
        *purchase_measures(), F.max("event_time").alias("event_time")
    )
    return _with_prior_max_event_time(
        truncate_lineage(with_window_bounds(partial_totals))
    )


def on_time_totals(
    purchases: DataFrame, windowing: Windowing, pace: timedelta = DAILY
) -> DataFrame:
    """Return the window totals that the stream should have written, excluding late purchases."""
    partial_totals = _batch_partial_totals(purchases, windowing, pace, "user_id")
    return roll_up(
        partial_totals.filter(~_is_late(windowing.lateness)), *WINDOW_TOTALS_GROUP
    )


def watermark_losses(
    purchases: DataFrame,
    windowing: Windowing,
    pace: timedelta = DAILY,
    lateness_thresholds: Sequence[timedelta] = LATENESS_CHOICES,
) -> DataFrame:
    """Return the purchase count and amount the stream would drop at each lateness threshold."""

    def sum_if(measure: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(measure))), lit(0))

    aggregations = [
        {
            "lateness_seconds": lit(int(lateness.total_seconds())),
            "kept_count": sum_if("transaction_count", ~_is_late(lateness)),
            "late_count": sum_if("transaction_count", _is_late(lateness)),
            "late_amount": sum_if("total_amount", _is_late(lateness)),
        }
        for lateness in lateness_thresholds
    ]
    return aggregate_to_rows(
        _batch_partial_totals(purchases, windowing, pace), aggregations
    )


def delay_quantiles(purchases: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Compute quantiles of the delay from event time to topic append time, per arrival date."""
    arrival_date = utc_date(col("appended_at")).alias("arrival_date")
    delay_ms = unix_millis("appended_at") - unix_millis("event_time")
    return with_quantiles(
        purchases.withColumn("delay_ms", delay_ms).groupBy(arrival_date),
        "delay_ms",
        {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99},
        rank_error,
        count("*").alias("record_count"),
        count_if(col("delay_ms") > to_millis(timedelta(minutes=1))).alias(
            "over_minute_count"
        ),
    )
