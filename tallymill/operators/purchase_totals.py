"""Counts and amounts of decoded purchases by time window, user and product.

Counts and sums are partially aggregated before the shuffle, so even a hot key (a user or product
with a third of all purchases) shuffles only one row per task and window.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    hll_sketch_estimate,
    lit,
    session_window,
    timestamp_millis,
    unix_millis,
    when,
)

from tallymill.functions.sketches import distinct_sketch
from tallymill.functions.time import to_interval_string, to_millis, utc_date
from tallymill.operators.purchases import parse_timed_purchases
from tallymill.operators.ranking import top_n, top_n_per_group
from tallymill.operators.time_windows import (
    Watermark,
    per_tumbling_window,
    trailing_watermark,
)
from tallymill.operators.users import AGE_LIMIT
from tallymill.scaling import broadcast_if_small

WINDOW_TOTALS_SCHEMA = (
    "window_start timestamp, window_end timestamp, user_id string, "
    "transaction_count bigint, total_amount double"
)
WINDOW_TOTALS_KEY = ("window_start", "user_id")
WINDOW_TOTALS_GROUP = ("window_start", "window_end", "user_id")
TOP_PRODUCTS = 5
USER_KEY_PREFIX = "user"


@dataclass(frozen=True)
class Windowing:
    """Event-time settings that the streaming, backfill and repair jobs must share.

    Windows are epoch-aligned and end-exclusive. ``lateness`` is how far the watermark lags the
    maximum event time. ``any_year`` also includes purchases dated outside 1970 to 2999.
    """

    length: timedelta = timedelta(minutes=5)
    lateness: timedelta = timedelta(minutes=1)
    epoch_unit: str = "ms"
    any_year: bool = False
    watermark: Watermark = trailing_watermark

    def purchases(self, records: DataFrame) -> DataFrame:
        """Decode records into purchases, keeping those that can be assigned to a window."""
        return parse_timed_purchases(records, self.epoch_unit, self.any_year)

    def window(self, slide: timedelta | None = None) -> Column:
        """Return the event-time window column: tumbling by default, or sliding with ``slide``."""
        return F.window(
            "event_time",
            to_interval_string(self.length),
            to_interval_string(slide or self.length),
        )

    def watermarked(self, purchases: DataFrame) -> DataFrame:
        """Apply the watermark so a stream can evict old window state. No-op for batch input."""
        return self.watermark(purchases, "event_time", self.lateness)


def purchase_measures() -> list[Column]:
    """Return aggregate expressions for the purchase count and the sum of non-null amounts."""
    return [
        count("*").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
    ]


def rollup_measures() -> list[Column]:
    """Return aggregate expressions that sum pre-aggregated counts and amounts."""
    return [F.sum(name).alias(name) for name in ("transaction_count", "total_amount")]


def roll_up(totals: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Roll up counts and amounts to a coarser grain."""
    return totals.groupBy(*group_cols).agg(*rollup_measures())


def _top_products_order() -> list[Column]:
    return [desc("transaction_count"), asc("product_id")]


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Replace the ``window`` column with ``window_start`` and ``window_end``."""
    bounds = [
        col(f"window.{side}").alias(f"window_{side}") for side in ("start", "end")
    ]
    return df.select(*bounds, "*").drop("window")


def user_window_totals(
    purchases: DataFrame, windowing: Windowing, *extra: Column
) -> DataFrame:
    """Compute each user's count and amount per tumbling window, plus any ``extra`` aggregates."""
    window_duration = windowing.length
    measures = [*purchase_measures(), *extra]
    lateness = windowing.lateness
    watermark = windowing.watermark
    totals = per_tumbling_window(
        purchases,
        "event_time",
        window_duration,
        "user_id",
        measures,
        lateness,
        watermark,
    )
    window_end = timestamp_millis(
        unix_millis("window_start") + to_millis(window_duration)
    )
    return totals.select(
        "window_start", window_end.alias("window_end"), *totals.columns[1:]
    )


def user_sessions(
    purchases: DataFrame, windowing: Windowing, gap: timedelta
) -> DataFrame:
    """Compute the count and amount per user session, which ends ``gap`` after its last purchase."""
    session = session_window("event_time", to_interval_string(gap))
    totals = (
        windowing.watermarked(purchases)
        .groupBy("user_id", session)
        .agg(*purchase_measures())
    )
    bounds = [
        col("session_window")[side].alias(f"session_{side}")
        for side in ("start", "end")
    ]
    return totals.select("user_id", *bounds, "transaction_count", "total_amount")


def corrected_totals(
    purchases: DataFrame,
    stored_totals: DataFrame,
    windowing: Windowing,
    window_filter: Column,
) -> DataFrame:
    """Return recomputed totals for the groups that ``stored_totals`` undercounts.

    ``streamed_count`` is the previously stored count. The inputs are unioned and aggregated
    together, so the comparison needs no extra shuffle. ``window_filter`` is a predicate on the
    window bounds, applied to both inputs before the shuffle.
    """
    windowed = with_window_bounds(
        purchases.select(windowing.window(), "user_id", "amount")
    )
    streamed_counts = stored_totals.select(
        *WINDOW_TOTALS_GROUP, col("transaction_count").alias("streamed")
    )
    combined = windowed.unionByName(streamed_counts, allowMissingColumns=True).filter(
        window_filter
    )
    totals = combined.groupBy(*WINDOW_TOTALS_GROUP).agg(
        coalesce(F.sum("streamed"), lit(0)).alias("streamed_count"),
        count_if(col("streamed").isNull()).alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
    )
    return totals.filter(col("streamed_count") < col("transaction_count"))


def product_sliding_totals(
    purchases: DataFrame, windowing: Windowing, slide: timedelta
) -> DataFrame:
    """Compute each product's count and amount over sliding windows that start every ``slide``."""
    grouped = windowing.watermarked(purchases).groupBy(
        windowing.window(slide), "product_id"
    )
    return with_window_bounds(grouped.agg(*purchase_measures()))


def daily_user_totals(window_totals: DataFrame) -> DataFrame:
    """Roll up window totals per user and UTC day. The window duration must divide a day evenly."""
    event_date = utc_date(col("window_start")).alias("event_date")
    return window_totals.groupBy(event_date, "user_id").agg(
        *rollup_measures(),
        count("*").alias("active_windows"),
        F.max("transaction_count").alias("peak_window_count"),
    )


def product_totals(purchases: DataFrame) -> DataFrame:
    """Compute the all-time count and amount per product, excluding null product IDs."""
    with_product_id = purchases.filter(col("product_id").isNotNull())
    return with_product_id.groupBy("product_id").agg(*purchase_measures())


def leaderboard(totals: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``n`` products by purchase count from :func:`product_totals` output."""
    return top_n(totals, _top_products_order(), n)


def top_products_hourly(purchases: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``n`` products by purchase count for each UTC hour."""
    hour_start = F.window("event_time", "1 hour")["start"].alias("hour_start")
    with_product_id = purchases.filter(col("product_id").isNotNull()).select(
        hour_start, "*"
    )
    totals = with_product_id.groupBy("hour_start", "product_id").agg(
        *purchase_measures()
    )
    return top_n_per_group(totals, "hour_start", _top_products_order(), n)


def hourly_active_users(purchases: DataFrame, windowing: Windowing) -> DataFrame:
    """Count purchases and estimate distinct buyers per UTC hour, using a fixed-size HLL sketch."""
    by_hour = windowing.watermarked(purchases).groupBy(F.window("event_time", "1 hour"))
    return by_hour.agg(
        count("*").alias("transaction_count"),
        hll_sketch_estimate(distinct_sketch(col("user_id"))).alias("user_estimate"),
    ).select(
        col("window.start").alias("hour_start"), "transaction_count", "user_estimate"
    )


def age_class_totals(
    window_totals: DataFrame, user_ages: DataFrame, age_limit: int = AGE_LIMIT
) -> DataFrame:
    """Roll up per-user window totals by whether the buyer is older than ``age_limit``.

    ``user_ages`` has one row of ``id`` and ``age`` per user. Joining totals instead of purchases
    limits skew to one row per buyer and window. Users are first semi-joined to the buyers to avoid
    shuffling the whole user table for a few totals. ``window_totals`` is read twice.
    """
    user_id = concat(lit(USER_KEY_PREFIX), col("id").cast("string")).alias("user_id")
    age_class = (
        when(col("age") > age_limit, f"over_{age_limit}")
        .when(col("age") <= age_limit, f"up_to_{age_limit}")
        .otherwise("unknown")
    )
    buyers = broadcast_if_small(window_totals.select("user_id").distinct())
    buyer_ages = user_ages.select(user_id, "age").join(buyers, "user_id", "left_semi")
    with_age = window_totals.join(buyer_ages, "user_id", "left")
    return roll_up(with_age, "window_start", age_class.alias("age_class"))
