"""Streaming jobs on the transactions topic. Each starts its query and returns it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.time import utc_date
from tallymill.operators import purchase_totals, purchases
from tallymill.operators.purchase_totals import (
    WINDOW_TOTALS_KEY,
    WINDOW_TOTALS_SCHEMA,
    Windowing,
)
from tallymill.operators.time_windows import Watermark
from tallymill.operators.users import current_users
from tallymill.scaling import cached
from tallymill.session import truncate_lineage
from tallymill.sources.partitioned import BatchLog
from tallymill.sources.result_tables import (
    KeyedTable,
    SnapshotTable,
    RunningTotalsTable,
)
from tallymill.sources.topics import RECORD_ID_COLUMNS, RECORD_SCHEMA, Topic
from tallymill.streaming import sinks
from tallymill.streaming.runner import StreamRun
from tallymill.streaming.sinks import Sink

SLIDE = timedelta(minutes=1)
SESSION_GAP = timedelta(minutes=5)

# Long enough to cover a purchase that arrives 40 hours late and is resent a day after that.
RESEND_HORIZON = timedelta(days=3)

_MEASURES = "transaction_count bigint, total_amount double"
SESSION_SCHEMA = (
    f"user_id string, session_start timestamp, session_end timestamp, {_MEASURES}"
)


def _build_windowed_plan(
    aggregate: Callable[..., DataFrame], windowing: Windowing, *args: object
) -> Callable[[DataFrame, Watermark], DataFrame]:
    """Build a plan that applies ``aggregate`` to a topic's purchases using the run's watermark."""
    return lambda records, watermark: aggregate(
        windowing.purchases(records), replace(windowing, watermark=watermark), *args
    )


def window_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the per-user window totals table shared by the streaming, backfill and repair jobs."""
    return KeyedTable(spark, path, WINDOW_TOTALS_SCHEMA, WINDOW_TOTALS_KEY)


def start_window_totals(
    spark: SparkSession,
    topic: Topic,
    sink: Sink,
    run: StreamRun,
    windowing: Windowing = Windowing(),
    mode: str = "update",
) -> StreamingQuery:
    """Aggregate purchases per user and window, dropping those behind the watermark.

    Output mode ``update`` emits the groups changed by each batch. ``append`` emits a window once,
    when it closes. ``complete`` emits all groups in every batch, so it neither drops late data nor
    evicts state.
    """
    plan = _build_windowed_plan(purchase_totals.user_window_totals, windowing)
    return run.consume_in_time(spark, topic, plan, sink, mode)


def start_sessions(
    spark: SparkSession,
    topic: Topic,
    sink: Sink,
    run: StreamRun,
    windowing: Windowing = Windowing(),
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Emit each user's shopping sessions once, when the watermark has passed their end."""
    plan = _build_windowed_plan(purchase_totals.user_sessions, windowing, gap)
    return run.consume_in_time(spark, topic, plan, sink, "append")


def window_change_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the output log for :func:`start_window_change_log`."""
    return BatchLog(spark, path, f"batch_date date, {WINDOW_TOTALS_SCHEMA}")


def start_window_change_log(
    spark: SparkSession,
    topic: Topic,
    path: str,
    run: StreamRun,
    windowing: Windowing = Windowing(),
) -> StreamingQuery:
    """Log each batch's updated window totals, dated by their latest record's arrival time."""
    batch_date = utc_date(F.max("appended_at")).alias("batch_date")
    plan = _build_windowed_plan(
        purchase_totals.user_window_totals, windowing, batch_date
    )
    sink = sinks.append_to(window_change_log(spark, path))
    return run.consume_in_time(spark, topic, plan, sink)


def sliding_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for :func:`start_sliding_totals`."""
    schema = (
        f"window_start timestamp, window_end timestamp, product_id string, {_MEASURES}"
    )
    return KeyedTable(spark, path, schema, ("window_start", "product_id"))


def start_sliding_totals(
    spark: SparkSession,
    topic: Topic,
    sink: Sink,
    run: StreamRun,
    windowing: Windowing = Windowing(),
    slide: timedelta = SLIDE,
) -> StreamingQuery:
    """Aggregate purchases per product over sliding windows, emitting updated windows."""
    plan = _build_windowed_plan(
        purchase_totals.product_sliding_totals, windowing, slide
    )
    return run.consume_in_time(spark, topic, plan, sink)


def active_users_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for :func:`start_active_users`."""
    schema = "hour_start timestamp, transaction_count bigint, user_estimate bigint"
    return KeyedTable(spark, path, schema, ("hour_start",))


def start_active_users(
    spark: SparkSession,
    topic: Topic,
    sink: Sink,
    run: StreamRun,
    windowing: Windowing = Windowing(),
) -> StreamingQuery:
    """Estimate the number of distinct buyers per hour, emitting updated hours."""
    plan = _build_windowed_plan(purchase_totals.hourly_active_users, windowing)
    return run.consume_in_time(spark, topic, plan, sink)


def leaderboard_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the output table for :func:`start_leaderboard`."""
    return SnapshotTable(spark, path, f"place int, product_id string, {_MEASURES}")


def start_leaderboard(
    spark: SparkSession, topic: Topic, path: str, run: StreamRun, epoch_unit: str = "ms"
) -> StreamingQuery:
    """Publish the all-time top products by purchase count after every batch."""
    table = leaderboard_table(spark, path)

    def aggregate_by_product(records: DataFrame) -> DataFrame:
        return purchase_totals.product_totals(
            purchases.parse_timed_purchases(records, epoch_unit)
        )

    sink = sinks.foreach_batch(
        lambda batch_df, _: table.replace(purchase_totals.leaderboard(batch_df))
    )
    return run.consume(spark, topic, aggregate_by_product, sink, "complete")


def distinct_purchases_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the output log for :func:`start_resend_filter`."""
    return BatchLog(spark, path, purchases.PURCHASE_SCHEMA)


def start_resend_filter(
    spark: SparkSession,
    topic: Topic,
    path: str,
    run: StreamRun,
    horizon: timedelta = RESEND_HORIZON,
    epoch_unit: str = "ms",
) -> StreamingQuery:
    """Deduplicate purchases into a log, keeping state for those within ``horizon`` of the latest.

    Late purchases are never dropped, so a duplicate that arrives after its state has expired is
    logged again.
    """
    log = distinct_purchases_log(spark, path)

    def flag_duplicates(records: DataFrame, watermark: Watermark) -> DataFrame:
        parsed = purchases.parse_timed_purchases(records, epoch_unit)
        return purchases.flag_resends(parsed, horizon, watermark)

    def append_deduplicated(batch_df: DataFrame, batch_id: int) -> None:
        log.append(purchases.deduplicate_purchases(batch_df), batch_id)

    return run.consume_in_time(
        spark, topic, flag_duplicates, sinks.foreach_batch(append_deduplicated)
    )


def age_totals_table(spark: SparkSession, path: str) -> RunningTotalsTable:
    """Return the output table for :func:`start_age_totals`."""
    schema = f"window_start timestamp, age_class string, {_MEASURES}"
    return RunningTotalsTable(spark, path, schema, ("window_start", "age_class"))


def start_age_totals(
    spark: SparkSession,
    topic: Topic,
    user_loads: DataFrame,
    path: str,
    run: StreamRun,
    windowing: Windowing = Windowing(),
) -> StreamingQuery:
    """Aggregate purchases per window and buyer age class, storing each batch's partial totals.

    A stream-static join would be skewed, sending all of the most active buyer's purchases to one
    task. Each batch is therefore pre-aggregated by window and user before joining to the users.
    The partial totals are additive, so the stream is stateless and drops no late purchases. Ages
    are computed once at startup.
    """
    table = age_totals_table(spark, path)
    ages = truncate_lineage(current_users(user_loads).select("id", "age"))

    def parse_purchases(records: DataFrame) -> DataFrame:
        return windowing.purchases(records).select("user_id", "amount", "event_time")

    def add_batch_totals(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            purchase_totals.user_window_totals(batch_df, windowing)
        ) as user_totals:
            table.add(purchase_totals.age_class_totals(user_totals, ages), batch_id)

    return run.consume(
        spark, topic, parse_purchases, sinks.foreach_batch(add_batch_totals)
    )


def start_validation(
    spark: SparkSession, topic: Topic, path: str, run: StreamRun, epoch_unit: str = "ms"
) -> StreamingQuery:
    """Validate records, accepting complete purchases and quarantining the rest.

    They are written to the ``outcome=accepted`` and ``outcome=rejected`` partitions of one output,
    so each record is decoded once and both partitions are committed together. Raw bytes are kept
    only for rejected records.
    """
    is_rejected = col("reason").isNotNull()
    routing_columns = {
        "record_value": when(is_rejected, col("record_value")),
        "outcome": when(is_rejected, "rejected").otherwise("accepted"),
    }

    def validate_records(records: DataFrame) -> DataFrame:
        validated = purchases.with_rejection_reason(
            purchases.decode(records, epoch_unit)
        )
        return validated.withColumns(routing_columns).drop("readable")

    return run.consume(
        spark, topic, validate_records, sinks.parquet_folder(path, "outcome")
    )


def _read_by_outcome(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    schema = (
        f"{RECORD_SCHEMA}, {purchases.PURCHASE_SCHEMA}, reason string, outcome string"
    )
    return spark.read.schema(schema).parquet(path).filter(col("outcome") == outcome)


def read_accepted(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed purchases accepted by :func:`start_validation`."""
    return _read_by_outcome(spark, path, "accepted").select(
        *RECORD_ID_COLUMNS, *purchases.PURCHASE_COLUMNS
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the records rejected by :func:`start_validation`, in a form that can be republished."""
    rejected = _read_by_outcome(spark, path, "rejected")
    return rejected.select(*RECORD_ID_COLUMNS, "record_key", "record_value", "reason")
