"""Batch jobs for the transaction stream: publishing, backfill, repair and the daily rollup."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallymill.errors import JobError
from tallymill.operators import purchase_totals, purchases
from tallymill.operators.purchase_totals import Windowing
from tallymill.session import truncate_lineage
from tallymill.sources.catalog import Database, Table
from tallymill.sources.result_tables import KeyedTable
from tallymill.sources.topics import Topic

_DAILY_SCHEMA = (
    "user_id string, transaction_count bigint, total_amount double, "
    "active_windows bigint, peak_window_count bigint, event_date date"
)


def publish_purchases(outbox: DataFrame, topic: Topic) -> None:
    """Publish each purchase as a JSON record keyed by user."""
    topic.publish(purchases.encode(outbox))


def _window_totals(records: DataFrame, windowing: Windowing) -> DataFrame:
    return purchase_totals.user_window_totals(windowing.purchases(records), windowing)


def backfill_window_totals(
    records: DataFrame, table: KeyedTable, windowing: Windowing = Windowing()
) -> None:
    """Recompute window totals from all records, including late data, and overwrite the table."""
    table.replace(_window_totals(records, windowing))


def repair_window_totals(
    records: DataFrame,
    table: KeyedTable,
    windowing: Windowing = Windowing(),
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Upsert and return recomputed totals for groups with missing purchases.

    The topic is reconciled against the table, so the repair is idempotent and independent of
    micro-batch boundaries. Groups whose records have expired from the topic are left unchanged.
    Only windows starting in ``[since, until)`` are compared, which avoids shuffling the rest of
    the history.
    """
    in_scope = lit(True)
    if since:
        in_scope &= col("window_start") >= since
    if until:
        in_scope &= col("window_start") < until
    purchase_events = windowing.purchases(records)
    stored_totals = table.read()
    corrections = truncate_lineage(
        purchase_totals.corrected_totals(
            purchase_events, stored_totals, windowing, in_scope
        )
    )
    table.upsert(corrections)
    return corrections


def write_daily_user_totals(
    records: DataFrame,
    database: Database,
    windowing: Windowing = Windowing(),
    first_day: date | None = None,
) -> Table:
    """Write one warehouse row per user and day, overwriting only the dates present in ``records``.

    Partitions before ``first_day`` are preserved, since the topic may retain only part of their data.
    """
    if timedelta(days=1) % windowing.length:
        raise JobError(f"Windows of {windowing.length} do not add up to whole days.")
    table = database.table(
        "daily_user_totals", _DAILY_SCHEMA, partitioned_by="event_date"
    )
    daily_totals = purchase_totals.daily_user_totals(_window_totals(records, windowing))
    if first_day:
        daily_totals = daily_totals.filter(col("event_date") >= first_day)
    # Rebalance so a small date partition is written as one file and a large one is split across tasks.
    table.replace_partitions(daily_totals.hint("rebalance", "event_date"))
    return table
