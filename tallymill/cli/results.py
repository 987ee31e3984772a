"""CLI command for reading the current results of a streaming job."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tallymill.cli.options import (
    OUTPUT_OR_PREVIEW_OPTIONS,
    CommandGroup,
    option,
    write_or_show,
)
from tallymill.streaming import messages, readings, sales, transactions

commands = CommandGroup()

# Table factories for commands that write a result table rather than a plain Parquet directory.
_TABLES = {
    "sales-watch": sales.category_profit_table,
    "window-totals": transactions.window_totals_table,
    "window-changes": transactions.window_change_log,
    "sliding-totals": transactions.sliding_totals_table,
    "age-totals": transactions.age_totals_table,
    "active-users": transactions.active_users_table,
    "leaderboard": transactions.leaderboard_table,
    "resend-filter": transactions.distinct_purchases_log,
    "message-traffic": messages.traffic_table,
    "message-word-counts": messages.word_count_table,
    "hourly-counts": readings.hourly_counts_table,
}


@commands.taking(
    option("written_by", "the command that keeps the table", choices=_TABLES),
    option("table", "its output folder"),
    *OUTPUT_OR_PREVIEW_OPTIONS,
)
def read_result(spark: SparkSession, args: Namespace) -> None:
    """Print the current rows of a stream's result table, or export them as plain Parquet."""
    write_or_show(_TABLES[args.written_by](spark, args.table).read(), args)
