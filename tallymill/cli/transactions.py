"""CLI commands for the transactions topic."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from tallymill.cli.options import (
    CATALOG_OPTIONS,
    OUTPUT_OPTION,
    OUTPUT_OR_PREVIEW_OPTIONS,
    TOPIC_OPTIONS,
    CommandGroup,
    database_from_args,
    duration_option,
    parquet_or_console_sink,
    instant,
    option,
    read_topic_records,
    stream_run_from_args,
    seconds,
    write_or_show,
    stream_options,
    upsert_or_console_sink,
    topic_from_args,
)
from tallymill.functions.time import MILLIS_PER_UNIT
from tallymill.jobs import transactions as jobs
from tallymill.operators import lateness
from tallymill.operators.purchase_totals import Windowing
from tallymill.operators.purchases import parse_timed_purchases
from tallymill.streaming import sinks
from tallymill.streaming import transactions as streams

commands = CommandGroup()

_EPOCH_UNIT = option(
    "--epoch-unit", "unit of timestamps", choices=MILLIS_PER_UNIT, default="ms"
)
_LATENESS = duration_option(
    "--lateness", "how late a purchase may arrive", Windowing.lateness
)
_WINDOWING = (
    _EPOCH_UNIT,
    _LATENESS,
    duration_option("--window", "length of a window", Windowing.length),
)
_STREAM = stream_options()


def _windowing_from_args(args: Namespace) -> Windowing:
    return Windowing(args.window, args.lateness, args.epoch_unit)


@commands.taking(option("outbox", "Parquet table of purchases"), *TOPIC_OPTIONS)
def publish_purchases(spark: SparkSession, args: Namespace) -> None:
    """Publish purchases as JSON records keyed by user."""
    jobs.publish_purchases(spark.read.parquet(args.outbox), topic_from_args(args))


@commands.taking(
    *_STREAM,
    *_WINDOWING,
    *OUTPUT_OR_PREVIEW_OPTIONS,
    option(
        "--mode",
        "emit the changed groups, all groups, or closed windows",
        choices=("update", "complete", "append"),
        default="update",
    ),
)
def window_totals(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic and aggregate purchases per user and window."""
    if args.output and args.mode == "complete":
        sink = sinks.overwrite_snapshot(streams.window_totals_table(spark, args.output))
    elif args.mode == "append":
        sink = parquet_or_console_sink(args)
    else:
        sink = upsert_or_console_sink(spark, args, streams.window_totals_table)
    streams.start_window_totals(
        spark,
        topic_from_args(args),
        sink,
        stream_run_from_args(args),
        _windowing_from_args(args),
        args.mode,
    ).awaitTermination()


@commands.taking(*_STREAM, *_WINDOWING, OUTPUT_OPTION)
def window_changes(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic and log the window totals updated by each micro-batch."""
    streams.start_window_change_log(
        spark,
        topic_from_args(args),
        args.output,
        stream_run_from_args(args),
        _windowing_from_args(args),
    ).awaitTermination()


@commands.taking(*TOPIC_OPTIONS, *_WINDOWING, OUTPUT_OPTION)
def window_backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the stored window totals from the whole topic."""
    table = streams.window_totals_table(spark, args.output)
    jobs.backfill_window_totals(
        read_topic_records(spark, args), table, _windowing_from_args(args)
    )


@commands.taking(
    *TOPIC_OPTIONS,
    *_WINDOWING,
    OUTPUT_OPTION,
    option(
        "--since", "repair only the windows that start from this time on", type=instant
    ),
    option(
        "--until", "repair only the windows that start before this time", type=instant
    ),
)
def window_repair(spark: SparkSession, args: Namespace) -> None:
    """Correct the stored window totals to include late purchases dropped by the stream."""
    table = streams.window_totals_table(spark, args.output)
    records = read_topic_records(spark, args)
    windowing = _windowing_from_args(args)
    corrections = jobs.repair_window_totals(
        records, table, windowing, args.since, args.until
    )
    print(f"Corrected {corrections.count()} groups.")


@commands.taking(
    *TOPIC_OPTIONS,
    *_WINDOWING,
    *OUTPUT_OR_PREVIEW_OPTIONS,
    option(
        "--pace",
        "seconds between the batches of the stream",
        type=seconds,
        required=True,
    ),
)
def late_purchases(spark: SparkSession, args: Namespace) -> None:
    """List the purchases that the windowed stream drops as late data."""
    purchases = parse_timed_purchases(read_topic_records(spark, args), args.epoch_unit)
    write_or_show(
        lateness.late_purchases(purchases, _windowing_from_args(args), args.pace), args
    )


@commands.taking(
    *TOPIC_OPTIONS,
    *_WINDOWING,
    *CATALOG_OPTIONS,
    option(
        "--first-day",
        "leave the days before this yyyy-mm-dd alone",
        type=date.fromisoformat,
    ),
)
def daily_user_totals(spark: SparkSession, args: Namespace) -> None:
    """Roll up purchases to one warehouse row per user and day."""
    records = read_topic_records(spark, args)
    database = database_from_args(spark, args)
    jobs.write_daily_user_totals(
        records, database, _windowing_from_args(args), args.first_day
    )


@commands.taking(
    *_STREAM,
    *_WINDOWING,
    *OUTPUT_OR_PREVIEW_OPTIONS,
    duration_option("--slide", "time between the starts of two windows", streams.SLIDE),
)
def sliding_totals(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic and aggregate purchases per product over sliding windows."""
    sink = upsert_or_console_sink(spark, args, streams.sliding_totals_table)
    streams.start_sliding_totals(
        spark,
        topic_from_args(args),
        sink,
        stream_run_from_args(args),
        _windowing_from_args(args),
        args.slide,
    ).awaitTermination()


@commands.taking(
    option("users", "Parquet table of delivered users"),
    *_STREAM,
    *_WINDOWING,
    OUTPUT_OPTION,
)
def age_totals(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic and aggregate purchases per window and buyer age group."""
    users = spark.read.parquet(args.users)
    streams.start_age_totals(
        spark,
        topic_from_args(args),
        users,
        args.output,
        stream_run_from_args(args),
        _windowing_from_args(args),
    ).awaitTermination()


@commands.taking(*_STREAM, _EPOCH_UNIT, _LATENESS, *OUTPUT_OR_PREVIEW_OPTIONS)
def active_users(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic and estimate the number of distinct buyers per hour."""
    sink = upsert_or_console_sink(spark, args, streams.active_users_table)
    windowing = Windowing(lateness=args.lateness, epoch_unit=args.epoch_unit)
    query = streams.start_active_users(
        spark, topic_from_args(args), sink, stream_run_from_args(args), windowing
    )
    query.awaitTermination()


@commands.taking(
    *_STREAM,
    _EPOCH_UNIT,
    _LATENESS,
    OUTPUT_OPTION,
    duration_option("--gap", "longest pause within a session", streams.SESSION_GAP),
)
def shopping_sessions(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic, sessionize purchases by user and write each session once it closes."""
    sink = sinks.parquet_folder(args.output)
    windowing = Windowing(lateness=args.lateness, epoch_unit=args.epoch_unit)
    query = streams.start_sessions(
        spark,
        topic_from_args(args),
        sink,
        stream_run_from_args(args),
        windowing,
        args.gap,
    )
    query.awaitTermination()


@commands.taking(*_STREAM, _EPOCH_UNIT, OUTPUT_OPTION)
def leaderboard(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic and publish the top five products by purchase count after each batch."""
    streams.start_leaderboard(
        spark,
        topic_from_args(args),
        args.output,
        stream_run_from_args(args),
        args.epoch_unit,
    ).awaitTermination()


@commands.taking(
    *_STREAM,
    _EPOCH_UNIT,
    OUTPUT_OPTION,
    duration_option(
        "--horizon", "how long a purchase is remembered", streams.RESEND_HORIZON
    ),
)
def resend_filter(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic and deduplicate purchases."""
    streams.start_resend_filter(
        spark,
        topic_from_args(args),
        args.output,
        stream_run_from_args(args),
        args.horizon,
        args.epoch_unit,
    ).awaitTermination()


@commands.taking(*_STREAM, _EPOCH_UNIT, OUTPUT_OPTION)
def validate_purchases(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic, write valid purchases and quarantine invalid records."""
    streams.start_validation(
        spark,
        topic_from_args(args),
        args.output,
        stream_run_from_args(args),
        args.epoch_unit,
    ).awaitTermination()
