"""CLI commands for the readings topic."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tallymill.cli.options import (
    OUTPUT_OR_PREVIEW_OPTIONS,
    CHECKPOINT_OPTIONS,
    TOPIC_OPTIONS,
    CommandGroup,
    option,
    read_topic_records,
    stream_run_from_args,
    stream_options,
    upsert_or_console_sink,
    topic_from_args,
)
from tallymill.jobs import compaction
from tallymill.jobs import readings as jobs
from tallymill.operators.readings import THRESHOLD
from tallymill.streaming import readings as streams
from tallymill.streaming.runner import StreamRun

commands = CommandGroup()

_THRESHOLD = option(
    "--threshold", "count the values above this", type=float, default=THRESHOLD
)
_CONFIG = option("config", "INI file with a [daily] section")
_LANDING = option("landing", "folder for the raw lines")
_COUNTS = option("output", "Parquet folder for the counts")


def _available_now_run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, batch_limit=args.batch_limit)


@commands.taking(_CONFIG)
def daily_run(spark: SparkSession, args: Namespace) -> None:
    """Check and ingest the topic, count high values per category and validate the counts."""
    jobs.run_daily(spark, jobs.DailyConfig.from_file(args.config)).show()


@commands.taking(_CONFIG, option("stage", "the stage to run", choices=jobs.STAGES))
def daily_stage(spark: SparkSession, args: Namespace) -> None:
    """Run one stage of the daily pipeline, leaving ordering and retries to a scheduler."""
    jobs.STAGES[args.stage](spark, jobs.DailyConfig.from_file(args.config))


@commands.taking(_LANDING, *TOPIC_OPTIONS, *CHECKPOINT_OPTIONS)
def land_readings(spark: SparkSession, args: Namespace) -> None:
    """Ingest new values from the topic into text files, stopping at the current end offsets."""
    run_config = _available_now_run(args)
    streams.start_landing(
        spark, topic_from_args(args), args.landing, run_config
    ).awaitTermination()


@commands.taking(_LANDING, *TOPIC_OPTIONS)
def archive_readings(spark: SparkSession, args: Namespace) -> None:
    """Append all values in the topic to text files partitioned by day and hour."""
    compaction.archive_by_hour(read_topic_records(spark, args), args.landing)


@commands.taking(
    option("landing", "folder with a subfolder landing_date=yyyy-mm-dd for each day"),
    option(
        "--target-bytes",
        "size of a merged file",
        type=int,
        default=compaction.TARGET_BYTES,
    ),
)
def compact_landing(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in each daily partition, verifying that the lines are unchanged."""
    daily_stats = compaction.compact(spark, args.landing, args.target_bytes)
    daily_stats.orderBy("landing_date", ascending=False).show()


@commands.taking(
    option("input", "CSV files whose header names category and value"),
    _COUNTS,
    _THRESHOLD,
    option(
        "--mode",
        "what to do if the output exists",
        choices=("errorifexists", "overwrite", "append", "ignore"),
        default="errorifexists",
    ),
    option(
        "--truncating",
        "compare whole 32-bit numbers, as Spark 3 did",
        action="store_true",
    ),
)
def process_readings(spark: SparkSession, args: Namespace) -> None:
    """Count values above the threshold per category in CSV files."""
    jobs.process_files(
        spark, args.input, args.output, args.mode, args.threshold, args.truncating
    )


@commands.taking(_LANDING, _COUNTS, _THRESHOLD, *TOPIC_OPTIONS, *CHECKPOINT_OPTIONS)
def daily_increments(spark: SparkSession, args: Namespace) -> None:
    """Ingest new values from the topic and update the counts for the affected days only."""
    streams.start_daily_increments(
        spark,
        topic_from_args(args),
        args.landing,
        args.output,
        _available_now_run(args),
        args.threshold,
    ).awaitTermination()


@commands.taking(*stream_options(), _THRESHOLD, *OUTPUT_OR_PREVIEW_OPTIONS)
def hourly_counts(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic and count values above the threshold per category and hour."""
    sink = upsert_or_console_sink(spark, args, streams.hourly_counts_table)
    query = streams.start_hourly_counts(
        spark, topic_from_args(args), sink, stream_run_from_args(args), args.threshold
    )
    query.awaitTermination()


@commands.taking(
    option("quarantine", "Parquet folder for the bad lines"), _THRESHOLD, *TOPIC_OPTIONS
)
def audit_readings(spark: SparkSession, args: Namespace) -> None:
    """Print a daily audit of the topic's records, newest first, and quarantine invalid lines."""
    audit_df = jobs.audit(
        read_topic_records(spark, args), args.quarantine, args.threshold
    )
    audit_df.orderBy("run_date", ascending=False).show()
