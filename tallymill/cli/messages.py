"""CLI commands for a topic of free-text messages."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tallymill.cli.options import (
    OUTPUT_OPTION,
    OUTPUT_OR_PREVIEW_OPTIONS,
    CommandGroup,
    option,
    stream_run_from_args,
    stream_options,
    upsert_or_console_sink,
    topic_from_args,
)
from tallymill.streaming import messages as streams
from tallymill.streaming import sinks

commands = CommandGroup()


@commands.taking(
    *stream_options(start="latest"),
    option("--output", "folder for the lines, instead of printing"),
)
def enrich_messages(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic and output each message's text and length."""
    sink = (
        sinks.parquet_folder(args.output)
        if args.output
        else sinks.console_lines("processed")
    )
    streams.start_enrichment(
        spark, topic_from_args(args), sink, stream_run_from_args(args)
    ).awaitTermination()


@commands.taking(*stream_options(), *OUTPUT_OR_PREVIEW_OPTIONS)
def message_traffic(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic and compute traffic metrics per partition and 5-minute window."""
    sink = upsert_or_console_sink(spark, args, streams.traffic_table)
    streams.start_traffic(
        spark, topic_from_args(args), sink, stream_run_from_args(args)
    ).awaitTermination()


@commands.taking(*stream_options(), *OUTPUT_OR_PREVIEW_OPTIONS)
def message_word_counts(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic and maintain running word counts."""
    sink = upsert_or_console_sink(spark, args, streams.word_count_table)
    streams.start_word_counts(
        spark, topic_from_args(args), sink, stream_run_from_args(args)
    ).awaitTermination()


@commands.taking(
    option("model", "folder of a saved classifier"), *stream_options(), OUTPUT_OPTION
)
def classify_messages(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic and classify each message."""
    streams.start_classification(
        spark,
        topic_from_args(args),
        args.model,
        sinks.parquet_folder(args.output),
        stream_run_from_args(args),
    ).awaitTermination()
