"""CLI command for inspecting a topic."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tallymill.cli.options import (
    OUTPUT_OR_PREVIEW_OPTIONS,
    TOPIC_OPTIONS,
    CommandGroup,
    read_topic_records,
    write_or_show,
)
from tallymill.operators.offsets import offset_ranges

commands = CommandGroup()


@commands.taking(*TOPIC_OPTIONS, *OUTPUT_OR_PREVIEW_OPTIONS)
def topic_offsets(spark: SparkSession, args: Namespace) -> None:
    """Report the earliest offset, latest offset and backlog of each partition."""
    ranges = offset_ranges({args.topic: read_topic_records(spark, args)})
    write_or_show(ranges.orderBy("partition_no"), args)
