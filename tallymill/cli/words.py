"""CLI commands for counting words."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tallymill.cli.options import CommandGroup, option
from tallymill.jobs import words as jobs
from tallymill.sources.text_files import read_lines

commands = CommandGroup()

_INPUT = option("input", "text file, or folder of them")
_OUTPUT = option("output", "folder for the counts, which must not exist")


@commands.taking(_INPUT, _OUTPUT)
def word_count(spark: SparkSession, args: Namespace) -> None:
    """Count words in text files and write the counts as sorted, tab-separated text."""
    jobs.count_words(spark, args.input, args.output)


@commands.taking(_INPUT, option("earlier", "folder of earlier counts"), _OUTPUT)
def word_count_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge word counts from new text files with existing counts."""
    jobs.update_word_counts(read_lines(spark, args.input), args.earlier, args.output)
