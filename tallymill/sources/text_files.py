"""Readers and writers for plain text files and tab-separated word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, monotonically_increasing_id

from tallymill.errors import JobError
from tallymill.functions.text import utf8_text
from tallymill.scaling import broadcast_if_small
from tallymill.session import truncate_lineage
from tallymill.sources import filesystem


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files as one row per ``line``. LF, CR and CRLF are all line terminators."""
    return spark.read.text(path).select(utf8_text(col("value")).alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_lines`, but add the file URI as ``file_id`` and a 1-based ``line_no``.

    Large files are read in parallel as blocks of bounded size. Lines are numbered within each
    block, then offset by the number of lines in the preceding blocks.
    """
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        utf8_text(col("value")).alias("line"),
    )
    # Materialize once, because a second scan might split the files differently.
    materialized = truncate_lineage(lines)
    block_stats = materialized.groupBy("file_id", "block").agg(
        count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_id").orderBy("block"))
    offsets = block_stats.select(
        "file_id", "block", (last_line_no - col("last_serial")).alias("shift")
    )
    joined = materialized.join(broadcast_if_small(offsets), ["file_id", "block"])
    return joined.select(
        "file_id", (col("serial") + col("shift")).alias("line_no"), "line"
    )


def write_word_counts(counts: DataFrame, output_dir: str) -> None:
    """Write tab-separated words and counts to a new directory.

    The output is range-partitioned by word, so it is written in parallel and is globally sorted
    when the files are read in name order. Raises ``JobError`` before computing any counts if the
    directory already exists.
    """
    if filesystem.exists(counts.sparkSession, output_dir):
        raise JobError(f"The output folder {output_dir} already exists.")
    counts.orderBy("word").select(concat_ws("\t", "word", "word_count")).write.text(
        output_dir
    )


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the counts written by :func:`write_word_counts`."""
    schema = "word string, word_count bigint"
    return spark.read.csv(path, schema=schema, sep="\t", mode="FAILFAST")
