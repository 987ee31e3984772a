"""Word count jobs that read text and write sorted, tab-separated counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.words import merge_word_counts, word_counts
from tallymill.session import truncate_lineage
from tallymill.sources.text_files import read_lines, read_word_counts, write_word_counts


def count_words(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Count the words in text files and write the counts to a new directory."""
    write_word_counts(word_counts(read_lines(spark, input_path)), output_path)


def update_word_counts(
    texts: DataFrame, previous_path: str, output_path: str, text: str = "line"
) -> DataFrame:
    """Merge new texts into stored word counts; return each word's previous, added and new count.

    The merged counts are written to a new directory and the previous counts are never modified, so
    a failed merge is safe to retry.
    """
    previous_counts = read_word_counts(texts.sparkSession, previous_path)
    merged_counts = truncate_lineage(
        merge_word_counts(previous_counts, word_counts(texts, text))
    )
    write_word_counts(merged_counts, output_path)
    return merged_counts
