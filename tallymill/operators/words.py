"""Word statistics over a text column.

Word frequencies are heavily skewed, so all operators use partial aggregation: even the most
frequent word is shuffled as one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    spark_partition_id,
    when,
)

from tallymill.functions.sketches import (
    distinct_sketch,
    frequency_sketch,
    most_frequent,
)
from tallymill.functions.text import words
from tallymill.operators.ranking import top_n
from tallymill.scaling import broadcast_if_small

_SKETCH_MERGERS = 1000


def _explode_words(text: str) -> Column:
    return explode(words(col(text))).alias("word")


def word_counts(texts: DataFrame, text: str = "line") -> DataFrame:
    """Count occurrences of each word in a batch or streaming DataFrame, using one shuffle."""
    return (
        texts.select(_explode_words(text))
        .groupBy("word")
        .agg(count("*").alias("word_count"))
    )


def merge_word_counts(old_counts: DataFrame, added_counts: DataFrame) -> DataFrame:
    """Merge two word count tables, returning both counts and their sum for each word."""
    zero = lit(0).cast("bigint")
    merged = (
        old_counts.select("word", "word_count", zero)
        .union(added_counts.select("word", zero, "word_count"))
        .toDF("word", "old_count", "added_count")
        .groupBy("word")
        .agg(
            F.sum("old_count").alias("old_count"),
            F.sum("added_count").alias("added_count"),
        )
    )
    return merged.withColumn("word_count", col("old_count") + col("added_count"))


def top_words(lines: DataFrame, stop_words: Sequence[str], n: int = 100) -> DataFrame:
    """Return the ``n`` most frequent words not in ``stop_words``, with a file count for each.

    Counting distinct files for every word would shuffle about as much data as the input. Instead,
    the top words are found first, and a second pass counts files for those words only.
    """
    counts = word_counts(lines).filter(~col("word").isin(*stop_words))
    top_counts = broadcast_if_small(top_n(counts, [desc("word_count"), asc("word")], n))
    occurrences = lines.select("file_id", _explode_words("line")).join(
        top_counts, "word"
    )
    file_count = count_distinct("file_id").alias("file_count")
    return (
        occurrences.groupBy(*top_counts.columns)
        .agg(file_count)
        .orderBy("place")
        .limit(n)
    )


def control_totals(lines: DataFrame) -> DataFrame:
    """Return one row of control totals for a word count, from input lines to output bytes.

    Line-level metrics are attributed to the line's first word, or to a null word if it has none,
    so the input is scanned only once.
    """
    sized_lines = lines.select("line", (octet_length("line") + 1).alias("line_bytes"))
    occurrences = sized_lines.select(
        "line_bytes", posexplode_outer(words(col("line"))).alias("position", "word")
    )
    is_line_start = coalesce("position", lit(0)) == 0
    per_word = occurrences.groupBy("word").agg(
        count_if(is_line_start).alias("lines"),
        F.sum(when(is_line_start, col("line_bytes"))).alias("line_bytes"),
        count("word").alias("word_count"),
    )
    num_digits = length(col("word_count").cast("string"))
    output_line_bytes = length("word") + num_digits + len("\t\n")
    return per_word.agg(
        F.sum("lines").alias("input_lines"),
        F.sum("line_bytes").alias("input_bytes"),
        F.sum("word_count").alias("total_words"),
        count("word").alias("distinct_words"),
        F.sum(output_line_bytes).alias("output_bytes"),
    ).fillna(0)


def heavy_hitters(lines: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return words with a relative frequency of at least ``1 / one_in``, with estimated counts.

    There are no false negatives. Counts may be overestimated by a quarter of the threshold, so
    words just below it may also appear. Each task shuffles one sketch instead of its vocabulary,
    and sketches are merged in two stages so that no task receives them all.
    """
    merge_bucket = pmod(spark_partition_id(), lit(_SKETCH_MERGERS)).alias("merger")
    sketch = frequency_sketch(col("word"), error=1 / (4 * one_in))
    grouped = lines.select(merge_bucket, _explode_words("line")).groupBy("merger")
    partial_sketches = grouped.agg(sketch.alias("sketch"), count("*").alias("words"))
    # Group by a constant: without a key, a task with no sketch would still try to merge and fail.
    merged = partial_sketches.groupBy(lit("all")).agg(
        most_frequent(col("sketch"), 2 * one_in).alias("candidates"),
        F.sum("words").alias("total_words"),
    )
    estimates = merged.select(
        inline("candidates").alias("word", "count_estimate"), "total_words"
    )
    return estimates.filter(col("count_estimate") * one_in >= col("total_words"))


def vocabulary_estimate(lines: DataFrame) -> DataFrame:
    """Return total and approximate distinct word counts per file and overall (null file_id).

    The overall estimate comes from the union of the per-file sketches, so no words are shuffled.
    """
    occurrences = lines.select(
        "file_id", explode_outer(words(col("line"))).alias("word")
    )
    per_file = occurrences.groupBy("file_id").agg(
        count("word").alias("total_words"), distinct_sketch(col("word")).alias("sketch")
    )
    overall = per_file.agg(
        coalesce(F.sum("total_words"), lit(0)).alias("total_words"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return per_file.unionByName(overall, allowMissingColumns=True).select(
        "file_id",
        "total_words",
        hll_sketch_estimate("sketch").alias("distinct_estimate"),
    )
