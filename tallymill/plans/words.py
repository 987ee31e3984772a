"""Word statistics for the ``text_lines`` and ``documents`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.words import update_word_counts
from tallymill.operators import words
from tallymill.operators.text_features import english_stop_words
from tallymill.plans import sql_parts as sql
from tallymill.session import new_work_path
from tallymill.sources.tables import read_table
from tallymill.sources.text_files import write_word_counts

_OCCURRENCES_SQL = (
    f"SELECT file_id, unnest({sql.words('line')}) AS word FROM text_lines"
)


def _read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word."""
    return words.word_counts(_read_text_lines(spark, data_dir))


WORD_COUNT_SQL = (
    f"SELECT word, count(*) AS word_count FROM ({_OCCURRENCES_SQL}) GROUP BY word"
)


def word_count_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words, excluding English stop words."""
    return words.top_words(_read_text_lines(spark, data_dir), english_stop_words())


WORD_COUNT_TOP_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INT AS place, word,
       count(*) AS word_count, count(DISTINCT file_id) AS file_count
FROM ({_OCCURRENCES_SQL}) WHERE NOT list_contains({sql.STOP_WORD_LIST}, word)
GROUP BY word QUALIFY place <= 100
"""


def word_count_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for reconciling the word count's input and output."""
    return words.control_totals(_read_text_lines(spark, data_dir))


WORD_COUNT_COUNTERS_SQL = f"""
SELECT (SELECT count(*) FROM text_lines) AS input_lines,
       (SELECT coalesce(sum(strlen(line) + 1), 0) FROM text_lines)::BIGINT AS input_bytes,
       coalesce(sum(word_count), 0)::BIGINT AS total_words,
       count(*) AS distinct_words,
       coalesce(sum(strlen(word || chr(9) || word_count || chr(10))), 0)::BIGINT AS output_bytes
FROM ({WORD_COUNT_SQL})
"""


def word_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word counts for the text files, then merge in the counts for the documents."""
    work_dir = new_work_path(spark, "word-counts")
    write_word_counts(word_count(spark, data_dir), f"{work_dir}/files")
    documents_df = read_table(spark, data_dir, "documents")
    return update_word_counts(
        documents_df, f"{work_dir}/files", f"{work_dir}/merged", text="text"
    )


WORD_COUNT_MERGE_SQL = f"""
WITH added AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest({sql.words('text')}) AS word FROM documents) GROUP BY word
)
SELECT word, coalesce(earlier.word_count, 0) AS old_count, coalesce(n, 0) AS added_count,
       old_count + added_count AS word_count
FROM ({WORD_COUNT_SQL}) earlier FULL JOIN added USING (word)
"""


def word_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that make up at least 0.1% of the text, with approximate counts."""
    return words.heavy_hitters(_read_text_lines(spark, data_dir))


def word_vocabulary_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per text file and overall."""
    return words.vocabulary_estimate(_read_text_lines(spark, data_dir))
