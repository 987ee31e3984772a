"""Row-level string, numeric and array operations on ``value_inputs``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallymill.functions import scalars
from tallymill.functions.text import utf16_length
from tallymill.sources.tables import read_table


def _select_from_inputs(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return read_table(spark, data_dir, "value_inputs").select(
        "input_id", *aliased_columns
    )


def greeting_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a greeting for each name."""
    return _select_from_inputs(spark, data_dir, greeting=scalars.greeting(col("name")))


GREETING_TEXT_SQL = (
    "SELECT input_id, 'Привет, ' || name || '!' AS greeting FROM value_inputs"
)


def integer_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each row's two numbers as longs to avoid 32-bit overflow."""
    total = scalars.add_as_long(col("first_number"), col("second_number"))
    return _select_from_inputs(spark, data_dir, total=total)


INTEGER_SUM_SQL = (
    "SELECT input_id, first_number::BIGINT + second_number AS total FROM value_inputs"
)


def list_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 1 to each element of the ``numbers`` array."""
    return _select_from_inputs(
        spark, data_dir, incremented=scalars.incremented(col("numbers"))
    )


LIST_INCREMENT_SQL = """
SELECT input_id, list_transform(numbers, lambda n: n::BIGINT + 1) AS incremented FROM value_inputs
"""


def parity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parity of ``first_number`` as an even/odd label and as a message."""
    number = col("first_number")
    return _select_from_inputs(
        spark,
        data_dir,
        first_number=number,
        parity=scalars.parity(number),
        message=scalars.parity_message(number),
    )


PARITY_LABEL_SQL = """
SELECT input_id, first_number,
       ['even', 'odd'][(first_number & 1) + 1] AS parity,
       first_number::VARCHAR
           || [' - четное число', ' - нечетное число'][(first_number & 1) + 1] AS message
FROM value_inputs
"""


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each phrase in UTF-16 code units and in code points."""
    phrase = col("phrase")
    return _select_from_inputs(
        spark, data_dir, utf16_length=utf16_length(phrase), code_points=length(phrase)
    )


TEXT_LENGTH_SQL = r"""
SELECT input_id,
       length(regexp_replace(phrase, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INT AS utf16_length,
       length(phrase)::INT AS code_points
FROM value_inputs
"""


def words_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each ``words`` array into a space-separated string."""
    return _select_from_inputs(
        spark, data_dir, joined=scalars.joined_words(col("words"))
    )


WORDS_JOIN_SQL = """
SELECT input_id,
       CASE WHEN words IS NOT NULL
           THEN coalesce(list_aggregate(words, 'string_agg', ' '), '') END AS joined
FROM value_inputs
"""
