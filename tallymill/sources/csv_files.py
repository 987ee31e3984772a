"""Readers and writers for the library's CSV dialect.

External files are read as text and parsed by :mod:`tallymill.functions.csv`, so all jobs split
lines consistently. Spark's CSV reader is used for files that Spark wrote and for schema inference.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, concat, count, lit, raise_error, when
from pyspark.sql.types import StructType

from tallymill.functions.text import is_blank, utf8_text

_DIALECT = {
    "quote": '"',
    "escape": '"',
    # Defaults to NUL, which would strip NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "true",
}
_ROUND_TRIP_OPTIONS = {**_DIALECT, "dateFormat": "yyyy-MM-dd", "lineSep": "\n"}

# Multiline CSV files are not splittable, so each one is read by a single task.
ROWS_PER_FILE = 1_000_000


def csv_lines(text_df: DataFrame) -> DataFrame:
    """Return ``file`` and ``line`` for each non-blank line of a batch or streaming text source."""
    line = utf8_text(col("value")).alias("line")
    non_blank_df = text_df.filter(~is_blank(col("value")))
    return non_blank_df.select(col("_metadata.file_path").alias("file"), line)


def aggregate_csv_lines(
    lines_df: DataFrame,
    header_names: Sequence[str],
    group_cols: Sequence[str | Column],
    *sum_exprs: Column,
) -> DataFrame:
    """Compute ``line_count`` and ``sum_exprs`` per file and group from :func:`csv_lines` output.

    A task cannot identify the first line of a file, so headers are counted like other lines and
    one is subtracted per file; repeated headers count as data. ``sum_exprs`` must sum numeric
    values, so that headers contribute nothing. To avoid misreading a file, the job fails if it has
    no header matching ``header_names`` in order (case-insensitive).
    """
    header_pattern = ",".join(f'"?{re.escape(name)}"?' for name in header_names)
    is_header = col("line").rlike(rf"(?i)\A{header_pattern}\z").alias("is_header")
    agg_df = lines_df.groupBy("file", is_header, *group_cols).agg(
        count("*").alias("line_count"), *sum_exprs
    )
    error_message = concat(
        lit(f"CSV header does not conform to {','.join(header_names)}: "), "file"
    )
    line_count = when(
        bool_or("is_header").over(Window.partitionBy("file")),
        col("line_count") - col("is_header").cast("int"),
    ).otherwise(raise_error(error_message))
    return (
        agg_df.withColumn("line_count", line_count)
        .filter("line_count > 0")
        .drop("is_header")
    )


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header, inferring the schema with an extra pass."""
    return spark.read.options(**_DIALECT).csv(
        path, inferSchema=True, enforceSchema=False
    )


def write_csv(frame: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write UTF-8 files with a header, quoting fields with commas, quotes or line breaks."""
    frame.write.options(**_ROUND_TRIP_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).mode(
        mode
    ).csv(path)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read files written by :func:`write_csv`. Empty strings are read as null."""
    return (
        spark.read.options(**_ROUND_TRIP_OPTIONS, multiLine=True)
        .schema(schema)
        .csv(path)
    )
