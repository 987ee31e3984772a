"""Readings: CSV lines of ``category,value``, and how many of them lie above a threshold.

Both fields stay text until they are compared, so that no value can fail a run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, posexplode_outer, struct, trim, when

from tallymill.functions.csv import field_text, split_raw_fields
from tallymill.functions.evaluation import evaluate_once
from tallymill.functions.parsing import decimal_number, whole_part
from tallymill.functions.text import filled_lines, utf8_text
from tallymill.functions.time import utc_date
from tallymill.operators.quantiles import with_quantiles
from tallymill.operators.time_windows import (
    Watermark,
    per_tumbling_window,
    trailing_watermark,
)
from tallymill.sources.topics import RECORD_ID_COLUMNS

READING_FIELDS = ("category", "value")
THRESHOLD = 100


def with_reading_fields(
    lines: DataFrame, header: Sequence[str] = READING_FIELDS
) -> DataFrame:
    """Extract ``category`` and ``value`` from ``line``, using their positions in ``header``."""
    fields = {
        name: field_text(col("fields"), header.index(name)) for name in READING_FIELDS
    }
    split_lines = lines.withColumn(
        "fields", evaluate_once(split_raw_fields(col("line")))
    )
    return split_lines.withColumns(fields).drop("fields")


def numeric_value(truncating: bool = False) -> Column:
    """Trim spaces from the ``value`` column and parse it as a number, or null if non-numeric.

    ``truncating`` mimics Spark 3's implicit cast in string-to-integer comparisons, to reproduce
    legacy outputs: fractions are truncated, and exponents or 32-bit overflow give null.
    """
    trimmed = trim(col("value"))
    return whole_part(trimmed) if truncating else decimal_number(trimmed)


def above(
    readings: DataFrame, threshold: float = THRESHOLD, truncating: bool = False
) -> DataFrame:
    """Return the readings whose numeric value exceeds the threshold."""
    return readings.filter(numeric_value(truncating) > threshold)


def category_counts(readings: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Count readings by category and any additional ``group_cols``."""
    return readings.groupBy(*group_cols, "category").count()


def parse_readings(records: DataFrame) -> DataFrame:
    """Explode records into one row per line and parse ``category`` and ``value``.

    A record with no lines yields one row with a null ``line``, so it can still be audited.
    ``position`` is the zero-based row index within the record.
    """
    exploded = posexplode_outer(filled_lines(utf8_text(col("record_value"))))
    lines = records.withColumn("has_value", col("record_value").isNotNull()).select(
        *RECORD_ID_COLUMNS,
        "appended_at",
        "has_value",
        exploded.alias("position", "line"),
    )
    return with_reading_fields(lines.fillna({"position": 0}))


def hourly_counts(
    readings: DataFrame,
    threshold: float = THRESHOLD,
    lateness: timedelta = timedelta(days=1),
    watermark: Watermark = trailing_watermark,
) -> DataFrame:
    """Count topic readings above the threshold by category and UTC arrival hour.

    ``lateness`` is how far one partition may lag behind another when streaming. It can be large,
    as an open window only stores one counter per category.
    """
    filtered = above(readings, threshold)
    count = F.count("*").alias("count")
    counts = per_tumbling_window(
        filtered,
        "appended_at",
        timedelta(hours=1),
        "category",
        [count],
        lateness,
        watermark,
    )
    return counts.withColumnRenamed("window_start", "hour_start")


def aggregate_audit_counts(
    readings: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Pre-aggregate topic readings for :func:`run_audit` and :func:`bad_lines`.

    Valid lines are aggregated to one row per UTC day and category. A line with a missing or
    non-numeric value keeps its own row, with its text and source in ``bad_line``.
    """
    number = col("number")
    has_line = col("line").isNotNull()
    conditions = {
        "record_count": col("position") == 0,
        "null_records": ~col("has_value"),
        "line_count": has_line,
        "kept_lines": number > threshold,
        "low_lines": number <= threshold,
        "bad_lines": has_line & number.isNull(),
    }
    grouped = readings.withColumn("number", numeric_value()).groupBy(
        utc_date(col("appended_at")).alias("run_date"),
        "category",
        when(
            conditions["bad_lines"], struct(*RECORD_ID_COLUMNS, "position", "line")
        ).alias("bad_line"),
    )
    return grouped.agg(
        *(count_if(cond).alias(name) for name, cond in conditions.items())
    )


def bad_lines(audit_counts: DataFrame) -> DataFrame:
    """Return the lines that have no numeric value, with their source record IDs."""
    return audit_counts.filter(col("bad_line").isNotNull()).select(
        "bad_line.*", "run_date"
    )


def run_audit(audit_counts: DataFrame) -> DataFrame:
    """Summarize outcomes per UTC day: null records and kept, low-value or invalid lines."""
    count_cols = audit_counts.drop("run_date", "category", "bad_line").columns
    return audit_counts.groupBy("run_date").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        count_if(col("kept_lines") > 0).alias("category_count"),
    )


def value_quantiles(
    readings: DataFrame, threshold: int = THRESHOLD, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quantiles of each category's numeric values and count those above the threshold."""
    numbers = readings.select(
        "category", evaluate_once(numeric_value()).alias("number")
    )
    return with_quantiles(
        numbers.filter(col("number").isNotNull()).groupBy("category"),
        "number",
        {"p10": 0.1, "p50": 0.5, "p90": 0.9},
        rank_error,
        F.count("*").alias("value_count"),
        count_if(col("number") > threshold).alias(f"over_{threshold}_count"),
    )
