"""Aggregation, validation and type inference for CSV order exports loaded as one row per line."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, posexplode, size, when

from tallymill.functions.csv import field_text, unquoted, split_raw_fields
from tallymill.functions.parsing import is_decimal
from tallymill.functions.text import is_blank
from tallymill.operators.sales import MEASURES, line_totals, roll_up
from tallymill.sources.csv_files import aggregate_csv_lines
from tallymill.sources.order_files import ORDER_COLUMNS, ORDER_FIELDS, ORDER_HEADINGS

HEADER_LINE = 1
ACCEPTED = "ok"

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def _text(column: str) -> str:
    """Return the name of the column that holds the raw text for a typed column."""
    return f"{column}_text"


def _has_unparseable_field(data_type: str) -> Column:
    """Check whether any non-empty field of the given type failed to parse."""
    parse_failures = [
        col(field.column).isNull() & col(_text(field.column)).isNotNull()
        for field in ORDER_FIELDS
        if field.data_type == data_type
    ]
    return reduce(or_, parse_failures)


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Split lines into ``fields`` and add the raw text and typed value of each order column."""
    text_cols = {
        _text(name): field_text(col("fields"), i)
        for i, name in enumerate(ORDER_COLUMNS)
    }
    typed_cols = {
        field.column: field.parse(col(_text(field.column))) for field in ORDER_FIELDS
    }
    with_fields = lines.withColumn("fields", split_raw_fields(col("line")))
    return with_fields.withColumns(text_cols).withColumns(typed_cols)


def aggregate_export_lines(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Compute sales totals per group from the ``file`` and ``line`` columns of complete exports.

    Parsing is permissive: missing or malformed fields become null and extra fields are ignored.
    Only the fields needed for the totals are parsed.
    """
    sums = [F.sum(name).alias(name) for name in MEASURES if name != "order_count"]
    file_totals = aggregate_csv_lines(
        line_totals(_parse_lines(lines)), ORDER_HEADINGS, group_cols, *sums
    )
    return roll_up(
        file_totals.withColumnRenamed("line_count", "order_count"), *group_cols
    )


def validate_order_lines(lines: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each order line, and typed fields where it is ``ok``.

    The first failing check sets the status: ``bad_shape`` (not 18 fields), ``bad_date``,
    ``bad_number``. Empty fields are valid and become null. Headers and blank lines are dropped.
    """
    orders = lines.filter((col("line_no") != HEADER_LINE) & ~is_blank(col("line")))
    status = (
        when(size("fields") != len(ORDER_FIELDS), "bad_shape")
        .when(_has_unparseable_field("date"), "bad_date")
        .when(_has_unparseable_field("int"), "bad_number")
        .otherwise(ACCEPTED)
    )
    is_valid = col("status") == ACCEPTED
    typed_cols = [when(is_valid, col(name)).alias(name) for name in ORDER_COLUMNS]
    return (
        _parse_lines(orders)
        .withColumn("status", status)
        .select(*lines.columns, "status", *typed_cols)
    )


def _narrowest_type(text: Column) -> Column:
    """Return the :data:`INFERRED_TYPES` index of the narrowest type for ``text``; null if empty."""
    return (
        when(text == "", None)
        .when(~is_decimal(text), INFERRED_TYPES.index("string"))
        .when(text.try_cast("int").isNotNull(), INFERRED_TYPES.index("int"))
        .when(text.try_cast("bigint").isNotNull(), INFERRED_TYPES.index("bigint"))
        .otherwise(INFERRED_TYPES.index("double"))
    )


def _explode_fields(lines: DataFrame) -> DataFrame:
    exploded = posexplode(split_raw_fields(col("line"))).alias("position", "field")
    return lines.select("file_id", exploded).select(
        "file_id",
        (col("position") + 1).alias("field_no"),
        unquoted(col("field")).alias("text"),
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each header field in each file.

    All files are processed in one pass. Partial aggregation emits one row per field per task, so
    files can be of any size, and only the aggregated rows are joined to the headers.
    """
    is_header = col("line_no") == HEADER_LINE
    values = _explode_fields(lines.filter(~is_header & ~is_blank(col("line"))))
    field_stats = (
        values.withColumn("type", _narrowest_type(col("text")))
        .groupBy("file_id", "field_no")
        .agg(F.max("type").alias("widest"), count("type").alias("value_count"))
    )
    widest_type = get(lit(list(INFERRED_TYPES)), col("widest"))
    headers = _explode_fields(lines.filter(is_header))
    return headers.join(field_stats, ["file_id", "field_no"], "left").select(
        "file_id",
        "field_no",
        col("text").alias("field_name"),
        coalesce(widest_type, lit("string")).alias("inferred_type"),
        coalesce("value_count", lit(0)).alias("value_count"),
    )
