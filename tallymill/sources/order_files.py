"""The order line schema, with readers and writers for its CSV exports."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from tallymill.functions.parsing import iso_date, plain_integer
from tallymill.sources.arriving_files import file_stream_reader
from tallymill.sources.csv_files import (
    csv_lines,
    read_inferred_csv,
    read_written_csv,
    write_csv,
)


class OrderField(NamedTuple):
    """One field of an order line."""

    heading: str
    column: str
    data_type: str

    def parse(self, text: Column) -> Column:
        """Parse ``text`` as the field's data type, returning null for invalid values."""
        if self.data_type == "date":
            return iso_date(text)
        if self.data_type == "int":
            return plain_integer(text)
        return text


# Export fields in file order: CSV header name, table column name and data type.
ORDER_FIELDS = (
    OrderField("Date", "order_date", "date"),
    OrderField("Day", "order_day", "int"),
    OrderField("Month", "order_month", "string"),
    OrderField("Year", "order_year", "int"),
    OrderField("Customer_Age", "customer_age", "int"),
    OrderField("Age_Group", "age_group", "string"),
    OrderField("Customer_Gender", "customer_gender", "string"),
    OrderField("Country", "country", "string"),
    OrderField("State", "state", "string"),
    OrderField("category", "category", "string"),
    OrderField("Sub_Category", "sub_category", "string"),
    OrderField("Product", "product", "string"),
    OrderField("Order_Quantity", "order_quantity", "int"),
    OrderField("Unit_Cost", "unit_cost", "int"),
    OrderField("Unit_Price", "unit_price", "int"),
    OrderField("Profit", "profit", "int"),
    OrderField("Cost", "cost", "int"),
    OrderField("Revenue", "revenue", "int"),
)

ORDER_COLUMNS = tuple(field.column for field in ORDER_FIELDS)
ORDER_HEADINGS = tuple(field.heading for field in ORDER_FIELDS)
ORDER_SCHEMA = ", ".join(f"{field.column} {field.data_type}" for field in ORDER_FIELDS)


def read_order_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Recursively read the export files under ``path`` into ``file`` and ``line`` columns."""
    return csv_lines(spark.read.text(path, recursiveFileLookup=True))


def stream_order_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream export files from a directory, with the same columns as :func:`read_order_lines`."""
    reader = file_stream_reader(spark, "value string", files_per_batch)
    return csv_lines(reader.text(path, recursiveFileLookup=True))


def read_inferred_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read order exports containing any subset of the fields, in any order and of any type.

    Fields are matched by header name (case-insensitive). Schema inference costs an extra pass.
    """
    column_map = {field.heading.lower(): field.column for field in ORDER_FIELDS}
    orders_df = read_inferred_csv(spark, path)
    return orders_df.toDF(
        *(column_map.get(name.lower(), name) for name in orders_df.columns)
    )


def export_orders(orders_df: DataFrame, path: str) -> None:
    """Write orders as CSV files with the export header, overwriting the directory."""
    write_csv(orders_df.select(*ORDER_COLUMNS).toDF(*ORDER_HEADINGS), path)


def read_exported_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read orders written by :func:`export_orders`, preserving line breaks inside fields."""
    schema = ", ".join(f"{field.heading} {field.data_type}" for field in ORDER_FIELDS)
    return read_written_csv(spark, path, schema).toDF(*ORDER_COLUMNS)
