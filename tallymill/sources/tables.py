"""The input tables and their schemas.

Schemas are explicit rather than inferred, so opening a table does not trigger a Spark job and an
upstream type change fails at scan time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.order_files import ORDER_SCHEMA
from tallymill.sources.topics import RECORD_SCHEMA, FolderTopic

TOPIC_TABLES = ("transaction_topic", "message_topic", "reading_topic")

_LINES_SCHEMA = "file_id bigint, line_no bigint, line string"

SCHEMAS = {
    **dict.fromkeys(TOPIC_TABLES, RECORD_SCHEMA),
    "transaction_outbox": (
        "outbox_id bigint, user_id string, product_id string, amount double, created_at timestamp"
    ),
    "retail_orders": ORDER_SCHEMA,
    "retail_csv_lines": _LINES_SCHEMA,
    "text_lines": _LINES_SCHEMA,
    "documents": "doc_id bigint, text string",
    "labeled_texts": "id bigint, text string, label double, subset string",
    "user_loads": "id bigint, name string, age int, load_no int",
    "fs_entries": (
        "entry_id bigint, parent_id bigint, name string, is_dir boolean, size_bytes bigint, "
        "replication int, owner_name string, modified_at timestamp"
    ),
    "value_inputs": (
        "input_id bigint, name string, first_number int, second_number int, phrase string, "
        "numbers array<int>, words array<string>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which is either a Parquet file or a directory of Parquet files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def open_archived_topic(data_dir: str, name: str) -> FolderTopic:
    """Open a topic table for batch or streaming reads."""
    return FolderTopic(table_path(data_dir, name))
