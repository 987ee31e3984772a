"""Landing directories that store raw topic values as text lines, byte for byte.

Spark's line reader strips a byte order mark (BOM) at the start of a file, even if it is part of a
value. Values starting with a BOM are therefore written to the ``leading_mark=true`` partition,
which is read with ``wholetext`` to preserve it. All other files are read line by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, regexp_extract_all

from tallymill.functions.text import utf8_text

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
BOM_PARTITION = "leading_mark"

# Keep files small enough to read with wholetext.
FILE_LIMIT_OPTIONS = {"maxRecordsPerFile": "2000000"}

_TERMINATED_LINE_PATTERN = r"([^\r\n]*+)(?:\r\n?+|\n)"


def landing_values(records: DataFrame, *beside: Column) -> DataFrame:
    """Select non-null values as strings. The cast preserves all bytes, even invalid UTF-8."""
    value = col("record_value").cast("string")
    has_bom = value.startswith(BYTE_ORDER_MARK).alias(BOM_PARTITION)
    return records.filter(value.isNotNull()).select(
        value.alias("value"), *beside, has_bom
    )


def read_landed_lines(
    spark: SparkSession, landing_dir: str, subdirs: list[str] | None = None
) -> DataFrame:
    """Read ``line`` and the partition columns from ``landing_dir``, or only from ``subdirs``.

    LF, CR and CRLF are all line terminators. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    options = {"basePath": landing_dir} if subdirs else {}
    has_bom = col("_metadata.file_path").rlike(f"/{BOM_PARTITION}=true/[^/]*$")
    text = utf8_text(col("value"))
    non_bom_df = (
        spark.read.options(**options).text(subdirs or landing_dir).filter(~has_bom)
    )
    bom_files_df = (
        spark.read.options(**options)
        .text(subdirs or landing_dir, wholetext=True)
        .filter(has_bom)
    )
    bom_lines_df = bom_files_df.withColumn(
        "line", explode(regexp_extract_all(text, lit(_TERMINATED_LINE_PATTERN), 1))
    )
    return (
        non_bom_df.withColumn("line", text)
        .unionByName(bom_lines_df)
        .drop("value", BOM_PARTITION)
    )
