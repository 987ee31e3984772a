"""Non-recursive views of a file system snapshot, where parent_id links an entry to its directory.

Files are skewed toward a few directories, so children are aggregated by parent before being joined
to their directory. Each join then has one row per directory on both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    regexp_replace,
    when,
)

SUCCESS_MARKER = "_SUCCESS"
OUTPUT_SUFFIX = ".parquet"


def root_listing(entries: DataFrame) -> DataFrame:
    """List the files and directories directly under the root."""
    path = concat(lit("/"), "name").alias("path")
    top_level = entries.filter(col("parent_id").isNull())
    return top_level.select("entry_id", path, "is_dir", "size_bytes", "modified_at")


def child_totals(entries: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate entries by parent, keyed by the parent's ``entry_id``."""
    return entries.groupBy(col("parent_id").alias("entry_id")).agg(*aggregates)


def directory_summary(entries: DataFrame) -> DataFrame:
    """Summarize each directory's direct children: counts, size and latest modification time."""
    is_file = ~col("is_dir")
    child_stats = child_totals(
        entries,
        count_if("is_dir").alias("dir_count"),
        count_if(is_file).alias("file_count"),
        F.sum(when(is_file, col("size_bytes"))).alias("file_bytes"),
        F.max("modified_at").alias("last_modified"),
    )
    directories = entries.filter("is_dir").select("entry_id", "name")
    summary = directories.join(child_stats, "entry_id", "left")
    return summary.fillna(0, ["dir_count", "file_count", "file_bytes"])


def output_check(entries: DataFrame, suffix: str = OUTPUT_SUFFIX) -> DataFrame:
    """Classify each job output directory as ``unfinished``, finished but ``empty``, or ``ready``."""
    name = col("name")
    is_data = ~name.startswith("_") & ~name.startswith(".")
    file_stats = child_totals(
        entries.filter(~col("is_dir")),
        count_if(is_data).alias("data_files"),
        F.sum(when(is_data, col("size_bytes"))).alias("data_bytes"),
        count_if(name == SUCCESS_MARKER).alias("markers"),
    )
    outputs = entries.filter(col("is_dir") & name.endswith(suffix)).select(
        "entry_id", "name"
    )
    status = (
        when(col("markers") == 0, "unfinished")
        .when(col("data_bytes") == 0, "empty")
        .otherwise("ready")
    )
    output_stats = outputs.join(file_stats, "entry_id", "left").fillna(
        0, file_stats.columns[1:]
    )
    return output_stats.withColumn("status", status).drop("markers")


def folder_inventory(files: DataFrame) -> DataFrame:
    """Return total size, file count and latest modification time per folder of a live listing."""
    folder = regexp_replace("path", r"/[^/]*+\z", "").alias("folder")
    return files.groupBy(folder).agg(
        F.sum("size_bytes").alias("total_bytes"),
        count("*").alias("file_count"),
        F.max("modified_at").alias("last_modified"),
    )
