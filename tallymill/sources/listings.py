"""Listings of a live file system as DataFrames. File contents are never read."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, timestamp_millis

from tallymill.errors import JobError
from tallymill.session import truncate_lineage
from tallymill.sources import filesystem
from tallymill.sources.literals import create_literal_df

_ENTRY_SCHEMA = "path string, is_dir boolean, size_bytes bigint, modified_ms bigint"
_URI_PATTERN = r"([^:]+:(?://[^/]*)?)(.*)"


def list_directory(spark: SparkSession, uri: str) -> DataFrame:
    """List a directory, such as ``hdfs://host:9000/``, non-recursively.

    This is a single NameNode request, so it cannot be parallelized across tasks.
    """
    if not filesystem.exists(spark, uri):
        raise JobError(f"There is nothing at {uri}.")
    return _with_modified_at(
        create_literal_df(spark, filesystem.list_folder(spark, uri), _ENTRY_SCHEMA)
    )


def list_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Recursively list data files under ``root`` whose names match a glob, including empty files.

    Executors traverse the tree breadth-first using PyArrow file systems, so no paths are collected
    to the driver. Entries whose names start with ``_`` or ``.`` are not data and are skipped, along
    with everything under them.
    """
    if not filesystem.exists(spark, root):
        raise JobError(f"There is nothing at {root}.")
    uri_prefix, root_path = re.fullmatch(
        _URI_PATTERN, filesystem.qualify_path(spark, root)
    ).groups()
    arrow_uri = re.sub("^s3a:", "s3:", f"{uri_prefix}/")

    def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, bucket = FileSystem.from_uri(arrow_uri)
        bucket = bucket.rstrip("/")
        for path in (
            bucket + path for batch in batches for path in batch["path"].to_pylist()
        ):
            path_info = fs.get_file_info(path)
            entries = (
                [path_info]
                if path_info.is_file
                else fs.get_file_info(FileSelector(path))
            )
            rows = [
                {
                    "path": entry.path.removeprefix(bucket),
                    "is_dir": not entry.is_file,
                    "size_bytes": entry.size or 0,
                    "modified_ms": (entry.mtime_ns or 0) // 1_000_000,
                }
                for entry in entries
                if not entry.base_name.startswith(("_", "."))
                and (fnmatchcase(entry.base_name, pattern) or not entry.is_file)
                and entry.type in (FileType.File, FileType.Directory)
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    dirs_df = create_literal_df(spark, [(root_path,)], "path string")
    level_dfs = []
    while dir_count := dirs_df.count():
        repartitioned_df = dirs_df.repartition(
            min(dir_count, spark.sparkContext.defaultParallelism)
        )
        level_dfs.append(
            truncate_lineage(repartitioned_df.mapInArrow(list_entries, _ENTRY_SCHEMA))
        )
        dirs_df = level_dfs[-1].filter("is_dir").select("path")
    files_df = reduce(DataFrame.union, level_dfs).filter("NOT is_dir").drop("is_dir")
    return _with_modified_at(
        files_df.withColumn("path", concat(lit(uri_prefix), "path"))
    )


def _with_modified_at(df: DataFrame) -> DataFrame:
    return df.withColumn("modified_at", timestamp_millis("modified_ms")).drop(
        "modified_ms"
    )
