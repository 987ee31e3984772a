"""Metadata operations on Hadoop-compatible file systems: ``hdfs://``, ``s3a://``, ``file:``.

These helpers handle only paths and small marker files. Data is always read and written by Spark.
"""

from __future__ import annotations

import re
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file or directory."""

    path: str
    is_dir: bool
    size_bytes: int
    modified_ms: int


def resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters (``[``, ``{``, ``*``, ``?``) so Spark reads the path literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a directory non-recursively, including hidden entries."""
    fs, hadoop_path = resolve(spark, path)
    return [
        FileEntry(
            status.getPath().toString(),
            status.isDirectory(),
            status.getLen() if status.isFile() else 0,
            status.getModificationTime(),
        )
        for status in fs.listStatus(hadoop_path)
    ]


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    (fs, source_path), (_, target_path) = resolve(spark, source), resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")


def overwrite_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in place. An interrupted write can leave it truncated."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_file_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    overwrite_text_file(spark, f"{path}.draft", text)
    move(spark, f"{path}.draft", path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
