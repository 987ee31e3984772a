"""Spark configuration overrides that apply to one job step and are then reverted."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import RLock
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

# Spark's default minimum split size is 4 MiB, which can take seconds to parse for compressed data.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": str(256 * 1024)}

# Spark's default INT96 timestamps have no statistics, so predicate pushdown cannot skip row groups.
MICROS_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# A task that writes to only a few partitions keeps a file open for each, which avoids a sort.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "10"}

# The JVM does not JIT-compile methods over 8000 bytes, so skip whole-stage codegen above that size.
CODEGEN_LIMIT_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_LOCKS: WeakKeyDictionary[SparkSession, RLock] = WeakKeyDictionary()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply settings required for correctness within a ``with`` block.

    A per-session lock prevents concurrent threads from reverting each other's settings.
    """
    with _LOCKS.setdefault(spark, RLock()), _override_settings(spark, settings):
        yield


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Apply settings within a ``with`` block, skipping any already set on the session."""
    unset = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return _override_settings(spark, unset)
