"""Versioned Parquet result tables with atomic overwrites and upserts.

Each commit writes a new subdirectory named after the version range it contains, such as
``0000000000-0000000007``. A subdirectory becomes active once Spark writes its ``_SUCCESS`` marker
and is superseded once a wider range covers it. Partial writes are therefore invisible, and files
that a reader may be scanning are never overwritten. Concurrent writers are not supported.
"""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tallymill.errors import JobError
from tallymill.settings import MICROS_TIMESTAMP_SETTINGS, default_settings
from tallymill.sources import filesystem
from tallymill.sources.literals import create_literal_df

# How long a writer retains superseded subdirectories for queries that are still reading them.
RETENTION_SETTING = "spark.tallymill.retentionSeconds"
_DEFAULT_RETENTION_SECONDS = 6 * 60 * 60


class _VersionRange(NamedTuple):
    """The inclusive range of versions stored in a subdirectory."""

    first: int
    last: int


def _next_version(active_ranges: Sequence[_VersionRange]) -> int:
    return active_ranges[-1].last + 1 if active_ranges else 0


class SnapshotTable:
    """A table overwritten in full. The previous snapshot stays readable until the write commits."""

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self._written: list[_VersionRange] = []
        self._outdated: list[tuple[float, _VersionRange]] = []

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._scan(*self._current())

    def replace(self, df: DataFrame) -> str:
        """Commit a new snapshot, which may be derived from the current one, and return its path."""
        versions = _VersionRange(0, _next_version(self._current()))
        self._commit(versions, df)
        return self._folder(versions)

    def current_folders(self) -> list[str]:
        """Return the table's active subdirectories. All others are eligible for cleanup."""
        return [self._folder(versions) for versions in self._current()]

    def _folder(self, versions: _VersionRange) -> str:
        return f"{self.root}/{versions.first:010d}-{versions.last:010d}"

    def _current(self) -> list[_VersionRange]:
        markers = filesystem.glob_paths(self.spark, self.root, "[0-9]*-[0-9]*/_SUCCESS")
        committed_ranges = [
            _VersionRange(*map(int, marker.split("/")[-2].split("-")))
            for marker in markers
        ]
        active_ranges: list[_VersionRange] = []
        for versions in sorted(committed_ranges, key=lambda r: (r.first, -r.last)):
            if not active_ranges or versions.last > active_ranges[-1].last:
                active_ranges.append(versions)
        return active_ranges

    def _scan(self, *version_ranges: _VersionRange) -> DataFrame:
        if not version_ranges:
            return create_literal_df(self.spark, [], self.schema)
        paths = [
            filesystem.escape_glob(self._folder(versions))
            for versions in version_ranges
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _commit(self, versions: _VersionRange, df: DataFrame) -> None:
        writer = df.select(*self.schema.names).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        with default_settings(df.sparkSession, MICROS_TIMESTAMP_SETTINGS):
            writer.parquet(self._folder(versions))
        self._retire(versions)

    def _retire(self, latest_range: _VersionRange) -> None:
        """Delete expired subdirectories to bound disk usage, but only those this instance wrote."""
        now = time.monotonic()
        retention = float(
            self.spark.conf.get(RETENTION_SETTING, str(_DEFAULT_RETENTION_SECONDS))
        )
        self._outdated += [
            (now, r) for r in self._written if r.first >= latest_range.first
        ]
        self._written = [r for r in self._written if r.first < latest_range.first] + [
            latest_range
        ]
        while self._outdated and now - self._outdated[0][0] >= retention:
            fs, hadoop_path = filesystem.resolve(
                self.spark, self._folder(self._outdated.pop(0)[1])
            )
            fs.delete(hadoop_path, True)


class _LayeredTable(SnapshotTable, ABC):
    """A merge-on-read table with one row per key, stored as delta layers. Null is a valid key.

    To keep reads cheap, every 8th version is compacted with the previous 7, every 64th with the
    previous 63, and so on. Both the number of subdirectories to read and the number of times a row
    is rewritten therefore grow logarithmically with the number of versions.
    """

    MERGE_FACTOR = 8

    def __init__(
        self, spark: SparkSession, root: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, root, schema)
        self.keys = tuple(keys)

    @abstractmethod
    def _combined(self, *layers: DataFrame) -> DataFrame:
        """Merge layers, ordered newest first, into one row per key. Each must have unique keys."""

    def _add_layer(
        self, df: DataFrame, active_ranges: Sequence[_VersionRange], version: int
    ) -> None:
        range_size = 1
        while (version + 1) % (range_size * self.MERGE_FACTOR) == 0:
            range_size *= self.MERGE_FACTOR
        to_compact = [
            r for r in reversed(active_ranges) if r.first > version - range_size
        ]
        merged_df = (
            self._combined(df, *map(self._scan, to_compact)) if to_compact else df
        )
        self._commit(
            _VersionRange(to_compact[-1].first if to_compact else version, version),
            merged_df,
        )


class KeyedTable(_LayeredTable):
    """A table maintained by upserts. Reads return the latest row for each key."""

    def read(self) -> DataFrame:
        """Return the latest row for each key. Filters on key columns are pushed down to Parquet.

        Most rows are in the oldest layer. Those whose first key column (usually a timestamp) is
        below the minimum across later upserts are unchanged, so they skip the shuffle.
        """
        layers = [self._scan(versions) for versions in reversed(self._current())] or [
            self._scan()
        ]
        *delta_dfs, base_df = layers
        if not delta_dfs:
            return base_df
        min_updated_key = (
            reduce(DataFrame.union, delta_dfs).agg(F.min(self.keys[0])).scalar()
        )
        is_unchanged = coalesce(col(self.keys[0]) < min_updated_key, lit(False))
        return self._combined(*delta_dfs, base_df.filter(~is_unchanged)).union(
            base_df.filter(is_unchanged)
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Idempotently upsert ``updates_df``, which must have at most one row per key."""
        active_ranges = self._current()
        self._add_layer(updates_df, active_ranges, _next_version(active_ranges))

    def _combined(self, *layers: DataFrame) -> DataFrame:
        tagged_dfs = [
            df.select(*self.schema.names, lit(age).alias("_age"))
            for age, df in enumerate(layers)
        ]
        # Each key has at most one row per layer, so window partitions stay small.
        row_number = F.row_number().over(Window.partitionBy(*self.keys).orderBy("_age"))
        ranked_df = reduce(DataFrame.union, tagged_dfs).withColumn("_place", row_number)
        return ranked_df.filter(col("_place") == 1).select(*self.schema.names)


class RunningTotalsTable(_LayeredTable):
    """Running totals per key, incremented by each micro-batch. Non-key columns are measures.

    Batch IDs come from the stream's checkpoint, so a new checkpoint needs a new table.
    """

    def read(self) -> DataFrame:
        """Return the totals per key across all committed batches."""
        return self._combined(super().read())

    def add(self, batch_totals_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's totals, unless a previous attempt already committed them."""
        active_ranges = self._current()
        if batch_id < _next_version(active_ranges) - 1:
            raise JobError(
                f"{self.root} belongs to another checkpoint, which is further on."
            )
        if batch_id >= _next_version(active_ranges):
            self._add_layer(batch_totals_df, active_ranges, batch_id)

    def _combined(self, *layers: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        aligned_dfs = [df.select(*self.schema.names) for df in layers]
        return reduce(DataFrame.union, aligned_dfs).groupBy(*self.keys).agg(*sum_exprs)
