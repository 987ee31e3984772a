"""Batch jobs that load users into the warehouse: append, reload, rebuild and upsert."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tallymill.operators.users import (
    AGE_LIMIT,
    current_users,
    merge_users,
    filter_older_than,
)
from tallymill.session import truncate_lineage, new_work_path
from tallymill.settings import CONCURRENT_WRITER_SETTINGS, default_settings
from tallymill.sources import filesystem
from tallymill.sources.catalog import Database, ManagedTable, Table
from tallymill.sources.partitioned import partition_overwrite_writer

USER_SCHEMA = "id bigint, name string, age int"
LOAD_SCHEMA = f"{USER_SCHEMA}, load_no int"
PREVIEW_ROWS = 20
BUCKETS = 16

_FULL_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def deliveries(loads: DataFrame) -> list[DataFrame]:
    """Split the input into one DataFrame per ``load_no``, in ascending order with nulls first.

    The input is read once and staged in partitions by ``load_no``, so each DataFrame scans only its
    own rows regardless of the number of loads. Only the load numbers are collected to the driver.
    """
    spark = loads.sparkSession
    staging_path = new_work_path(spark, "deliveries")
    with default_settings(spark, CONCURRENT_WRITER_SETTINGS):
        loads.write.partitionBy("load_no").parquet(staging_path)
    staged_loads = spark.read.schema(loads.schema).parquet(
        filesystem.escape_glob(staging_path)
    )[loads.columns]
    load_numbers = (
        staged_loads.select("load_no").distinct().orderBy("load_no").collect()
    )
    return [
        staged_loads.filter(col("load_no").eqNullSafe(load_no))
        for (load_no,) in load_numbers
    ]


def users_table(database: Database) -> Table:
    """Get or create the users table. It has no primary key, so appends are not deduplicated."""
    return database.table("users", USER_SCHEMA)


def append_and_report(
    new_users: DataFrame, database: Database, age_limit: int = AGE_LIMIT
) -> DataFrame:
    """Append users, preview the table, then preview and return the users older than ``age_limit``.

    Also sets ``database`` as the session's current database.
    """
    table = users_table(database)
    database.use()
    table.append(new_users)
    older_users = filter_older_than(table.read(), age_limit)
    print(f"All users in {database.name}.users:")
    table.select_all().show(PREVIEW_ROWS)
    print(f"Users older than {age_limit}:")
    older_users.show(PREVIEW_ROWS)
    return older_users


def overwrite_load_partitions(loads: DataFrame, database: Database) -> Table:
    """Write each load to its own ``load_no`` partition, overwriting the partition if it exists."""
    table = database.table("user_deliveries", LOAD_SCHEMA, partitioned_by="load_no")
    table.replace_partitions(loads)
    return table


def rebuild_users(
    loads: DataFrame, database: Database, literal_rows: Sequence[Sequence[Any]] = ()
) -> ManagedTable:
    """Recreate the users table from the deduplicated input rows, then insert ``literal_rows``."""
    table = database.new_managed_table("users", USER_SCHEMA)
    table.append(loads.select(*table.read().columns).distinct())
    table.insert_values(literal_rows)
    return table


class CurrentUsersTable:
    """A catalog table holding the latest record for each user, maintained by upserts.

    The table is hash-partitioned by id into ``buckets`` partitions; the count is fixed on first
    use. A merge writes the affected buckets to a new version directory and then updates their
    locations in the catalog, so an interrupted merge never exposes a partial bucket. Versions and
    quarantined rows are stored under ``path``.
    """

    def __init__(self, database: Database, path: str, buckets: int = BUCKETS) -> None:
        schema = f"{LOAD_SCHEMA}, bucket int"
        self.table = database.table("current_users", schema, partitioned_by="bucket")
        self.quarantine = f"{path}/quarantine"
        self._spark = database.spark
        self._versions = f"{path}/versions"
        if not filesystem.exists(self._spark, f"{path}/buckets"):
            filesystem.write_text_file_atomic(
                self._spark, f"{path}/buckets", str(buckets)
            )
        num_buckets = int(filesystem.read_text_file(self._spark, f"{path}/buckets"))
        self._bucket = (
            pmod(xxhash64("id"), lit(num_buckets)).cast("int").alias("bucket")
        )
        # Sync the catalog, which is stale if it is new or a merge failed during its last step.
        self._point_at(*self._finished_versions())

    def read(self) -> DataFrame:
        """Return the latest record for each user."""
        return self.table.read().drop("bucket")

    def merge(self, updates: DataFrame) -> None:
        """Upsert users by id and quarantine rows with a null id.

        The merge is idempotent: replaying a load, even an old one, changes nothing.
        """
        updates = updates.to(StructType.fromDDL(LOAD_SCHEMA))
        null_id_rows = updates.filter(col("id").isNull())
        partition_overwrite_writer(null_id_rows, "load_no").parquet(self.quarantine)
        latest_updates = truncate_lineage(current_users(updates))
        affected_buckets = [
            bucket
            for (bucket,) in latest_updates.select(self._bucket).distinct().collect()
        ]
        existing_users = (
            self.table.read()
            .filter(col("bucket").isin(affected_buckets))
            .drop("bucket")
        )
        version = max(self._finished_versions(), default=0) + 1
        writer = (
            merge_users(existing_users, latest_updates)
            .select("*", self._bucket)
            .write.partitionBy("bucket")
        )
        writer.options(**_FULL_OVERWRITE_OPTIONS).mode("overwrite").parquet(
            f"{self._versions}/{version}"
        )
        self._point_at(version)

    def _finished_versions(self) -> list[int]:
        success_markers = filesystem.glob_paths(
            self._spark, self._versions, "[0-9]*/_SUCCESS"
        )
        return sorted(int(marker.split("/")[-2]) for marker in success_markers)

    def _point_at(self, *versions: int) -> None:
        bucket_locations = {
            int(location.rpartition("=")[2]): location
            for version in versions
            for location in filesystem.glob_paths(
                self._spark, self._versions, f"{version}/*=*"
            )
        }
        self.table.point_partitions_at("bucket", bucket_locations)
