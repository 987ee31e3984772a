"""Parquet tables registered in a Hive metastore or Spark's in-memory catalog."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallymill.session import has_metastore, new_work_path
from tallymill.settings import (
    CONCURRENT_WRITER_SETTINGS,
    default_settings,
    scoped_settings,
)
from tallymill.sources import filesystem
from tallymill.sources.literals import create_literal_df

DEFAULT_DATABASE = "demo_db"

# Older Hive and Impala readers only support the legacy Parquet format for decimals and lists.
LEGACY_PARQUET_SETTINGS = {"spark.sql.parquet.writeLegacyFormat": "true"}

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _location_clause(spark: SparkSession, path: str) -> str:
    escaped_uri = (
        filesystem.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped_uri}'"


@dataclass(frozen=True)
class Database:
    """A catalog database, stored in the session's warehouse directory unless given a location."""

    spark: SparkSession
    name: str
    location: str | None = None

    def create_if_absent(self) -> None:
        """Create the database; an existing one keeps its tables and its location."""
        location_sql = (
            _location_clause(self.spark, self.location) if self.location else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)} {location_sql}"
        )

    def use(self) -> None:
        """Set this as the session's current database for unqualified table names."""
        self.spark.sql(f"USE {_quote_identifier(self.name)}")

    def table(self, name: str, schema: str, partitioned_by: str | None = None) -> Table:
        """Return a Parquet table, creating the database and the table if they do not exist.

        With a metastore, a new table is managed unless its directory already exists. The in-memory
        catalog is session-scoped, so its tables are external and pick up files from previous runs.
        """
        self.create_if_absent()
        full_name = self._full_name(name)
        if not self.spark.catalog.tableExists(full_name):
            table_dir = self._folder(name)
            dir_exists = filesystem.exists(self.spark, table_dir)
            clauses = f"PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
            if dir_exists or not has_metastore(self.spark):
                filesystem.make_folder(self.spark, table_dir)
                clauses += f" {_location_clause(self.spark, table_dir)}"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {full_name} ({schema}) USING PARQUET {clauses}"
            )
            if partitioned_by and dir_exists:
                self.spark.catalog.recoverPartitions(full_name)
        return Table(self.spark, full_name)

    def new_managed_table(self, name: str, schema: str) -> ManagedTable:
        """Create an empty managed Parquet table.

        An existing table or directory with that name is renamed to ``<name>_retired_<suffix>``, so
        its data is preserved but does not appear in the new table.
        """
        self.create_if_absent()
        backup_name = f"{name}_retired_{uuid.uuid4().hex[:12]}"
        full_name = self._full_name(name)
        if self.spark.catalog.tableExists(full_name):
            self.spark.sql(
                f"ALTER TABLE {full_name} RENAME TO {self._full_name(backup_name)}"
            )
            print(f"The earlier table is now {self.name}.{backup_name}.")
        if filesystem.exists(self.spark, self._folder(name)):
            filesystem.move(self.spark, self._folder(name), self._folder(backup_name))
            print(f"The earlier table's files are now in {self._folder(backup_name)}.")
            if self.spark.catalog.tableExists(self._full_name(backup_name)):
                Table(self.spark, self._full_name(backup_name)).point_at(
                    self._folder(backup_name)
                )
        self.spark.sql(f"CREATE TABLE {full_name} ({schema}) USING PARQUET")
        return ManagedTable(self.spark, full_name)

    def _full_name(self, table: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def _folder(self, table: str) -> str:
        return (
            f"{unquote(self.spark.catalog.getDatabase(self.name).locationUri)}/{table}"
        )


def create_empty_database(spark: SparkSession, name: str) -> Database:
    """Return a database at a new work path. A name conflict adds a suffix; nothing is dropped."""
    if spark.catalog.databaseExists(name):
        name = f"{name}_{uuid.uuid4().hex[:12]}"
    return Database(spark, name, new_work_path(spark, name))


@dataclass(frozen=True)
class Table:
    """A catalog table. ``name`` is already quoted and can be used directly in SQL."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        """Read the table by name."""
        return self.spark.table(self.name)

    def select_all(self) -> DataFrame:
        """Query the table with ``SELECT *``, as a SQL client of the catalog would."""
        return self.spark.sql(f"SELECT * FROM {self.name}")

    def insert_values(self, rows: Sequence[Sequence[Any]]) -> None:
        """Append a few literal rows, given in column order."""
        self.append(create_literal_df(self.spark, rows, self.read().schema))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._insert(df, overwrite=False)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._insert(df, overwrite=True)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._insert(df, overwrite=True, partitions="dynamic")

    def point_at(self, path: str) -> None:
        """Atomically set an unpartitioned table's location to a fully written directory."""
        self.spark.sql(
            f"ALTER TABLE {self.name} SET {_location_clause(self.spark, path)}"
        )

    def point_partitions_at(self, column: str, locations: Mapping[int, str]) -> None:
        """Point partitions of an integer column at fully written directories, one at a time."""
        existing = {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        for value, path in locations.items():
            partition = f"PARTITION ({column} = {value:d})"
            action = (
                f"{partition} SET"
                if f"{column}={value}" in existing
                else f"ADD {partition}"
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} {action} {_location_clause(self.spark, path)}"
            )
        self.spark.catalog.refreshTable(self.name)

    def _insert(
        self, df: DataFrame, overwrite: bool, partitions: str = "static"
    ) -> None:
        aligned_df = df.select(*self.read().columns)
        spark = df.sparkSession
        required = {**LEGACY_PARQUET_SETTINGS, _OVERWRITE_MODE: partitions}
        with default_settings(spark, CONCURRENT_WRITER_SETTINGS), scoped_settings(
            spark, required
        ):
            aligned_df.write.insertInto(self.name, overwrite=overwrite)


class ManagedTable(Table):
    """A managed table that was created by this run and is therefore safe to drop."""

    def drop(self) -> None:
        """Remove the catalog entry and the data files."""
        self.spark.sql(f"DROP TABLE {self.name}")
