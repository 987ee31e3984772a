"""Tests for loading users into catalog tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from tallymill.jobs import users as jobs
from tallymill.sources.catalog import Database, create_empty_database
from tallymill.sources.literals import create_literal_df
from tests.comparing import assert_rows

ANN = (1, "Ann", 25, 1)
BO = (2, "Bo", 30, 1)
NOBODY = (None, "Nobody", 40, 1)
ANN_UPDATE = (1, None, None, 2)


@pytest.fixture
def database(spark, tmp_path):
    yield Database(spark, "people_under_test", str(tmp_path / "the team's warehouse"))
    spark.catalog.setCurrentDatabase("default")
    spark.sql("DROP DATABASE IF EXISTS people_under_test CASCADE")


@pytest.fixture
def loads(spark):
    return lambda *rows: create_literal_df(spark, rows, jobs.LOAD_SCHEMA)


def drop_table_from_catalog(table):
    """Simulate ending a session that has no metastore: drop the catalog entry, keep the files."""
    table.spark.sql(f"DROP TABLE {table.name}")


def test_deliveries_are_ordered_by_load_number_and_scan_input_once(spark, loads):
    null_load_row = (3, "Cy", 7, None)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    input_df = loads((4, "Di", 8, 10), ANN_UPDATE, ANN, null_load_row, BO)
    load_dfs = jobs.deliveries(input_df.mapInArrow(count_rows, jobs.LOAD_SCHEMA))
    expected = [[null_load_row], [ANN, BO], [ANN_UPDATE], [(4, "Di", 8, 10)]]
    for load_df, expected_rows in zip(load_dfs, expected, strict=True):
        assert_rows(load_df, expected_rows)
    assert rows_scanned.value == 5
    assert jobs.deliveries(loads()) == []


def test_append_preserves_existing_rows_and_reports_users_above_age_threshold(
    spark, database, loads, capsys
):
    jobs.users_table(database).insert_values([(-1, "O'Guest", 26)])
    older_users_df = jobs.append_and_report(loads(ANN, BO, BO), database)
    assert_rows(older_users_df, [BO[:3], BO[:3]])
    assert_rows(spark.sql("SELECT id FROM users"), [(-1,), (1,), (2,), (2,)])
    full_report, _, filtered_report = capsys.readouterr().out.partition("older than 26")
    assert (
        "Ann" in full_report
        and "Bo" in filtered_report
        and "Ann" not in filtered_report
    )


def test_tables_are_written_in_legacy_parquet_format(spark, database):
    database.table("tags", "tags array<string>").insert_values([(["a"],)])
    (path,) = Path(database.location, "tags").glob("part-*")
    assert pq.ParquetFile(path).schema.column(0).path == "tags.bag.array"
    assert spark.conf.get("spark.sql.parquet.writeLegacyFormat") == "false"


def test_rows_persist_across_sessions_without_metastore(database, loads):
    table = jobs.users_table(database)
    table.append(loads(ANN))
    drop_table_from_catalog(table)
    jobs.users_table(database).append(loads(BO))
    assert_rows(table.select_all(), [ANN[:3], BO[:3]])


def test_reload_overwrites_only_matching_load_partition(database, loads):
    drop_table_from_catalog(
        jobs.overwrite_load_partitions(loads(ANN, ANN, (9, "Wrong", 9, 2)), database)
    )
    assert_rows(
        jobs.overwrite_load_partitions(loads(ANN_UPDATE), database).read(),
        [ANN, ANN, ANN_UPDATE],
    )


def test_merge_is_idempotent_when_old_load_is_replayed(spark, database, loads, output):
    for load_df in (loads(ANN, BO, NOBODY), loads(ANN_UPDATE), loads(ANN, BO, NOBODY)):
        users = jobs.CurrentUsersTable(database, output)
        users.merge(load_df)
        drop_table_from_catalog(users.table)
    assert_rows(jobs.CurrentUsersTable(database, output).read(), [ANN_UPDATE, BO])
    assert_rows(spark.read.parquet(users.quarantine), [NOBODY])


def test_failed_merge_leaves_table_readable(spark, database, loads, output):
    users = jobs.CurrentUsersTable(database, output)
    users.merge(loads(ANN))
    failing_df = spark.range(3).withColumns(
        {
            "name": raise_error("disk failure").cast("string"),
            "age": lit(1),
            "load_no": lit(2),
        }
    )
    with pytest.raises(Exception, match="disk failure"):
        users.merge(failing_df)
    assert_rows(users.read(), [ANN])
    users.merge(loads(BO))
    assert_rows(users.read(), [ANN, BO])


def test_create_empty_database_preserves_existing_database(spark, database, loads):
    jobs.users_table(database).append(loads(ANN))
    assert (
        jobs.users_table(create_empty_database(spark, database.name)).read().isEmpty()
    )
    assert jobs.users_table(database).read().count() == 1


def test_merge_rewrites_only_affected_buckets(database, loads, output):
    users = jobs.CurrentUsersTable(database, output, 4)
    unchanged_rows = [(n, "Cy", 1, 1) for n in range(2, 40)]
    users.merge(loads(ANN, *unchanged_rows))
    users.merge(loads(ANN_UPDATE))
    assert [
        len(list(Path(output, "versions", version).glob("bucket=*")))
        for version in "12"
    ] == [4, 1]
    assert_rows(users.read(), [ANN_UPDATE, *unchanged_rows])


def test_dropping_a_managed_table_removes_its_files(spark, database, loads):
    table = jobs.rebuild_users(loads(ANN), database)
    assert spark.catalog.getTable(table.name).tableType == "MANAGED"
    table.drop()
    assert not spark.catalog.tableExists(table.name) and not any(
        Path(database.location).iterdir()
    )


@pytest.mark.parametrize("is_in_catalog", [True, False])
def test_rebuild_archives_existing_rows(spark, database, loads, is_in_catalog):
    existing_table = jobs.users_table(database)
    existing_table.append(loads(BO))
    if not is_in_catalog:
        drop_table_from_catalog(existing_table)
    input_df = loads(ANN, (*ANN[:3], 2), NOBODY, NOBODY)
    rebuilt_table = jobs.rebuild_users(input_df, database, [(-2, "d'Arc, jr.", None)])
    assert_rows(rebuilt_table.read(), [ANN[:3], NOBODY[:3], (-2, "d'Arc, jr.", None)])
    (archive_dir,) = Path(database.location).glob("users_retired_*")
    assert_rows(spark.read.parquet(str(archive_dir)), [BO[:3]])


def test_dropped_table_rows_are_not_recovered_with_metastore(
    database, loads, monkeypatch
):
    monkeypatch.setattr("tallymill.sources.catalog.has_metastore", lambda _: True)
    table = jobs.users_table(database)
    table.append(loads(ANN))
    table.spark.sql(f"DROP TABLE {table.name}")
    assert jobs.users_table(database).read().isEmpty()
