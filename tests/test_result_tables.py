"""Tests for result table upserts, batch replays and write failures."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from tallymill.errors import JobError
from tallymill.settings import scoped_settings
from tallymill.sources.literals import create_literal_df
from tallymill.sources.partitioned import BatchLog
from tallymill.sources.result_tables import (
    RETENTION_SETTING,
    KeyedTable,
    SnapshotTable,
    RunningTotalsTable,
)
from tests.comparing import assert_rows

SCHEMA = "name string, total bigint"


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, pairs, SCHEMA).coalesce(1)


def test_upsert_matches_dict_update_semantics(spark, rows, output, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MERGE_FACTOR", 2)
    rng, expected = random.Random(5), {}
    for batch_no in range(1, 10):
        table = KeyedTable(spark, output, SCHEMA, ["name"])
        updates = {
            name: rng.choice([batch_no, None])
            for name in rng.sample([*"abcd", None], 2)
        }
        table.upsert(rows(*updates.items()))
        expected |= updates
        assert_rows(table.read(), expected.items())
        assert len(table.current_folders()) == batch_no.bit_count()


def test_replacing_upsert_table_drops_existing_keys(spark, rows, output):
    table = KeyedTable(spark, output, SCHEMA, ["name"])
    assert table.read().isEmpty()
    table.upsert(rows(("a", 1)))
    table.replace(rows(("b", 2)))
    table.upsert(rows(("c", 3)))
    assert_rows(table.read(), [("b", 2), ("c", 3)])


def test_failed_write_is_not_visible_to_readers(spark, rows, output):
    table = SnapshotTable(spark, output, SCHEMA)
    table.replace(rows(("a", 1)))
    failing_col = (
        when(col("id") > 0, raise_error("disk full")).otherwise("b").alias("name")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(spark.range(2).select(failing_col, col("id").alias("total")))
    assert_rows(table.read(), [("a", 1)])


def test_readers_have_snapshot_isolation(spark, rows, output):
    table = SnapshotTable(spark, output, SCHEMA)
    table.replace(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("total", col("total") + 1))
    assert_rows(snapshot_df, [("a", 1)])
    assert_rows(table.read(), [("a", 2)])


def test_writer_deletes_only_its_own_expired_versions(spark, rows, output):
    previous_run_dir = SnapshotTable(spark, output, SCHEMA).replace(rows(("a", 0)))
    table = SnapshotTable(spark, output, SCHEMA)
    version_dirs = [
        previous_run_dir,
        *(table.replace(rows(("a", total))) for total in range(2)),
    ]
    assert all(Path(version_dir).exists() for version_dir in version_dirs)
    with scoped_settings(spark, {RETENTION_SETTING: "0"}):
        version_dirs.append(table.replace(rows(("a", 2))))
    assert [Path(version_dir).exists() for version_dir in version_dirs] == [
        True,
        False,
        False,
        True,
    ]


def test_running_totals_apply_each_batch_once_and_compact_deltas(
    spark, rows, output, monkeypatch
):
    monkeypatch.setattr(RunningTotalsTable, "MERGE_FACTOR", 2)
    table = RunningTotalsTable(spark, output, SCHEMA, ["name"])
    for batch_id in (0, 1, 1, 2, 3, 3):
        table.add(rows(("a", 1), (None, batch_id)), batch_id)
    assert_rows(table.read(), [("a", 4), (None, 6)])
    assert len(table.current_folders()) == 1
    with pytest.raises(JobError, match="another checkpoint"):
        table.add(rows(("a", 1)), 0)


def test_replayed_batch_is_logged_once(spark, rows, output):
    assert BatchLog(spark, output, SCHEMA).read().isEmpty()
    for batch_id in (0, 1, 1):
        BatchLog(spark, output, SCHEMA).append(rows(("a", 1)), batch_id)
    assert_rows(BatchLog(spark, output, SCHEMA).read(), [("a", 1), ("a", 1)])
    assert_rows(spark.read.parquet(output), [("a", 1, 0), ("a", 1, 1)])


def test_table_path_can_contain_glob_characters(spark, rows, output):
    table = SnapshotTable(spark, f"{output} [2025] {{new}}", SCHEMA)
    table.replace(rows(("a", 1)))
    assert_rows(table.read(), [("a", 1)])
