"""Tests for live directory listings and recursive queries over filesystem snapshots."""

from __future__ import annotations

import os
import random
from datetime import datetime

import pytest

from tallymill.errors import JobError
from tallymill.operators.storage import folder_inventory
from tallymill.plans import storage as plans
from tallymill.sources.listings import list_directory, list_files
from tests.building import START, write_tables, write_text
from tests.comparing import assert_matches_sql, assert_rows


@pytest.fixture
def root(tmp_path):
    files = {"a.txt": "a", "_SUCCESS": "", "deep/er/b.txt": "bb", "deep/er/c.csv": "é"}
    for mtime, (name, line) in enumerate(files.items()):
        write_text(tmp_path / name, line)
        os.utime(tmp_path / name, (0, mtime))
    return f"file:{tmp_path}"


def test_list_directory_returns_top_level_files_and_directories(spark, root):
    listing_df = list_directory(spark, root).drop("modified_at")
    expected_entries = [("a.txt", False, 2), ("_SUCCESS", False, 1), ("deep", True, 0)]
    assert_rows(
        listing_df, [(f"{root}/{name}", *rest) for name, *rest in expected_entries]
    )


def test_list_directory_raises_on_missing_path(spark, root):
    with pytest.raises(JobError, match="nothing at"):
        list_directory(spark, f"{root}/absent")


def test_inventory_aggregates_data_files_by_directory(spark, root):
    expected = [
        (root, 2, 1, datetime(1970, 1, 1)),
        (f"{root}/deep/er", 6, 2, datetime(1970, 1, 1, 0, 0, 3)),
    ]
    assert_rows(folder_inventory(list_files(spark, root)), expected)


def test_inventory_handles_empty_files_and_special_characters_in_paths(spark, tmp_path):
    for name in ("100% [odd] näme/empty.txt", "_hidden/a.txt"):
        write_text(tmp_path / name)
    inventory_df = folder_inventory(list_files(spark, str(tmp_path))).drop(
        "last_modified"
    )
    assert_rows(inventory_df, [(f"file:{tmp_path}/100% [odd] näme", 0, 1)])


def test_list_files_filters_by_glob_pattern(spark, root):
    assert_rows(
        list_files(spark, root, "*.csv").select("path"), [(f"{root}/deep/er/c.csv",)]
    )


def _make_entry(entry_id, parent_id, is_dir=True):
    return (
        entry_id,
        parent_id,
        f"n{entry_id}",
        is_dir,
        entry_id,
        entry_id % 3 or None,
        None,
        START,
    )


def _make_nested_entries():
    return [
        _make_entry(1, None),
        *(_make_entry(n, n - 1) for n in range(2, 150)),
        _make_entry(150, 149, False),
    ]


def _make_random_entries():
    """Assign random parents to generate trees, orphans, cycles and files with children."""
    rng = random.Random(4)
    parent_ids = [None] * 8 + list(range(1, 420))
    return [
        _make_entry(n, rng.choice(parent_ids), rng.random() < 0.95)
        for n in range(1, 400)
    ]


@pytest.mark.parametrize("entries", [_make_nested_entries, _make_random_entries])
def test_hierarchy_queries_match_reference_sql(spark, tmp_path, entries):
    data_dir = write_tables(tmp_path, {"fs_entries": entries()})
    for query, reference_sql in (
        (plans.storage_recursive_listing, plans.STORAGE_RECURSIVE_LISTING_SQL),
        (plans.storage_directory_usage, plans.STORAGE_DIRECTORY_USAGE_SQL),
        (plans.storage_unreachable_entries, plans.STORAGE_UNREACHABLE_ENTRIES_SQL),
    ):
        assert_matches_sql(query(spark, data_dir), reference_sql, data_dir)
