"""Directory listings and disk usage reports for the ``fs_entries`` file system snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import storage, tree
from tallymill.sources.tables import read_table


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fs_entries")


def storage_root_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files and directories directly under the root."""
    return storage.root_listing(_read_entries(spark, data_dir))


STORAGE_ROOT_LISTING_SQL = """
SELECT entry_id, '/' || name AS path, is_dir, size_bytes,
       make_timestamp(epoch_us(modified_at)) AS modified_at
FROM fs_entries WHERE parent_id IS NULL
"""


def storage_directory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each directory's direct children to identify large, empty or stale directories."""
    return storage.directory_summary(_read_entries(spark, data_dir))


STORAGE_DIRECTORY_SUMMARY_SQL = """
SELECT dir.entry_id, dir.name,
       count(*) FILTER (child.is_dir) AS dir_count,
       count(*) FILTER (NOT child.is_dir) AS file_count,
       coalesce(sum(child.size_bytes) FILTER (NOT child.is_dir), 0)::BIGINT AS file_bytes,
       make_timestamp(epoch_us(max(child.modified_at))) AS last_modified
FROM fs_entries dir LEFT JOIN fs_entries child ON child.parent_id = dir.entry_id
WHERE dir.is_dir GROUP BY ALL
"""


def storage_output_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each Parquet output directory as unfinished, empty or ready."""
    return storage.output_check(_read_entries(spark, data_dir))


STORAGE_OUTPUT_CHECK_SQL = """
SELECT dir.entry_id, dir.name,
       count(*) FILTER (left(child.name, 1) NOT IN ('_', '.')) AS data_files,
       coalesce(sum(child.size_bytes) FILTER (left(child.name, 1) NOT IN ('_', '.')), 0)::BIGINT
           AS data_bytes,
       CASE WHEN count(*) FILTER (child.name = '_SUCCESS') = 0 THEN 'unfinished'
            WHEN data_bytes = 0 THEN 'empty' ELSE 'ready' END AS status
FROM fs_entries dir
LEFT JOIN fs_entries child ON child.parent_id = dir.entry_id AND NOT child.is_dir
WHERE dir.is_dir AND ends_with(dir.name, '.parquet') GROUP BY dir.entry_id, dir.name
"""

_WALK_SQL = """
WITH RECURSIVE walk AS (
    SELECT *, '/' || name AS path, []::BIGINT[] AS ancestors FROM fs_entries WHERE parent_id IS NULL
    UNION ALL
    SELECT child.*, walk.path || '/' || child.name, list_append(walk.ancestors, walk.entry_id)
    FROM walk JOIN fs_entries child ON child.parent_id = walk.entry_id WHERE walk.is_dir
)
"""


def storage_recursive_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all entries reachable from the root, with their full paths."""
    return tree.recursive_listing(_read_entries(spark, data_dir))


STORAGE_RECURSIVE_LISTING_SQL = f"""{_WALK_SQL}
SELECT entry_id, path, (len(ancestors) + 1)::INT AS depth, is_dir, size_bytes FROM walk
"""


def storage_directory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recursive subdirectory, file and byte totals for each reachable directory."""
    return tree.directory_usage(_read_entries(spark, data_dir))


STORAGE_DIRECTORY_USAGE_SQL = f"""{_WALK_SQL}
SELECT dir.entry_id,
       count(*) FILTER (below.is_dir) AS dir_count,
       count(*) FILTER (NOT below.is_dir) AS file_count,
       coalesce(sum(below.size_bytes) FILTER (NOT below.is_dir), 0)::BIGINT AS total_bytes,
       coalesce(sum(below.size_bytes * coalesce(below.replication, 1))
           FILTER (NOT below.is_dir), 0)::BIGINT AS stored_bytes
FROM walk dir
LEFT JOIN (SELECT *, unnest(ancestors) AS above FROM walk) below ON below.above = dir.entry_id
WHERE dir.is_dir GROUP BY ALL
"""


def storage_unreachable_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries that are unreachable from the root, with the reason for each."""
    return tree.unreachable_entries(_read_entries(spark, data_dir))


STORAGE_UNREACHABLE_ENTRIES_SQL = f"""{_WALK_SQL}
SELECT lost.entry_id, lost.parent_id, lost.name, lost.is_dir, lost.size_bytes,
       CASE parent.is_dir WHEN true THEN 'cut_off' WHEN false THEN 'parent_is_file'
           ELSE 'missing_parent' END AS reason
FROM fs_entries lost LEFT JOIN fs_entries parent ON lost.parent_id = parent.entry_id
WHERE lost.entry_id NOT IN (SELECT entry_id FROM walk)
"""
