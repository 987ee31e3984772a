"""Recursive views of a file system snapshot: full paths and subtree totals.

Both use pointer doubling (Wyllie, 1979). Each directory initially points to its parent, and each
step replaces that pointer with its target's pointer. A tree of depth d takes about log2(d) joins,
each with at most one row per directory. Files, the bulk of a snapshot, are processed once.

An entry is *reachable* if a chain of directories connects it to the root. Entries under a
missing parent, under a file or in a cycle are unreachable and are reported separately.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    when,
)

from tallymill.operators.storage import child_totals
from tallymill.session import truncate_lineage

USAGE_MEASURES = ("dir_count", "file_count", "total_bytes", "stored_bytes")


def double_pointers(pointers: DataFrame, resolved: DataFrame) -> DataFrame:
    """Replace each pointer that has not yet reached the root with its ancestor's pointer."""
    pending = pointers.filter(col("ancestor_id").isNotNull())
    descendants = pending.alias("lower")
    ancestors = pending.unionByName(resolved).alias("upper")
    updated_cols = {
        "entry_id": col("lower.entry_id"),
        "ancestor_id": col("upper.ancestor_id"),
        "depth": col("upper.depth") + col("lower.depth"),
        "path": concat("upper.path", "lower.path"),
    }
    joined = descendants.join(
        ancestors, col("lower.ancestor_id") == col("upper.entry_id")
    )
    return joined.select(*(updated_cols[name].alias(name) for name in pointers.columns))


def _filter_reached_root(steps: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, steps).filter(col("ancestor_id").isNull())


def _build_ancestor_pointers(entries: DataFrame, *extra_cols: str) -> list[DataFrame]:
    """Return the directory pointers after each step; at step k they point 2^k levels up.

    A directory has a null pointer in the step where it reaches the root and is absent from later
    steps. Directories with a missing ancestor drop out of the join. Depths are contiguous, so if
    none reaches the root in a step, only cycles and their descendants remain.
    """
    pointers = entries.filter("is_dir").select(
        "entry_id",
        col("parent_id").alias("ancestor_id"),
        lit(1).alias("depth"),
        concat(lit("/"), "name").alias("path"),
    )
    pointers = pointers.select("entry_id", "ancestor_id", *extra_cols)
    steps: list[DataFrame] = []
    while True:
        steps.append(truncate_lineage(pointers))
        row_count, pending_count = (
            steps[-1].agg(count("*"), count("ancestor_id")).first()
        )
        if pending_count in (0, row_count):
            return steps
        pointers = double_pointers(steps[-1], _filter_reached_root(steps))


def recursive_listing(entries: DataFrame) -> DataFrame:
    """List every reachable entry with its full path and depth.

    Each entry is joined to its directory's path. Directories are unique by id, so adaptive query
    execution can split a skewed directory's entries across tasks.
    """
    parents = _filter_reached_root(
        _build_ancestor_pointers(entries, "depth", "path")
    ).select(col("entry_id").alias("parent_id"), "depth", "path")
    root_cols = {"depth": lit(0), "path": lit("")}
    top_level = entries.filter(col("parent_id").isNull()).withColumns(root_cols)
    return top_level.unionByName(entries.join(parents, "parent_id")).select(
        "entry_id",
        concat("path", lit("/"), "name").alias("path"),
        (col("depth") + 1).alias("depth"),
        "is_dir",
        "size_bytes",
    )


def unreachable_entries(entries: DataFrame) -> DataFrame:
    """Return entries that use space but are unreachable from the root, each with a ``reason``.

    The reason is ``missing_parent``, ``parent_is_file``, or ``cut_off`` if the parent directory is
    itself unreachable, as in a cycle.
    """
    reachable = _filter_reached_root(_build_ancestor_pointers(entries)).select(
        col("entry_id").alias("parent_id")
    )
    orphans = entries.filter(col("parent_id").isNotNull()).join(
        reachable, "parent_id", "left_anti"
    )
    parents = entries.select("entry_id", "is_dir").toDF("parent_id", "parent_is_dir")
    reason = (
        when(col("parent_is_dir").isNull(), "missing_parent")
        .when(col("parent_is_dir"), "cut_off")
        .otherwise("parent_is_file")
    )
    # Truncate lineage: Spark won't split a skewed join if the next join reuses its partitioning.
    unreachable = truncate_lineage(
        orphans.select("entry_id", "parent_id", "name", "is_dir", "size_bytes")
    )
    return unreachable.join(parents, "parent_id", "left").select(
        *unreachable.columns, reason.alias("reason")
    )


def directory_usage(entries: DataFrame) -> DataFrame:
    """Recursively total the directories, files, bytes and replicated bytes per reachable directory.

    Each directory starts with the totals of its direct children. Step k adds its totals to the
    ancestor 2^k levels up, doubling the number of levels that each total covers. The full set of
    ancestor-descendant pairs is never materialized.
    """
    steps = _build_ancestor_pointers(entries)
    file_bytes = when(col("is_dir"), 0).otherwise(col("size_bytes"))
    usage = child_totals(
        entries,
        count_if("is_dir").alias("dir_count"),
        count_if(~col("is_dir")).alias("file_count"),
        F.sum(file_bytes).alias("total_bytes"),
        F.sum(file_bytes * coalesce("replication", lit(1))).alias("stored_bytes"),
    )
    reachable = _filter_reached_root(steps).select("entry_id")
    usage = reachable.join(usage, "entry_id", "left").fillna(0, list(USAGE_MEASURES))
    for pointers in steps[:-1]:
        target_id = explode(array("entry_id", "ancestor_id")).alias("entry_id")
        propagated = usage.join(pointers, "entry_id", "left").select(
            target_id, *USAGE_MEASURES
        )
        grouped = propagated.filter(col("entry_id").isNotNull()).groupBy("entry_id")
        usage = grouped.agg(*(F.sum(name).alias(name) for name in USAGE_MEASURES))
    return usage
