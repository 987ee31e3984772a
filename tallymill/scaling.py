"""Helpers for size-checked broadcasts, scoped caching and concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tallymill.session import truncate_lineage

MAX_BROADCAST_ROWS = 100_000

Result = TypeVar("Result")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join up to ``max_rows``, else a sort-merge join. Assumes narrow rows."""
    checkpoint_df = truncate_lineage(df)
    return (
        broadcast(checkpoint_df)
        if checkpoint_df.count() <= max_rows
        else checkpoint_df.hint("merge")
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory, spilling to disk, for the duration of a ``with`` block.

    Lineage is preserved, so cached partitions are recomputed if an executor is lost.
    """
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run a few independent steps concurrently on shared executors and return their results.

    Their Spark jobs inherit the caller's job group. A failure is raised after all steps finish.
    """
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
