"""Compute several sets of global aggregates in one pass, without duplicating rows per set."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def aggregate_to_rows(
    df: DataFrame, agg_sets: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per mapping of column names to aggregates, even if ``df`` is empty."""
    rows = [
        struct(*(expr.alias(name) for name, expr in aggs.items())) for aggs in agg_sets
    ]
    return df.agg(array(*rows).alias("rows")).select(inline("rows"))
