"""Approximate quantiles per group from mergeable summaries, so no group is sorted in one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, percentile_approx


def with_quantiles(
    grouped: GroupedData,
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float,
    *exact_aggs: Column,
) -> DataFrame:
    """Compute ``exact_aggs`` for each group, followed by one column per named quantile.

    Each estimate is one of the group's non-null values. Its rank is off by at most
    ``rank_error`` times the non-null count.
    """
    estimates = percentile_approx(
        value_col, list(quantiles.values()), int(1 / rank_error)
    )
    summary = grouped.agg(*exact_aggs, estimates.alias("estimates"))
    quantile_cols = {
        name: col("estimates")[index] for index, name in enumerate(quantiles)
    }
    return summary.withColumns(quantile_cols).drop("estimates")
