"""Top-N rows of a table or of each group, with the rank in a ``place`` column.

The sort order must break all ties, otherwise ranks depend on the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows. Each task keeps a local top N; only the final rows are ranked."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group.

    Spark applies the limit both before and after the shuffle, so even a skewed group
    shuffles only ``n`` rows per task.
    """
    rank = (
        row_number()
        .over(Window.partitionBy(group_col).orderBy(*order_by))
        .alias("place")
    )
    other_cols = [name for name in df.columns if name != group_col]
    return df.select(group_col, rank, *other_cols).filter(col("place") <= n)
