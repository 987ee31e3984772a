"""Sales reports over order lines.

Reports are computed from *totals*: rows that carry the additive :data:`MEASURES` beside any
grouping columns. An order line is a total of one order, and totals roll up to coarser totals, so
the same report serves raw orders, one shared pre-aggregation and a stored running sum.

Groups are exact texts and null is a group. A sum or mean of nothing but nulls is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    col,
    count_if,
    dayofmonth,
    desc_nulls_last,
    element_at,
    grouping_id,
    lit,
    month,
    trunc,
    try_divide,
    year,
)

from tallymill.operators.quantiles import with_quantiles
from tallymill.operators.ranking import top_n, top_n_per_group
from tallymill.operators.tallies import aggregate_to_rows

MEASURES = ("order_count", "total_quantity", "total_profit", "profit_count")
TOP_PRODUCTS = 5

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()


def line_totals(orders: DataFrame) -> DataFrame:
    """Order lines as totals of one order each. Sums of integers are exact in 64 bits."""
    return orders.withColumns(
        {
            "order_count": lit(1).cast("bigint"),
            "total_quantity": col("order_quantity"),
            "total_profit": col("profit"),
            "profit_count": col("profit").isNotNull().cast("bigint"),
        }
    )


def _summed_measures() -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in MEASURES]


def _mean_profit() -> Column:
    return try_divide("total_profit", "profit_count").alias("avg_profit_per_order")


def _best_selling_order() -> list[Column]:
    return [desc_nulls_last("total_quantity"), asc_nulls_last("product")]


def roll_up(totals: DataFrame, *groups: str | Column) -> DataFrame:
    """Totals at a coarser grain. Measures that nothing uses later are never computed or read."""
    return totals.groupBy(*groups).agg(*_summed_measures())


def profit_by_category(totals: DataFrame) -> DataFrame:
    """Total profit per category, highest first."""
    report = roll_up(totals, "category").select("category", "total_profit")
    return report.orderBy(desc_nulls_last("total_profit"))


def avg_profit_by_country(totals: DataFrame) -> DataFrame:
    """Mean profit per order line in each country, highest first."""
    report = roll_up(totals, "country").select("country", _mean_profit())
    return report.orderBy(desc_nulls_last("avg_profit_per_order"))


def top_products(totals: DataFrame, count: int = TOP_PRODUCTS) -> DataFrame:
    """The products with the most units ordered; ties go by name."""
    quantities = roll_up(totals, "product").select("product", "total_quantity")
    return top_n(quantities, _best_selling_order(), count)


def top_products_by_country(totals: DataFrame, count: int = TOP_PRODUCTS) -> DataFrame:
    """The best-selling products of every country, with their profit."""
    sold = roll_up(totals, "country", "product").drop("order_count", "profit_count")
    return top_n_per_group(sold, "country", _best_selling_order(), count)


def profit_summary(totals: DataFrame) -> DataFrame:
    """Totals as they are reported: their groups, order count, total profit and mean profit."""
    groups = [name for name in totals.columns if name not in MEASURES]
    return totals.select(*groups, "order_count", "total_profit", _mean_profit())


def monthly_profit(totals: DataFrame) -> DataFrame:
    """Each category's profit in each calendar month of the order date."""
    month_start = trunc("order_date", "month").alias("month_start")
    return profit_summary(roll_up(totals, month_start, "category"))


def profit_drilldown(totals: DataFrame) -> DataFrame:
    """Subtotals from the whole table (depth 0) down to single products (depth 3).

    The orders are first reduced to one row per product, so that the rollup multiplies those few
    rows by four and not every order.
    """
    levels = ("category", "sub_category", "product")
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    subtotals = roll_up(totals, *levels).rollup(*levels).agg(depth, *_summed_measures())
    return subtotals.select(
        "depth", *levels, "order_count", "total_quantity", "total_profit"
    )


def profit_quantiles(orders: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """The typical and the extreme profit per order line in each country."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    counted = F.count("profit").alias("profit_count")
    return with_quantiles(
        orders.groupBy("country"), "profit", quantiles, rank_error, counted
    )


def _order_rules() -> dict[str, Column]:
    """Each rule is true, false, or null where one of its columns is."""
    date = col("order_date")
    month_name = element_at(lit(MONTH_NAMES), month(date))
    agreeing_parts = (
        (col("order_day") == dayofmonth(date)).cast("int")
        + (col("order_month") == month_name).cast("int")
        + (col("order_year") == year(date)).cast("int")
    )
    return {
        "cost": col("cost") == col("order_quantity").cast("bigint") * col("unit_cost"),
        "profit": col("profit") == col("revenue").cast("bigint") - col("cost"),
        "calendar": agreeing_parts == 3,
    }


def order_checks(orders: DataFrame) -> DataFrame:
    """How many orders keep, break or cannot be held to each rule on their derived columns."""
    tallies = [
        {
            "rule_name": lit(name),
            "passed_rows": count_if(holds),
            "failed_rows": count_if(~holds),
            "unchecked_rows": count_if(holds.isNull()),
        }
        for name, holds in _order_rules().items()
    ]
    return aggregate_to_rows(orders, tallies)
