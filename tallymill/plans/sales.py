"""Reports on ``retail_orders``, plus ingestion and schema inference for ``retail_csv_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.sales import load_order_lines, write_orders
from tallymill.operators import sales
from tallymill.operators.csv_lines import infer_field_types
from tallymill.plans import sql_parts as sql
from tallymill.session import new_work_path
from tallymill.sources.catalog import create_empty_database
from tallymill.sources.order_files import (
    ORDER_FIELDS,
    export_orders,
    read_exported_orders,
)
from tallymill.sources.tables import read_table


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_orders")


def _read_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.line_totals(_read_orders(spark, data_dir))


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_csv_lines")


def profit_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total profit per product category, highest first."""
    return sales.profit_by_category(_read_line_totals(spark, data_dir))


PROFIT_BY_CATEGORY_SQL = """
SELECT category, sum(profit)::BIGINT AS total_profit
FROM retail_orders GROUP BY category ORDER BY total_profit DESC NULLS LAST
"""


def avg_profit_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average profit per order line for each country, highest first."""
    return sales.avg_profit_by_country(_read_line_totals(spark, data_dir))


AVG_PROFIT_BY_COUNTRY_SQL = """
SELECT country, avg(profit) AS avg_profit_per_order
FROM retail_orders GROUP BY country ORDER BY avg_profit_per_order DESC NULLS LAST
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by quantity ordered."""
    return sales.top_products(_read_line_totals(spark, data_dir))


TOP_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY total_quantity DESC NULLS LAST, product NULLS LAST)::INT
    AS place, *
FROM (SELECT product, sum(order_quantity)::BIGINT AS total_quantity FROM retail_orders GROUP BY 1)
QUALIFY place <= 5
"""


def retail_top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top five products by quantity ordered, with their total profit."""
    return sales.top_products_by_country(_read_line_totals(spark, data_dir))


RETAIL_TOP_PRODUCTS_BY_COUNTRY_SQL = """
SELECT country,
       row_number() OVER (
           PARTITION BY country ORDER BY sum(order_quantity) DESC NULLS LAST, product NULLS LAST
       )::INT AS place,
       product, sum(order_quantity)::BIGINT AS total_quantity, sum(profit)::BIGINT AS total_profit
FROM retail_orders GROUP BY country, product QUALIFY place <= 5
"""


def retail_profit_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up profit by category, sub-category and product, including a grand total."""
    return sales.profit_drilldown(_read_line_totals(spark, data_dir))


RETAIL_PROFIT_DRILLDOWN_SQL = """
SELECT (3 - grouping(category) - grouping(sub_category) - grouping(product))::INT AS depth,
       category, sub_category, product, count(*) AS order_count,
       sum(order_quantity)::BIGINT AS total_quantity, sum(profit)::BIGINT AS total_profit
FROM retail_orders GROUP BY ROLLUP (category, sub_category, product) HAVING count(*) > 0
"""


def retail_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of profit per order line for each country."""
    return sales.profit_quantiles(_read_orders(spark, data_dir))


def retail_order_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate cost, profit and date parts against their source columns and count the results."""
    return sales.order_checks(_read_orders(spark, data_dir))


RETAIL_ORDER_CHECKS_SQL = """
WITH verdicts AS (
    SELECT 'cost' AS rule_name, cost = order_quantity::BIGINT * unit_cost AS holds
    FROM retail_orders
    UNION ALL SELECT 'profit', profit = revenue::BIGINT - cost FROM retail_orders
    UNION ALL SELECT 'calendar', order_day || '/' || order_month || '/' || order_year
        = day(order_date) || '/' || monthname(order_date) || '/' || year(order_date)
    FROM retail_orders
)
SELECT rules.rule_name,
       count(*) FILTER (holds) AS passed_rows,
       count(*) FILTER (NOT holds) AS failed_rows,
       count(verdicts.rule_name) - count(holds) AS unchecked_rows
FROM (VALUES ('cost'), ('profit'), ('calendar')) rules(rule_name)
LEFT JOIN verdicts ON rules.rule_name = verdicts.rule_name GROUP BY rules.rule_name
"""


def retail_warehouse_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders to a warehouse table and query it for monthly profit per category."""
    table = write_orders(
        _read_orders(spark, data_dir), create_empty_database(spark, "retail")
    )
    return sales.monthly_profit(sales.line_totals(table.select_all()))


RETAIL_WAREHOUSE_MONTHLY_SQL = """
SELECT date_trunc('month', order_date)::DATE AS month_start, category, count(*) AS order_count,
       sum(profit)::BIGINT AS total_profit, avg(profit) AS avg_profit_per_order
FROM retail_orders GROUP BY ALL
"""


def retail_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all orders to CSV files and read them back."""
    export_dir = new_work_path(spark, "order-export")
    export_orders(read_table(spark, data_dir, "retail_orders"), export_dir)
    return read_exported_orders(spark, export_dir)


RETAIL_CSV_EXPORT_SQL = "SELECT * REPLACE ({}) FROM retail_orders".format(
    ", ".join(
        f"nullif({field.column}, '') AS {field.column}"
        for field in ORDER_FIELDS
        if field.data_type == "string"
    )
)


def retail_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV exports into a typed table, quarantine invalid lines and return each line's status."""
    result = load_order_lines(
        _read_csv_lines(spark, data_dir), new_work_path(spark, "order-load")
    )
    return result.accepted.unionByName(
        result.rejected.drop("line"), allowMissingColumns=True
    )


_FIELDS_SQL = f"""
SELECT file_id, line_no, {sql.csv_fields('line')} AS f FROM retail_csv_lines
WHERE line_no = 1 OR trim(line, ' ') <> ''
"""

_TYPED_FIELDS_SQL = ", ".join(
    f"CASE WHEN status = 'ok' THEN try_cast(f[{index}] AS {field.data_type}) END AS {field.column}"
    for index, field in enumerate(ORDER_FIELDS, start=1)
)

RETAIL_CSV_LOAD_SQL = f"""
SELECT file_id, line_no, status, {_TYPED_FIELDS_SQL}
FROM (
    SELECT *, CASE
        WHEN len(f) <> 18 THEN 'bad_shape'
        WHEN length(f[1]) <> 10 OR f[1] < '0001'
            OR f[1] IS DISTINCT FROM try_cast(f[1] AS DATE)::VARCHAR THEN 'bad_date'
        WHEN len(list_filter(
            list_select(f, [2, 4, 5, 13, 14, 15, 16, 17, 18]),
            lambda n: n IS NOT NULL AND {sql.parse_integer('n')} IS NULL)) > 0 THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM ({_FIELDS_SQL}) WHERE line_no <> 1
)
"""


def retail_csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV export to detect schema drift."""
    return infer_field_types(_read_csv_lines(spark, data_dir))


RETAIL_CSV_INFER_TYPES_SQL = f"""
WITH cells AS (
    SELECT file_id, line_no, generate_subscripts(f, 1)::INT AS field_no, unnest(f) AS cell
    FROM ({_FIELDS_SQL})
), kinds AS (
    SELECT file_id, field_no, count(*) AS n, CASE
        WHEN count({sql.parse_integer('cell')}) = n THEN 'int'
        WHEN count({sql.parse_integer('cell', 'BIGINT')}) = n THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '{sql.DECIMAL}')) THEN 'double' END AS kind
    FROM cells WHERE line_no <> 1 AND cell IS NOT NULL GROUP BY file_id, field_no
)
SELECT file_id, field_no, coalesce(cell, '') AS field_name,
       coalesce(kind, 'string') AS inferred_type, coalesce(n, 0) AS value_count
FROM cells LEFT JOIN kinds USING (file_id, field_no) WHERE line_no = 1
"""
