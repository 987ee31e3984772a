"""Load ``user_loads`` into the warehouse. Each query starts from an empty database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import users as jobs
from tallymill.operators.users import find_duplicate_users
from tallymill.session import new_work_path
from tallymill.sources.catalog import DEFAULT_DATABASE, create_empty_database
from tallymill.sources.tables import read_table


def _read_user_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_loads")


def warehouse_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all source rows to ``demo_db.users`` and return the users older than 26."""
    original_database = spark.catalog.currentDatabase()
    database = create_empty_database(spark, DEFAULT_DATABASE)
    try:
        return jobs.append_and_report(_read_user_loads(spark, data_dir), database)
    finally:
        spark.catalog.setCurrentDatabase(original_database)


OLDER_USERS_SQL = "SELECT id, name, age FROM user_loads WHERE age > 26"


def warehouse_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load batch into the current users table and return its contents."""
    users_table = jobs.CurrentUsersTable(
        create_empty_database(spark, "people"), new_work_path(spark, "users")
    )
    for batch in jobs.deliveries(_read_user_loads(spark, data_dir)):
        users_table.merge(batch)
    return users_table.read()


CURRENT_USERS_SQL = """
SELECT id, name, age, load_no FROM user_loads WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY load_no DESC, age DESC NULLS LAST, name DESC NULLS LAST) = 1
"""


def warehouse_users_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate user IDs and report whether their rows are identical or conflicting."""
    return find_duplicate_users(_read_user_loads(spark, data_dir))


DUPLICATE_USERS_SQL = """
SELECT id, count(*) AS row_count, count(DISTINCT {'name': name, 'age': age}) AS version_count,
       min(load_no) AS first_load, max(load_no) AS last_load
FROM user_loads WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""
