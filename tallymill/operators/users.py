"""Operators for warehouse user loads with the columns id, name, age and load_no."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct

from tallymill.scaling import broadcast_if_small

AGE_LIMIT = 26


def filter_older_than(users: DataFrame, age_limit: int = AGE_LIMIT) -> DataFrame:
    """Return the rows with a non-null age above the limit."""
    return users.filter(col("age") > age_limit)


def _drop_null_ids(users: DataFrame) -> DataFrame:
    return users.filter(col("id").isNotNull())


def current_users(loads: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the latest load and breaking ties by greatest age, then name.

    Using a max aggregate collapses any number of duplicates before the shuffle. The result is
    unaffected by reordered or replayed loads.
    """
    latest_record = F.max(struct("load_no", "age", "name")).alias("winner")
    deduped = _drop_null_ids(loads).groupBy("id").agg(latest_record)
    return deduped.select("id", "winner.name", "winner.age", "winner.load_no")


def merge_users(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing``, resolving conflicts with :func:`current_users`.

    Both inputs must be unique by id. If ``updates`` is small, only the existing rows with
    matching ids are shuffled.
    """
    update_ids = broadcast_if_small(updates.select("id"))
    candidates = existing.join(update_ids, "id", "left_semi").unionByName(updates)
    return existing.join(update_ids, "id", "left_anti").unionByName(
        current_users(candidates)
    )


def find_duplicate_users(loads: DataFrame) -> DataFrame:
    """Find ids with multiple rows. A ``version_count`` of 1 means all share one name and age."""
    versions = _drop_null_ids(loads).groupBy("id", "name", "age")
    version_stats = versions.agg(
        count("*").alias("row_count"),
        F.min("load_no").alias("first_load"),
        F.max("load_no").alias("last_load"),
    )
    user_stats = version_stats.groupBy("id").agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("version_count"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )
    return user_stats.filter(col("row_count") > 1)


def load_summary(loads: DataFrame, age_limit: int = AGE_LIMIT) -> DataFrame:
    """Count rows, distinct users and rows above the age limit in each load."""
    return loads.groupBy("load_no").agg(
        count("*").alias("row_count"),
        count_distinct("id").alias("user_count"),
        count_if(col("age") > age_limit).alias("older_rows"),
    )
