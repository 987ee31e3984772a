"""CLI commands for loading users into the warehouse."""

from __future__ import annotations

import json
from argparse import Namespace

from pyspark.sql import SparkSession

from tallymill.cli.options import (
    CATALOG_OPTIONS,
    CommandGroup,
    database_from_args,
    option,
)
from tallymill.jobs import users as jobs
from tallymill.operators.users import load_summary
from tallymill.sources.literals import create_literal_df

commands = CommandGroup()

_LOADS = option("loads", "Parquet table of id, name, age and load_no")


def user_row(text: str) -> list:
    """Parse a JSON array of id, name and age, any of which may be null."""
    row = json.loads(text)
    for value, expected_type in zip(row, (int, str, int), strict=True):
        if value is not None and type(value) is not expected_type:
            raise ValueError(text)
    return row


_ROWS = option(
    "--row", 'a literal user, such as [7, "Ann", null]', type=user_row, action="append"
)


@commands.taking(
    option("loads", "Parquet table of id, name and age", nargs="?"),
    _ROWS,
    *CATALOG_OPTIONS,
)
def users_append(spark: SparkSession, args: Namespace) -> None:
    """Append to the users table, then print the table and the users older than 26."""
    users_df = create_literal_df(spark, args.row or [], jobs.USER_SCHEMA)
    if args.loads:
        users_df = (
            spark.read.parquet(args.loads).select(users_df.columns).union(users_df)
        )
    jobs.append_and_report(users_df, database_from_args(spark, args))


@commands.taking(_LOADS, _ROWS, *CATALOG_OPTIONS)
def users_rebuild(spark: SparkSession, args: Namespace) -> None:
    """Back up the users table and replace it with a deduplicated managed table."""
    loads = spark.read.parquet(args.loads)
    jobs.rebuild_users(
        loads, database_from_args(spark, args), args.row or []
    ).select_all().show()


@commands.taking(_LOADS, *CATALOG_OPTIONS)
def users_reload(spark: SparkSession, args: Namespace) -> None:
    """Load users idempotently by overwriting each load's partition."""
    table = jobs.overwrite_load_partitions(
        spark.read.parquet(args.loads), database_from_args(spark, args)
    )
    load_summary(table.read()).orderBy("load_no", ascending=False).show()


@commands.taking(
    _LOADS,
    option("folder", "folder for table versions and quarantine"),
    option(
        "--buckets",
        "partitions by id; fixed by the first run",
        type=int,
        default=jobs.BUCKETS,
    ),
    *CATALOG_OPTIONS,
)
def users_merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert loads into a table with one current row per user."""
    users_table = jobs.CurrentUsersTable(
        database_from_args(spark, args), args.folder, args.buckets
    )
    users_table.merge(spark.read.parquet(args.loads))
