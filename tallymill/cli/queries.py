"""CLI command for running predefined queries."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill import plans
from tallymill.cli.options import (
    OUTPUT_OR_PREVIEW_OPTIONS,
    CommandGroup,
    option,
    write_or_show,
)

commands = CommandGroup()


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public functions in :mod:`tallymill.plans` returning a DataFrame, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module.name
        and function.__annotations__.get("return") == "DataFrame"
        and not name.startswith("_")
    }


_QUERIES = discover_queries()


@commands.taking(
    option("name", "one of the queries below", choices=_QUERIES, metavar="name"),
    option("data_dir", "folder of the Parquet tables"),
    *OUTPUT_OR_PREVIEW_OPTIONS,
    details="\n".join(
        f"{name}\n    {inspect.getdoc(query).splitlines()[0]}"
        for name, query in _QUERIES.items()
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a directory of tables."""
    write_or_show(_QUERIES[args.name](spark, args.data_dir), args)
