"""Command-line interface with one subcommand per job.

The exit code is 0 on success, 1 if the job fails and 2 if the arguments are invalid.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from types import ModuleType

from pyspark.errors import PySparkException

from tallymill.cli import (
    classifier,
    messages,
    queries,
    readings,
    results,
    sales,
    storage,
    topics,
    transactions,
    users,
    words,
)
from tallymill.errors import JobError
from tallymill.session import build_session, catalog_settings

_COMMAND_MODULES = (
    words,
    sales,
    transactions,
    messages,
    readings,
    topics,
    users,
    storage,
    classifier,
    results,
    queries,
)


def build_parser(
    areas: Sequence[ModuleType] = _COMMAND_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser from the ``commands`` group of each module in ``areas``."""
    parser = argparse.ArgumentParser(
        prog="tallymill", description="Run a job on Spark."
    )
    parser.set_defaults(catalog_uri=None, warehouse_dir=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in areas:
        module.commands.add_to(subparsers)
    return parser


def main(
    argv: Sequence[str] | None = None, areas: Sequence[ModuleType] = _COMMAND_MODULES
) -> int:
    """Run one job and return its exit code. Invalid arguments exit before Spark starts."""
    args = build_parser(areas).parse_args(argv)
    settings = catalog_settings(args.catalog_uri, args.warehouse_dir)
    try:
        with build_session(f"tallymill {args.command}", settings) as spark:
            args.job(spark, args)
    except (JobError, PySparkException) as error:
        print(f"tallymill {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
