"""CLI commands for listing a file system."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tallymill.cli.options import (
    OUTPUT_OR_PREVIEW_OPTIONS,
    CommandGroup,
    option,
    write_or_show,
)
from tallymill.operators.storage import folder_inventory, root_listing
from tallymill.sources.listings import list_directory, list_files

commands = CommandGroup()


@commands.taking(
    option("address", "live file system, such as hdfs://host:9000/"),
    option(
        "--snapshot",
        "the address is a Parquet snapshot of a file system",
        action="store_true",
    ),
)
def list_root(spark: SparkSession, args: Namespace) -> None:
    """Print the path of each file and directory directly under the root."""
    if args.snapshot:
        listing = root_listing(spark.read.parquet(args.address))
    else:
        listing = list_directory(spark, args.address)
    for entry in listing.select("path").orderBy("path").toLocalIterator():
        print(entry.path)


@commands.taking(
    option("root", "folder to list, at all depths"),
    option("--pattern", "glob that file names must fit", default="*"),
    *OUTPUT_OR_PREVIEW_OPTIONS,
)
def inventory(spark: SparkSession, args: Namespace) -> None:
    """Report the count and size of data files per directory, recursively."""
    write_or_show(folder_inventory(list_files(spark, args.root, args.pattern)), args)
