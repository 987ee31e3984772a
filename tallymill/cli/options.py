"""Subcommand registration and shared CLI option groups."""

from __future__ import annotations

from argparse import Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.catalog import DEFAULT_DATABASE, Database
from tallymill.sources.result_tables import KeyedTable
from tallymill.sources.topics import START_POLICIES, Topic, open_topic
from tallymill.streaming import sinks
from tallymill.streaming.runner import StreamRun
from tallymill.streaming.sinks import Sink

Job = Callable[[SparkSession, Namespace], None]


class Option(NamedTuple):
    """Arguments for a single ``add_argument`` call."""

    name: str
    settings: dict[str, Any]


def option(name: str, description: str, **settings: Any) -> Option:
    """Define a positional argument, or a flag if the name starts with dashes."""
    if settings.get("default") is not None:
        description += " (default: %(default)s)"
    return Option(name, {"help": description, **settings})


class CommandGroup:
    """Registry of related subcommands. Function names and docstrings become CLI names and help."""

    def __init__(self) -> None:
        self._declared: list[tuple[Job, tuple[Option, ...], str | None]] = []

    def taking(
        self, *options: Option, details: str | None = None
    ) -> Callable[[Job], Job]:
        """Register the decorated function as a command. ``details`` is its verbatim help epilog."""

        def register(job: Job) -> Job:
            self._declared.append((job, options, details))
            return job

        return register

    def add_to(self, subparsers: Any) -> None:
        """Add a subparser for each registered command."""
        for job, options, details in self._declared:
            parser = subparsers.add_parser(
                job.__name__.replace("_", "-"),
                help=job.__doc__,
                description=job.__doc__,
                epilog=details,
                formatter_class=RawDescriptionHelpFormatter,
            )
            parser.set_defaults(job=job)
            for opt in options:
                parser.add_argument(opt.name, **opt.settings)


def seconds(text: str) -> timedelta:
    """Parse a duration in seconds."""
    return timedelta(seconds=float(text))


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def duration_option(name: str, description: str, default: timedelta) -> Option:
    """Define a flag that takes a duration in seconds."""
    default_seconds = f"{default.total_seconds():g}"
    return option(
        name, description, type=seconds, default=default_seconds, metavar="SECONDS"
    )


TOPIC_OPTIONS = (
    option(
        "--topic",
        "topic name or, without --broker, the folder standing in",
        required=True,
    ),
    option("--broker", "Kafka bootstrap servers, as host:port"),
    option("--group", "Kafka consumer group"),
)
CHECKPOINT_OPTIONS = (
    option(
        "--checkpoint", "shared folder that keeps position and state", required=True
    ),
    option(
        "--batch-limit", "most offsets, or files, in one batch of a backlog", type=int
    ),
)
TRIGGER_OPTIONS = (
    option("--until-caught-up", "end when the backlog is done", action="store_true"),
    duration_option("--pace", "least time from one batch to the next", timedelta(0)),
    option(
        "--state-partitions",
        "tasks that share the state; fixed by the first run",
        type=int,
    ),
)
OUTPUT_OPTION = option("--output", "folder for the result", required=True)
OUTPUT_OR_PREVIEW_OPTIONS = (
    option("--output", "folder for the result; without one a preview is printed"),
    option(
        "--rows",
        "most rows in a preview of the result, or of a batch",
        type=int,
        default=20,
    ),
)
CATALOG_OPTIONS = (
    option("--database", "catalog database", default=DEFAULT_DATABASE),
    option(
        "--catalog-uri",
        "Hive metastore, as thrift://host:port; without one, Spark's catalog",
    ),
    option("--warehouse-dir", "folder in which new databases are stored"),
)


def stream_options(start: str = "earliest") -> tuple[Option, ...]:
    """Return the options for a job that streams from a topic."""
    start_option = option(
        "--start", "where the first run begins", choices=START_POLICIES, default=start
    )
    return (*TOPIC_OPTIONS, *CHECKPOINT_OPTIONS, *TRIGGER_OPTIONS, start_option)


def topic_from_args(args: Namespace) -> Topic:
    """Open the topic specified by :data:`TOPIC_OPTIONS`."""
    return open_topic(args.topic, args.broker, args.group)


def read_topic_records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read all records from the topic specified by :data:`TOPIC_OPTIONS`."""
    return topic_from_args(args).read(spark)


def stream_run_from_args(args: Namespace) -> StreamRun:
    """Build the run configuration from :data:`CHECKPOINT_OPTIONS` and :data:`TRIGGER_OPTIONS`."""
    return StreamRun(
        args.checkpoint,
        start=getattr(args, "start", "earliest"),
        follow=not args.until_caught_up,
        pace=args.pace,
        batch_limit=args.batch_limit,
        state_partitions=args.state_partitions,
    )


def database_from_args(spark: SparkSession, args: Namespace) -> Database:
    """Return the database specified by :data:`CATALOG_OPTIONS`."""
    return Database(spark, args.database)


def parquet_or_console_sink(args: Namespace) -> Sink:
    """Return a Parquet append sink for ``--output``, or a console sink if it is unset."""
    return (
        sinks.parquet_folder(args.output) if args.output else sinks.console(args.rows)
    )


def upsert_or_console_sink(
    spark: SparkSession,
    args: Namespace,
    table_factory: Callable[[SparkSession, str], KeyedTable],
) -> Sink:
    """Return an upsert sink for the table at ``--output``, or a console sink if it is unset."""
    if args.output:
        return sinks.upsert_into(table_factory(spark, args.output))
    return sinks.console(args.rows)


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write Parquet to ``--output``, which must not exist, or show a preview if it is unset."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
