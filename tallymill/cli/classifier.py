"""CLI commands for the text classifier."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tallymill.cli.options import CommandGroup, option
from tallymill.jobs import classifier as jobs
from tallymill.operators.classifier import TrainingConfig

commands = CommandGroup()

_LABELED = option("texts", "Parquet table of id, text, label and subset")
_MODEL = option("model", "folder of the saved model")


@commands.taking(
    _LABELED,
    _MODEL,
    option(
        "--buckets",
        "number of hashed features",
        type=int,
        default=TrainingConfig.buckets,
    ),
    option(
        "--l2",
        "strength of the penalty on weights",
        type=float,
        default=TrainingConfig.l2,
    ),
    option(
        "--iterations",
        "most iterations of training",
        type=int,
        default=TrainingConfig.iterations,
    ),
)
def train_classifier(spark: SparkSession, args: Namespace) -> None:
    """Train and save the classifier, and print its accuracy and first test predictions."""
    config = TrainingConfig(args.buckets, args.l2, args.iterations)
    jobs.train_and_test(spark.read.parquet(args.texts), args.model, config).show(
        truncate=False
    )


@commands.taking(_LABELED, _MODEL)
def tune_classifier(spark: SparkSession, args: Namespace) -> None:
    """Tune the bucket count and L2 penalty by cross-validation, and save the best model."""
    jobs.tune_and_save(spark.read.parquet(args.texts), args.model).show()


@commands.taking(
    option("texts", "Parquet table with a text column"),
    _MODEL,
    option("output", "Parquet folder for the scores"),
)
def score_texts(spark: SparkSession, args: Namespace) -> None:
    """Score texts with a saved classifier, overwriting existing scores."""
    jobs.score(spark.read.parquet(args.texts), args.model, args.output)
