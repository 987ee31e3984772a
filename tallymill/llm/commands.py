"""CLI commands, one per operator. Each reads a Parquet table of documents and writes a new table."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tallymill.cli.options import CommandGroup, option
from tallymill.llm import quality
from tallymill.llm.byte_bpe import decode, encode, load_vocabulary
from tallymill.llm.exact_duplicates import drop_exact_duplicates
from tallymill.llm.fingerprints import WIDTH, compare_snapshots, fingerprint_documents
from tallymill.llm.languages import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tallymill.llm.mixing import MixConfig, mix_documents, named_weights
from tallymill.llm.near_duplicates import drop_near_duplicates
from tallymill.llm.near_links import SimilarityConfig
from tallymill.llm.repeated_passages import remove_repeated_passages
from tallymill.llm.sharding import ShardTree, write_shards
from tallymill.llm.suffix_index import remove_repeated_bytes
from tallymill.sources import filesystem

Model = TypeVar("Model", quality.QualityModel, LanguageModel)

commands = CommandGroup()

_OUTPUT = option("output", "new folder for the result")
_PATHS = option("documents", "Parquet table with doc_id and text"), _OUTPUT
_TABLE_WIDTH = option("--width", "cells in a row of a table", type=int, default=WIDTH)
_MODEL = option(
    "--model", "folder of a saved model; if it is absent, the new one is saved there"
)
_VOCABULARY = option(
    "vocabulary", "file of tokens and their ranks, in the .tiktoken format"
)


def _read_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.parquet(args.documents)


def _load_or_fit_model(
    spark: SparkSession, path: str | None, kind: type[Model], fit: Callable[[], Model]
) -> Model:
    if path and filesystem.exists(spark, path):
        return kind.load(spark, path)
    model = fit()
    if path:
        model.save(spark, path)
    return model


def source_weight(text: str) -> tuple[str, float]:
    """Parse a ``name=weight`` argument into a source name and its weight."""
    name, weight = text.rsplit("=", 1)
    return name, float(weight)


@commands.taking(
    *_PATHS,
    option(
        "--threshold", "least score that stays", type=float, default=quality.THRESHOLD
    ),
    option(
        "--sample-size", "most texts to fit on", type=int, default=quality.SAMPLE_SIZE
    ),
    _MODEL,
)
def filter_quality(spark: SparkSession, args: Namespace) -> None:
    """Filter out low-quality documents using a classifier trained on heuristic labels."""
    docs = _read_documents(spark, args)
    fit = partial(quality.fit_quality_model, docs, args.sample_size)
    model = _load_or_fit_model(spark, args.model, quality.QualityModel, fit)
    quality.drop_low_quality(docs, model, args.threshold).write.parquet(args.output)


@commands.taking(*_PATHS)
def drop_copies(spark: SparkSession, args: Namespace) -> None:
    """Drop exact duplicates, keeping one document per distinct text."""
    drop_exact_duplicates(_read_documents(spark, args)).write.parquet(args.output)


@commands.taking(
    *_PATHS,
    option(
        "--shingle-words",
        "words in a shingle",
        type=int,
        default=SimilarityConfig.shingle_words,
    ),
    option(
        "--percent",
        "least share of common shingles",
        type=int,
        default=SimilarityConfig.percent,
    ),
    option(
        "--band-width",
        "lower it with --percent",
        type=int,
        default=SimilarityConfig.band_width,
    ),
)
def drop_near_copies(spark: SparkSession, args: Namespace) -> None:
    """Drop near-duplicates, keeping one document per cluster."""
    config = SimilarityConfig(
        args.shingle_words, args.percent, band_width=args.band_width
    )
    print(
        f"A pair on the threshold is missed with a chance of {config.miss_rate():.1e}."
    )
    drop_near_duplicates(_read_documents(spark, args), config).write.parquet(
        args.output
    )


@commands.taking(
    *_PATHS, option("--words", "length of a passage", type=int, default=50)
)
def cut_passages(spark: SparkSession, args: Namespace) -> None:
    """Remove all occurrences of repeated passages."""
    remove_repeated_passages(_read_documents(spark, args), args.words).write.parquet(
        args.output
    )


@commands.taking(
    *_PATHS, option("--bytes", "length of a string", type=int, default=100)
)
def cut_strings(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate repeated byte strings, keeping the first occurrence."""
    remove_repeated_bytes(_read_documents(spark, args), args.bytes).write.parquet(
        args.output
    )


@commands.taking(
    *_PATHS, option("--labelled", "table to learn from, if not the documents"), _MODEL
)
def name_languages(spark: SparkSession, args: Namespace) -> None:
    """Identify each document's language using a model trained on the lang column."""
    fit = partial(
        fit_language_model, spark.read.parquet(args.labelled or args.documents)
    )
    model = _load_or_fit_model(spark, args.model, LanguageModel, fit)
    identify_languages(_read_documents(spark, args), model).write.parquet(args.output)


@commands.taking(*_PATHS, _TABLE_WIDTH)
def fingerprint(spark: SparkSession, args: Namespace) -> None:
    """Compute a fingerprint of each document's paragraphs."""
    fingerprint_documents(_read_documents(spark, args), args.width).write.parquet(
        args.output
    )


@commands.taking(
    *_PATHS, option("earlier", "earlier version of the table"), _TABLE_WIDTH
)
def list_changes(spark: SparkSession, args: Namespace) -> None:
    """Report the paragraphs added to and removed from each document since an earlier snapshot."""
    old_df = spark.read.parquet(args.earlier)
    compare_snapshots(old_df, _read_documents(spark, args), args.width).write.parquet(
        args.output
    )


@commands.taking(
    *_PATHS,
    option(
        "weights",
        "as source=weight; others are left out",
        type=source_weight,
        nargs="+",
    ),
    option(
        "--budget",
        "words of the mix for each of the corpus",
        type=float,
        default=MixConfig.budget,
    ),
    option(
        "--max-epochs",
        "most copies of a document",
        type=int,
        default=MixConfig.max_epochs,
    ),
    option(
        "--seed", "decides which documents are taken", type=int, default=MixConfig.seed
    ),
)
def mix(spark: SparkSession, args: Namespace) -> None:
    """Upsample and downsample documents so each source's share of words matches its weight."""
    config = MixConfig(
        named_weights(dict(args.weights)), args.budget, args.max_epochs, args.seed
    )
    mix_documents(_read_documents(spark, args), config).write.parquet(args.output)


@commands.taking(
    *_PATHS, option("tree", "regions, their racks, their shards", type=int, nargs=3)
)
def shard(spark: SparkSession, args: Namespace) -> None:
    """Shard documents by id and write each shard to its own subdirectory."""
    write_shards(
        _read_documents(spark, args), ShardTree.regular(*args.tree), args.output
    )


@commands.taking(
    *_PATHS,
    _VOCABULARY,
    option(
        "--packed", "store ids as 32-bit binary instead of arrays", action="store_true"
    ),
)
def tokenize(spark: SparkSession, args: Namespace) -> None:
    """Encode each text as byte-level BPE ids."""
    vocabulary = load_vocabulary(spark, args.vocabulary)
    encode(_read_documents(spark, args), vocabulary, args.packed).write.parquet(
        args.output
    )


@commands.taking(option("tokens", "table that tokenize wrote"), _OUTPUT, _VOCABULARY)
def detokenize(spark: SparkSession, args: Namespace) -> None:
    """Decode packed or unpacked byte-level BPE ids back to text."""
    decoded_df = decode(
        spark.read.parquet(args.tokens), load_vocabulary(spark, args.vocabulary)
    )
    decoded_df.selectExpr("doc_id", "CAST(decoded AS STRING) AS text").write.parquet(
        args.output
    )
