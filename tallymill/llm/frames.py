"""DataFrame helpers shared by the operators: row identity, checkpointing and row filtering."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tallymill.scaling import broadcast_if_small
from tallymill.session import truncate_lineage
from tallymill.settings import default_settings

IDENTITY_COLUMNS = ["id", "tag"]

# Broadcasting this many document keys takes about 30 MB and avoids shuffling all the texts.
MAX_BROADCAST_DOCUMENTS = 500_000

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def identity_columns(*extra_cols: Column) -> list[Column]:
    """Return ``id`` and ``tag``, the composite key used to join results back to their documents.

    Both are non-null and depend only on the row's values, so they are stable across task retries.
    ``id`` is the ``doc_id``, with nulls sorting last; ``tag`` distinguishes texts that share an id.
    """
    return [
        coalesce(doc_id(), lit(_MAX_ID)).alias("id"),
        xxhash64(doc_id().isNull(), text_or_empty(), *extra_cols).alias("tag"),
    ]


def texts_with_identity(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the :func:`identity_columns` and the binary ``text`` of each document."""
    return docs.select(doc_id(), *identity_columns(), text_bytes())


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / 2.0**52


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared work directory and clean up its upstream shuffle files."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # A DataFrame captures this setting at creation time, so create a new one.
        return truncate_lineage(df.select("*"))


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` using ``decisions``, which holds each row's identity columns and ``kept`` flag.

    Rows with the same identity are deduplicated to at most one, chosen by a hash of the full row.
    """
    affected_keys_df = checkpoint_and_cleanup(
        decisions.groupBy(*IDENTITY_COLUMNS)
        .agg(bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay"))
        .filter(~col("all_stay"))
    )
    keyed_df = docs.select(*identity_columns(), struct("*").alias("row"))
    unaffected_df = keyed_df.join(
        broadcast_if_small(affected_keys_df, MAX_BROADCAST_DOCUMENTS),
        IDENTITY_COLUMNS,
        "left_anti",
    )
    deduplicated_df = (
        keyed_df.join(
            broadcast_if_small(affected_keys_df.filter("one_stays")),
            IDENTITY_COLUMNS,
            "left_semi",
        )
        .groupBy(*IDENTITY_COLUMNS)
        .agg(min_by("row", xxhash64(col("row").cast("string"))).alias("row"))
    )
    return unaffected_df.unionByName(deduplicated_df).select("row.*")
