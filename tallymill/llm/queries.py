"""Predefined queries over the ``documents`` table, each returning one compact row per document.

Every query takes ``(spark, data_dir)``. Where an operator outputs text or a list of IDs, the query
returns its digest. The ``*_SQL`` constants are brute-force reference implementations in DuckDB SQL;
the library never runs them, and the tests compare each query against its reference.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2

from tallymill.errors import JobError
from tallymill.llm.byte_bpe import Vocabulary, load_vocabulary, encode_and_decode
from tallymill.llm.exact_duplicates import exact_duplicate_groups
from tallymill.llm.frames import doc_id, checkpoint_and_cleanup, text_bytes
from tallymill.llm.languages import fit_language_model, identify_languages
from tallymill.llm.mixing import MixConfig, plan_mix, cyclic_weights
from tallymill.llm.near_duplicates import near_duplicate_groups
from tallymill.llm.near_links import SimilarityConfig
from tallymill.llm.quality import score_quality
from tallymill.llm.repeated_passages import remove_repeated_passages
from tallymill.llm.sharding import ShardTree, assign_shards
from tallymill.llm.suffix_index import remove_repeated_bytes
from tallymill.sources.tables import table_path

SHARDS = ShardTree.regular(regions=2, racks_per_region=4, shards_per_rack=5)
SOURCE_MIX = MixConfig(cyclic_weights((5, 2, 1)), budget=1.0, max_epochs=3)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

_RECORD_HEADER_BYTES = 16
_FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the ``documents`` table."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def multilingual_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the multilingual byte-level vocabulary from a local directory (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise JobError(f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}.")
    return load_vocabulary(
        spark, f"file:{Path(tokenizer_dir, VOCABULARY_FILE).absolute()}"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents sharing 80% of their word bigrams and mark the first in each as kept."""
    similarity = SimilarityConfig(shingle_words=2, percent=80)
    groups_df = near_duplicate_groups(read_documents(spark, data_dir), similarity)
    return groups_df.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards by ID, and report its shard after adding a 41st."""
    size = (length(text_bytes()).cast("long") + _RECORD_HEADER_BYTES).alias("size")
    checksum = crc32(text_bytes()).alias("text_crc32")
    records_df = checkpoint_and_cleanup(
        read_documents(spark, data_dir).select(doc_id(), size, checksum)
    )
    return assign_shards(records_df, SHARDS, tie_break=("size", "text_crc32")).select(
        *records_df.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        SHARDS.grown().shard_of(col("doc_id")).alias("grown_shard"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of any 35-word sequence that appears more than once."""
    cleaned_df = remove_repeated_passages(read_documents(spark, data_dir), min_words=35)
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT *, count(run) OVER (PARTITION BY run) > 1 AS repeats FROM windows
), remaining AS (
    SELECT * FROM judged
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING)
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM remaining GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (row_no)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a mix with source weights cycling through 5, 2, 1."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan_df = plan_mix(read_documents(spark, data_dir), SOURCE_MIX)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on heuristic labels from the same corpus."""
    return score_quality(read_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical texts, ignoring ASCII case, and mark the last in each group as kept."""
    return exact_duplicate_groups(read_documents(spark, data_dir))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (PARTITION BY folded ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(folded) AS text_sha256
FROM (
    SELECT doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM documents
)
WINDOW copies AS (PARTITION BY folded)
"""


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte substring that also occurs earlier in the corpus."""
    return remove_repeated_bytes(read_documents(spark, data_dir), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's nearest language, holding out one fifth of the corpus from training.

    ``outlier`` flags texts too far from that language for a reliable prediction. Documents with a
    null ID are held out.
    """
    docs = read_documents(spark, data_dir)
    fold = crc32(col("doc_id").cast("string").cast("binary")) % _FOLDS
    is_held_out = coalesce(fold == 0, lit(True))
    return identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("nearest").alias("lang_pred"),
        "score",
        col("rejected").alias("outlier"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text with the multilingual vocabulary, then decode the token IDs."""
    docs = read_documents(spark, data_dir)
    vocabulary = multilingual_vocabulary(spark)
    return encode_and_decode(docs, vocabulary, packed=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
