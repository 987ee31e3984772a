"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return rows of ``docs`` with their columns unchanged, including extra columns of any
name. Empty input produces empty output, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from tallymill.llm.byte_bpe import encode_and_decode
from tallymill.llm.exact_duplicates import drop_exact_duplicates
from tallymill.llm.mixing import mix_documents
from tallymill.llm.near_duplicates import drop_near_duplicates
from tallymill.llm.near_links import SimilarityConfig
from tallymill.llm.quality import drop_low_quality
from tallymill.llm.queries import SOURCE_MIX, multilingual_vocabulary, read_documents
from tallymill.session import new_work_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and those rejected by a quality classifier trained on ``docs``."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on 5-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match source weights cycling through 5, 2, 1."""
    return mix_documents(docs, SOURCE_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and the decoded text's SHA-256 per row."""
    encoded = encode_and_decode(docs, multilingual_vocabulary(spark))
    digest = sha2("decoded", 256).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", "token_ids", digest)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared work directory."""
    work_dir = new_work_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
