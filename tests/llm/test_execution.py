"""Tests for operator execution: JVM-only plans, task retries, batch sizes and blank batches."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from pyspark import TaskContext

from tallymill.llm.batches import ARROW_BATCH_BYTES, map_arrow_partitions
from tallymill.llm.exact_duplicates import ChunkingConfig, drop_exact_duplicates
from tallymill.llm.fingerprints import compare_versions
from tallymill.llm.mixing import mix_documents
from tallymill.llm.near_links import SimilarityConfig
from tallymill.llm.queries import SHARDS, SOURCE_MIX, read_documents
from tallymill.llm.sharding import assign_shards
from tallymill.llm.suffix_index import remove_repeated_bytes
from tallymill.llm.weak_labels import ABSTAIN, WordFeatures
from tallymill.llm.winnowing import ByteUnits, Windows, WordUnits
from tests.comparing import assert_rows, collect_rows


def test_sharding_mixing_and_fingerprinting_use_no_python_udfs(
    spark, sample_dir, capsys
):
    mixed_df = mix_documents(read_documents(spark, sample_dir), SOURCE_MIX)
    compare_versions(assign_shards(mixed_df, SHARDS), "text", "source").explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.parametrize("operator", [drop_exact_duplicates, remove_repeated_bytes])
def test_task_retries_do_not_change_results(spark, sample_dir, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of a task")

    docs_df = read_documents(spark, sample_dir)
    assert_rows(
        operator(docs_df.mapInArrow(fail_first_attempt, docs_df.schema)),
        collect_rows(operator(docs_df)),
    )


def test_arrow_batch_size_is_bounded(spark):
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    sizes_df = map_arrow_partitions(
        texts_df,
        lambda batches: ({"size": [batch.nbytes]} for batch in batches),
        "size long",
    )
    assert max(size for (size,) in sizes_df.collect()) < 1.1 * ARROW_BATCH_BYTES


@pytest.mark.parametrize("texts", [[b""], [b"", b" \n", b""]])
def test_operators_handle_batches_of_blank_text(texts):
    blank_texts = pa.array(texts)
    assert (
        not SimilarityConfig()
        .sketch(pa.record_batch({"text": blank_texts}))["n_shingles"]
        .any()
    )
    assert (WordFeatures(blank_texts).votes() == ABSTAIN).all()
    assert [b"".join(chunks) for chunks in ChunkingConfig().cut(blank_texts)] == texts
    for units_cls in (ByteUnits, WordUnits):
        assert not len(
            Windows(units_cls, 10, 8).pieces(units_cls(blank_texts).codes).row
        )
