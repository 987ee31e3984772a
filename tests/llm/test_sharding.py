"""Tests for weighted hash tree shard assignment and slot numbering within shards."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallymill.llm.queries import SHARDS, read_documents, shard_placement
from tallymill.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.comparing import assert_rows, group_by_key, collect_rows
from tests.llm.corpus import read_document_rows

NUM_KEYS = 40_000


def collect_shard_assignments(spark, *trees: ShardTree) -> list[tuple]:
    shard_cols = [
        tree.shard_of(col("id")).alias(f"tree_{i}") for i, tree in enumerate(trees)
    ]
    return collect_rows(spark.range(NUM_KEYS).select(*shard_cols))


def test_rows_are_sharded_by_id_with_contiguous_slots(spark, corpus):
    assignments = shard_placement(spark, corpus).collect()
    texts = [
        (doc_id, (text or "").encode()) for doc_id, text in read_document_rows(corpus)
    ]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "key") for doc_id, text in texts
    ]
    assert_rows([tuple(row[:4]) for row in assignments], expected)
    for shard, slots in group_by_key(
        (row.shard, row.slot) for row in assignments
    ).items():
        assert 0 <= shard < 40 and sorted(slots) == list(range(len(slots)))
    assert len({(row.doc_id, row.shard) for row in assignments}) == len(
        {row.doc_id for row in assignments}
    )
    assert all(row.grown_shard in (row.shard, 40) for row in assignments)


def test_adding_a_shard_rebalances_evenly_and_moves_keys_only_to_it(spark):
    assignments = collect_shard_assignments(
        spark, SHARDS, SHARDS.grown(), SHARDS.grown().grown()
    )
    assert all(
        second in (first, 40) and third in (second, 41)
        for first, second, third in assignments
    )
    for size in Counter(third for *_, third in assignments).values():
        assert size == pytest.approx(NUM_KEYS / 42, rel=0.15)


def test_shard_sizes_match_weights_and_rows_move_only_in_reweighted_subtrees(spark):
    weights = {0: 4.0, 1: 0.0}
    old_tree = ShardTree.regular(3, 2, 3)
    new_tree = ShardTree(
        tuple(s._replace(weight=weights.get(s.number, 1.0)) for s in old_tree.shards)
    )
    assignments = collect_shard_assignments(spark, old_tree, new_tree)
    sizes = Counter(new for _, new in assignments)
    for shard in new_tree.shards:
        assert sizes[shard.number] == pytest.approx(
            NUM_KEYS * shard.weight / 20, rel=0.1
        )
    moved = [
        (old_tree.shards[old], old_tree.shards[new])
        for old, new in assignments
        if old != new
    ]
    assert all(new.region == 0 for _, new in moved)
    assert all(new.rack == 0 for old, new in moved if old.region == 0)


def test_slots_do_not_depend_on_partitioning_even_with_a_hot_key(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "string(id) AS text"
    )
    assert_rows(
        assign_shards(df.repartition(5), SHARDS),
        collect_rows(assign_shards(df, SHARDS)),
    )


def test_write_shards_preserves_columns_and_overwrites_conflicting_ones(
    spark, odd_corpus, output
):
    docs_df = read_documents(spark, odd_corpus)
    write_shards(docs_df, SHARDS, output)
    written_df = spark.read.parquet(output)
    assert_rows(
        written_df.drop("shard", "slot"), collect_rows(docs_df.drop("shard", "slot"))
    )
    assert written_df.select("shard", "slot").dtypes == [
        ("shard", "int"),
        ("slot", "bigint"),
    ]


@pytest.mark.parametrize(
    "shards", [(), (Shard(0, 0, 0, -1.0),), (Shard(0, 0, 0), Shard(1, 1, 0))]
)
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
