"""Tests for source mixing targets and the pivotal rounding used to meet them."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import rand

from tallymill.llm.mixing import MixConfig, mix_documents, named_weights, plan_mix
from tallymill.llm.queries import SOURCE_MIX, read_documents, source_mix
from tests.comparing import assert_rows, group_by_key, collect_rows
from tests.llm.corpus import read_document_rows


def redistribute_targets(source_sizes: dict) -> dict:
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    uncapped_weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        remaining = sum(source_sizes.values()) - sum(targets.values())
        allocations = {
            name: remaining * w / sum(uncapped_weights.values())
            for name, w in uncapped_weights.items()
        }
        over_cap = [
            name
            for name, allocation in allocations.items()
            if allocation > 3 * source_sizes[name]
        ]
        if not over_cap:
            return targets | allocations
        for name in over_cap:
            targets[name] = 3.0 * source_sizes[name]
            del uncapped_weights[name]


def make_sized_documents(spark, count: int):
    """Create documents of 1, 11, 21 and 31 words, with 80% from a single source."""
    text_expr = "repeat('w ', int(id % 4) * 10 + 1)"
    source_expr = "if(id % 5 = 0, 'rare', 'hot')"
    return spark.range(count).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", f"{source_expr} AS source"
    )


def test_each_source_is_within_half_a_document_of_target(spark, corpus):
    rows = read_document_rows(corpus, ("doc_id", "text", "source"))
    doc_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    source_sizes = {
        name: sum(sizes)
        for name, sizes in group_by_key((s, n) for _, n, s in doc_sizes).items()
    }
    targets = redistribute_targets(source_sizes)
    plan = source_mix(spark, corpus).collect()
    expected = [
        (doc_id, size, source_sizes[source], targets[source])
        for doc_id, size, source in doc_sizes
    ]
    assert_rows([tuple(row[:4]) for row in plan], expected)
    for source, source_rows in group_by_key((row.source, row) for row in plan).items():
        max_size = max(
            size * count
            for (_, size), count in Counter(r[:2] for r in source_rows).items()
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max_size / 2 + 1e-6
        )
        for row in source_rows:
            rate = targets[source] / source_sizes[source] if row.size else 0
            assert math.floor(rate) <= row.copies <= math.ceil(rate) <= 3
            assert row.taken == row.copies * row.size


def test_deep_rounding_tree_meets_target_without_size_bias(spark):
    config = MixConfig(named_weights({"hot": 1, "rare": 1}), budget=0.5, fan_in=6)
    plan = plan_mix(make_sized_documents(spark, 10_000), config).collect()
    for source_rows in group_by_key((row.source, row) for row in plan).values():
        assert abs(sum(row.size * row.copies for row in source_rows) - 40_000) <= 31 / 2
    for (source, _), copies in group_by_key(
        ((r.source, r.size), r.copies) for r in plan
    ).items():
        rate = {"hot": 0.3125, "rare": 1.25}[source]
        assert sum(copies) / len(copies) == pytest.approx(rate, abs=0.06)


def test_plan_depends_on_seed_not_row_order(spark):
    docs_df = make_sized_documents(spark, 300)
    weighting = named_weights({"hot": 1})
    baseline = sorted(collect_rows(plan_mix(docs_df, MixConfig(weighting))))
    assert (
        sorted(
            collect_rows(
                plan_mix(docs_df.repartition(3, rand(1)), MixConfig(weighting))
            )
        )
        == baseline
    )
    assert (
        sorted(collect_rows(plan_mix(docs_df, MixConfig(weighting, seed=1))))
        != baseline
    )
    assert {copies for _, source, *_, copies in baseline if source == "rare"} == {0}


def test_mixed_output_matches_plan_and_preserves_columns(spark, odd_corpus):
    docs_df = read_documents(spark, odd_corpus)
    plan = plan_mix(docs_df, SOURCE_MIX).collect()
    mixed_df = mix_documents(docs_df, SOURCE_MIX)
    assert mixed_df.dtypes == docs_df.dtypes and set(collect_rows(mixed_df)) <= set(
        collect_rows(docs_df)
    )
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    assert_rows(mixed_df.select("doc_id", "source"), expected)
