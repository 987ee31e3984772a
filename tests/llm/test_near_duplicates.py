"""Tests for set sketches and for near-duplicate clustering against a brute-force reference."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from tallymill.llm import near_duplicates
from tallymill.llm.batches import RaggedArray, offsets_from_lengths
from tallymill.llm.components import connected_components
from tallymill.llm.hashing import mix
from tallymill.llm.near_duplicates import near_duplicate_groups
from tallymill.llm.near_links import SimilarityConfig
from tallymill.llm.queries import near_duplicate_components
from tallymill.llm.set_sketch import RegisterComparison, merge, sketch_sets
from tallymill.settings import scoped_settings
from tests.comparing import assert_rows, group_by_key, collect_rows
from tests.llm.corpus import (
    documents,
    replace_words,
    random_prose,
    read_document_rows,
    words,
)


def cluster_brute_force(rows: list[tuple], shingle_words: int) -> list[tuple]:
    """Return each row's ``doc_id``, distinct shingle count and its component's minimum ``doc_id``."""
    token_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_words])
            for i in range(max(len(tokens) - shingle_words, 0) + 1)
        }
        - {()}
        for tokens in token_lists
    ]
    labels = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    ids_by_label = group_by_key(
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows)
        if doc_id is not None
    )
    return [
        (doc_id, len(shingles), min(ids_by_label.get(label, [None])))
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels)
    ]


def test_components_match_brute_force(spark, corpus):
    expected = [
        (*row, row[0] == row[2])
        for row in cluster_brute_force(read_document_rows(corpus), 2)
    ]
    assert_rows(near_duplicate_components(spark, corpus), expected)


def test_finds_matches_across_blocks_of_skewed_buckets(spark):
    variants = [
        replace_words(random_prose(120, 1), 1 + seed % 12, seed) for seed in range(150)
    ]
    templated = [
        f"{random_prose(80, 2)} {random_prose(8 + seed % 9, 100 + seed)}"
        for seed in range(60)
    ]
    chain = [" ".join(words(500, 3)[i : i + 100]) for i in range(0, 400, 10)]
    at_threshold = [" ".join(words(101, 4)), " ".join(words(81, 4))]
    below_threshold = [" ".join(words(101, 5)), " ".join(words(80, 5))]
    texts = [
        *variants,
        *templated,
        *chain,
        *[random_prose(40, 6)] * 120,
        *at_threshold,
        *below_threshold,
    ]
    actual = sorted(
        collect_rows(
            near_duplicate_groups(documents(spark, texts), SimilarityConfig(2), 8)
        )
    )
    assert actual == [
        (*row, row[0] == row[2])
        for row in cluster_brute_force(list(enumerate(texts)), 2)
    ]
    assert [kept for *_, kept in actual[-4:]] == [True, False, True, True]


def test_prunes_cross_block_comparisons_for_texts_sharing_only_a_template(
    spark, monkeypatch
):
    original_fn = near_duplicates._guest_seats
    assignment_dfs = []

    def capture_assignments(*args):
        assignment_dfs.append(original_fn(*args))
        return assignment_dfs[-1]

    monkeypatch.setattr(near_duplicates, "_guest_seats", capture_assignments)
    texts = [
        f"{random_prose(100, 1)} {random_prose(15 + seed % 20, 100 + seed)}"
        for seed in range(3000)
    ]
    groups_df = near_duplicate_groups(documents(spark, texts), SimilarityConfig(2), 16)
    assert groups_df.filter("kept").count() == len(texts)
    # Without pruning, each document would be replicated to more than 180 blocks.
    assert assignment_dfs[0].count() < 20 * len(texts)


def test_bare_template_transitively_links_texts_below_threshold(spark):
    templated = [
        " ".join(words(101, 1) + words(14 + seed % 16, 100 + seed))
        for seed in range(200)
    ]
    texts = [*templated, " ".join(words(101, 1))]
    actual = sorted(
        collect_rows(
            near_duplicate_groups(documents(spark, texts), SimilarityConfig(2), 8)
        )
    )
    assert actual == [
        (*row, row[0] == row[2])
        for row in cluster_brute_force(list(enumerate(texts)), 2)
    ]
    assert {size for _, size, component, _ in actual if component == 0} == {
        100,
        *range(114, 126),
    }


def test_connected_components_of_chain_and_star_spanning_multiple_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr("tallymill.llm.components._BATCHES_AT_ONCE", 2)
    chain_edges = [(node, node + 1) for node in range(200)]
    star_edges = [(5000, node) for node in range(1000, 3000)]
    edges_df = spark.createDataFrame(
        [*chain_edges, *star_edges, (-1, -1)], "node long, other long"
    )
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        components = group_by_key(
            (label, node)
            for node, label in collect_rows(connected_components(edges_df))
        )
    assert sorted(map(sorted, components.values())) == [
        [-1],
        [*range(201)],
        [*range(1000, 3000), 5000],
    ]


def build_sketches(*sets: range) -> np.ndarray:
    hashes = mix(np.concatenate([np.array(values, np.uint64) + 1 for values in sets]))
    return sketch_sets(
        RaggedArray(hashes, offsets_from_lengths([len(values) for values in sets])),
        2048,
    )


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, empty = build_sketches(
        range(700), range(400, 900), range(900), range(0)
    )
    assert np.array_equal(merge(left, right), union)
    assert np.array_equal(merge(left, empty), left)


@pytest.mark.parametrize(
    ("other", "jaccard"),
    [
        (range(1000), 1.0),
        (range(800), 0.8),
        (range(500, 2000), 0.25),
        (range(1000, 1100), 0.0),
    ],
)
def test_likelihood_estimate_approximates_jaccard_similarity(other, jaccard):
    left, right = build_sketches(range(1000), other)
    counts = [
        np.array([mask.sum()]) for mask in (left > right, left < right, left == right)
    ]
    comparison = RegisterComparison(*counts, np.array([1000 / (1000 + len(other))]))
    assert comparison.estimate()[0] == pytest.approx(jaccard, abs=0.03)
    assert comparison.may_reach(0.8, 5.5)[0] == (jaccard >= 0.8)


def test_default_lsh_miss_rate_is_low_and_config_is_validated():
    assert SimilarityConfig().miss_rate() < 3e-6
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
