"""Tests for the label model on votes of known accuracy and the classifier on held-out labels."""

from __future__ import annotations

import numpy as np
import pytest

from tallymill.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tallymill.llm.queries import quality_scores, read_documents
from tallymill.llm.weak_labels import ABSTAIN, LabelModel
from tests.comparing import assert_rows, group_by_key, collect_rows
from tests.llm.corpus import documents, random_prose, read_document_rows, words


def test_expectation_maximization_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    y_true = (rng.random((50_000, 1)) < 0.6).astype(int)
    votes = np.where(rng.random((50_000, 5)) < accuracies, y_true, 1 - y_true)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.04)
    assert np.mean((model.posterior(votes) > 0.5) == y_true[:, 0]) > 0.93


def test_scores_agree_with_held_out_labels(spark, larger_dir):
    labels_df = spark.read.parquet(f"{larger_dir}/labels.parquet")
    scored_df = (
        quality_scores(spark, larger_dir)
        .join(labels_df, "doc_id")
        .select("quality", "kept")
    )
    keep_rates = {
        quality: np.mean(flags)
        for quality, flags in group_by_key(collect_rows(scored_df)).items()
    }
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1


def test_scores_every_row_and_rejects_blank_text(spark, corpus):
    scored_rows = quality_scores(spark, corpus).collect()
    for row, (doc_id, text) in zip(
        scored_rows, read_document_rows(corpus), strict=True
    ):
        assert (
            row.doc_id == doc_id
            and 0 <= row.score <= 1
            and row.kept == (row.score >= 0.5)
        )
        assert row.score == 0 or (text or "").encode().split()


def test_keeps_all_documents_in_clean_corpus(spark):
    texts = [random_prose(3 + seed * 7, seed) for seed in range(100)]
    assert drop_low_quality(documents(spark, texts)).count() == 100


def test_model_fit_on_small_sample_generalizes_to_unseen_text(spark, larger_dir):
    model = fit_quality_model(read_documents(spark, larger_dir), sample_size=400)
    # Deliberately corrupted synthetic text.
    tokens = words(90, 1)
    junk_texts = [
        "buy " * 90,
        "!! ".join(tokens).upper(),
        "### ".join(tokens),
        " | ".join(tokens),
    ]
    clean_texts = [
        random_prose(90, 2),
        random_prose(90, 3, "абвгдежзиклмно"),
        "The committee met in May, as planned.",
    ]
    scored_df = score_quality(documents(spark, junk_texts + clean_texts), model).select(
        "doc_id", "kept"
    )
    assert_rows(scored_df, enumerate([False] * 4 + [True] * 3))
