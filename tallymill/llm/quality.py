"""Weakly supervised document quality classifier that requires no labelled data.

Heuristic labelling functions vote on every document, and a label model estimates their reliability
from those votes (:mod:`tallymill.llm.weak_labels`). Its posterior probabilities are used as soft
labels to train a logistic regression on hashed word features, which produces the quality score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size, xxhash64

from tallymill.llm.batches import (
    Columns,
    RaggedArray,
    limit_arrow_batch_size,
    bounded_slices,
    map_texts,
)
from tallymill.llm.frames import doc_id, text_bytes, deterministic_uniform
from tallymill.llm.hashing import hash_to_buckets, count_buckets
from tallymill.llm.model_files import load_arrays, save_arrays
from tallymill.llm.weak_labels import (
    BENEFIT_WORDS,
    LABELING_FUNCTIONS,
    LabelModel,
    WordFeatures,
)

SAMPLE_SIZE = 10_000
THRESHOLD = 0.5

_BITS = 13
# Longer words contribute only their shape, to avoid tying the score to a topic or language.
_SHORT_WORD_BYTES = 3
_MAX_LENGTH_BIN = 20
_TRAINING_STEPS = 150
_LEARNING_RATE = 0.3
_L2_PENALTY = 1e-5


@dataclass(frozen=True)
class QualityModel:
    """A label model and the linear scorer trained on its soft labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by :meth:`save`."""
        *label_params, weights, bias = load_arrays(
            spark, path, "classes", "votes", "weights", "bias"
        )
        return cls(LabelModel(*label_params), weights, float(bias))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        label_params = {
            "classes": self.labels.class_shares,
            "votes": self.labels.vote_rates,
        }
        save_arrays(
            spark, path, **label_params, weights=self.weights, bias=np.array(self.bias)
        )

    def score(self) -> Column:
        """Return the probability that the ``text`` column is clean prose, or 0 if it has no words."""

        def score_batch(texts: pa.Array) -> pa.Array:
            slice_scores = [
                self._scores(WordFeatures(texts[row_slice]))
                for row_slice in bounded_slices(texts)
            ]
            return pa.array(np.concatenate([np.empty(0), *slice_scores]))

        return arrow_udf(score_batch, "double")(text_bytes())

    def _scores(self, words: WordFeatures) -> np.ndarray:
        logits = self.bias + words.mean(
            sum(self.weights[buckets] for buckets in _feature_buckets(words))
        )
        return np.where(np.diff(words.offsets) > 0, _sigmoid(logits), 0.0)


def fit_quality_model(docs: DataFrame, sample_size: int = SAMPLE_SIZE) -> QualityModel:
    """Fit the label model on all documents and the scorer on at most ``sample_size`` of them.

    The sample is selected by hash and deduplicated by text. The driver collects only its hashed
    features and the counts of up to ``3 ** len(LABELING_FUNCTIONS)`` vote patterns.
    """
    texts_df = docs.select(
        deterministic_uniform(doc_id(), text_bytes()).alias("draw"), text_bytes()
    )
    votes_df = map_texts(
        texts_df.select("text"), _compute_votes, "votes array<tinyint>"
    )
    vote_patterns = sorted(votes_df.groupBy("votes").count().collect())
    counts = np.array([count for _, count in vote_patterns], np.int64)
    label_model = LabelModel.fit(
        _vote_matrix([votes for votes, _ in vote_patterns]), counts
    )

    sampled_df = texts_df.filter(col("draw") * int(counts.sum()) <= sample_size)
    schema = "text_hash long, votes array<tinyint>, buckets array<short>, shares array<float>"
    examples_df = map_texts(
        sampled_df.withColumn("text_hash", xxhash64("text")), _build_examples, schema
    )
    deduplicated_df = examples_df.filter(size("buckets") > 0).dropDuplicates(
        ["text_hash"]
    )
    sample = deduplicated_df.orderBy("text_hash").limit(sample_size).toArrow()
    votes, buckets, frequencies = (
        RaggedArray.from_lists(sample[name].combine_chunks())
        for name in ("votes", "buckets", "shares")
    )
    soft_labels = label_model.posterior(_vote_matrix(votes.values))
    return QualityModel(
        label_model, *_fit_scorer(buckets, frequencies.values, soft_labels)
    )


def score_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``kept`` for every row.

    If no model is given, one is fitted on ``docs``. Null or blank texts score 0. For a given model,
    the score depends only on the text.
    """
    scored_df = docs.select(doc_id(), _score(docs, model).alias("score"))
    return scored_df.withColumn("kept", col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to the rows kept by :func:`score_quality` without a shuffle, preserving all columns."""
    return docs.filter(_score(docs, model) >= threshold)


def _score(docs: DataFrame, model: QualityModel | None) -> Column:
    limit_arrow_batch_size(docs.sparkSession)
    return (model or fit_quality_model(docs)).score()


def _vote_matrix(votes: np.ndarray | list) -> np.ndarray:
    return np.array(votes, np.int64).reshape(-1, len(LABELING_FUNCTIONS))


def _compute_votes(batch: pa.RecordBatch) -> Columns:
    return {"votes": WordFeatures(batch["text"]).votes().tolist()}


def _feature_buckets(words: WordFeatures) -> Iterator[np.ndarray]:
    """Yield an array of per-word hash buckets for each feature type."""
    flaws = words.flaws
    features = (
        words.hashes * (words.sizes <= _SHORT_WORD_BYTES),
        words.shapes,
        words.endings.astype(np.uint16) * 2 + flaws["doubled_mark"],
        np.minimum(words.sizes, _MAX_LENGTH_BIN),
        flaws["stutter"] * np.uint8(2) + flaws["echo"],
        flaws["reused_phrase"],
        flaws["irregular"],
    )
    return (
        hash_to_buckets(codes, feature_idx, _BITS)
        for feature_idx, codes in enumerate(features)
    )


def _build_examples(batch: pa.RecordBatch) -> Columns:
    words = WordFeatures(batch["text"])
    features = list(_feature_buckets(words))
    word_sizes = RaggedArray(words.sizes, words.offsets)
    row_indices = np.tile(word_sizes.owners(), len(features))
    buckets, counts = count_buckets(
        row_indices, np.concatenate(features), batch.num_rows, _BITS
    )
    frequencies = RaggedArray(
        counts / (word_sizes.lengths + BENEFIT_WORDS)[buckets.owners()], buckets.offsets
    )
    votes = words.votes().tolist()
    return {
        "votes": votes,
        "buckets": buckets.to_lists(),
        "shares": frequencies.to_lists(),
    }


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_scorer(
    buckets: RaggedArray, frequencies: np.ndarray, soft_labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression with full-batch Adam; return weights and bias."""
    row_indices = buckets.owners()
    col_indices = buckets.values.astype(np.int64)
    params, first_moment, second_moment = np.zeros((3, (1 << _BITS) + 1))
    weights = params[:-1]
    for step in range(1, _TRAINING_STEPS + 1):
        logits = (
            params[-1]
            + RaggedArray(weights[col_indices] * frequencies, buckets.offsets).sums()
        )
        errors = (_sigmoid(logits) - soft_labels) / max(1, len(soft_labels))
        weight_gradient = (
            np.bincount(col_indices, errors[row_indices] * frequencies, len(weights))
            + _L2_PENALTY * weights
        )
        gradient = np.append(weight_gradient, errors.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4
        params -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / denominator
    return weights, float(params[-1])
