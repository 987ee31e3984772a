"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character bigrams and trigrams.
Spherical k-means fits several centroids per language to cover different scripts and styles. A text
is assigned the language of the centroid with the highest cosine similarity, and is rejected as an
outlier if its distance exceeds that of nearly all training texts in that language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, percentile_approx, row_number

from tallymill.errors import JobError
from tallymill.llm.batches import (
    Columns,
    RaggedArray,
    map_arrow_partitions,
    map_texts,
    offsets_from_lengths,
    slice_text_batches,
)
from tallymill.llm.frames import (
    doc_id,
    text_bytes,
    text_or_empty,
    deterministic_uniform,
)
from tallymill.llm.hashing import hash_to_buckets, count_buckets
from tallymill.llm.model_files import load_arrays, save_arrays

UNDETERMINED = "und"

_BITS = 15
_CODE_POINT_BITS = 21
_KMEANS_STEPS = 8
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class Training:
    """Training parameters for the language identification model.

    Up to ``centroids`` centroids are fitted per language, on at most ``sample_size`` texts. IDF
    weights and rejection radii use all labelled texts; each language's radius excludes the most
    distant ``outlier_share`` of its texts. ``max_languages`` limits the size of the model, which
    every task holds in memory. The job fails if there are more distinct labels than that.
    """

    centroids: int = 4
    sample_size: int = 1000
    outlier_share: float = 0.005
    max_languages: int = 500


class _SparseVectors(NamedTuple):
    """Sparse unit vectors, stored as each text's hash ``buckets`` and their ``weights``."""

    buckets: RaggedArray
    weights: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        rows = zip(
            self.buckets.rows(), RaggedArray(self.weights, self.buckets.offsets).rows()
        )
        return np.array(
            [weights @ centroids.take(buckets, axis=0) for buckets, weights in rows]
        )


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and centroids, with a language and rejection radius per centroid column."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    radii: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by :meth:`save`."""
        model = cls(*load_arrays(spark, path, "idf", "centroids", "languages", "radii"))
        return replace(model, languages=model.languages.astype(object))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        save_arrays(
            spark, path, **vars(replace(self, languages=self.languages.astype(str)))
        )

    def predict(self, batch: pa.RecordBatch) -> Columns:
        """Return ``nearest``, ``score``, ``rejected`` and ``language`` for each row's ``text``."""
        vectors = _tfidf_vectors(batch["text"], self.idf)
        nearest = np.full(batch.num_rows, UNDETERMINED, object)
        score = np.zeros(batch.num_rows)
        rejected = np.ones(batch.num_rows, bool)
        if len(self.languages):
            has_letters = vectors.buckets.lengths > 0
            similarities = vectors.cosines(self.centroids)[has_letters]
            nearest_idx = similarities.argmax(axis=1)
            nearest[has_letters] = self.languages[nearest_idx]
            score[has_letters] = similarities.max(axis=1).clip(0, 1)
            rejected[has_letters] = 1 - score[has_letters] > self.radii[nearest_idx]
        language = np.where(rejected, UNDETERMINED, nearest)
        return {
            "nearest": nearest,
            "score": score,
            "rejected": rejected,
            "language": language,
        }


def fit_language_model(
    docs: DataFrame, training: Training = Training()
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``."""
    valid_df = docs.filter(col("lang").isNotNull() & text_or_empty().rlike(r"\p{L}"))
    sample_key = deterministic_uniform(doc_id(), text_bytes()).alias("draw")
    labelled_df = valid_df.select(
        col("lang").cast("string").alias("lang"), sample_key, text_bytes()
    )
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(training.max_languages + 1).collect()
    )
    if len(doc_counts) > training.max_languages:
        raise JobError(
            f"The texts are labelled with over {training.max_languages} languages."
        )
    idf = _compute_idf(labelled_df, sum(doc_counts.values()))
    languages, centroids = _fit_centroids(labelled_df, doc_counts, idf, training)
    model = LanguageModel(idf, centroids, languages, np.ones(len(languages)))
    schema = "lang string, nearest string, score double"
    radius = percentile_approx(1 - col("score"), 1 - training.outlier_share)
    predictions_df = map_texts(
        labelled_df.drop("draw"), model.predict, schema, _SLICE_BYTES
    )
    radii = dict(
        predictions_df.filter("lang = nearest").groupBy("lang").agg(radius).collect()
    )
    return replace(
        model, radii=np.array([radii.get(language, 0.0) for language in languages])
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``language``, ``nearest``, ``score`` and ``rejected`` for every row.

    ``nearest`` is the language of the closest centroid, with ties broken by name, and ``score`` is
    the cosine similarity. ``language`` equals ``nearest``, or ``und`` if the text is rejected as an
    outlier. Null texts and texts without letters are rejected with ``und`` in both columns and a
    score of 0, as are all texts if the model had no training data. Predictions use only the text.
    """
    schema = (
        "doc_id long, language string, nearest string, score double, rejected boolean"
    )
    return map_texts(
        docs.select(doc_id(), text_bytes()), model.predict, schema, _SLICE_BYTES
    )


def _letter_code_points(texts: pa.Array) -> RaggedArray:
    """Return each text's lowercase code points, zero-padded and with non-letters mapped to 0."""
    padded = [f" {text.decode(errors='replace')}  " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    lowercase_lookup = np.bincount(code_points).astype(np.int32)
    present = np.flatnonzero(lowercase_lookup)
    lowercase_lookup[present] = [
        ord(char.lower()[0]) * char.isalpha() for char in map(chr, present)
    ]
    return RaggedArray(
        lowercase_lookup[code_points],
        offsets_from_lengths([len(text) for text in padded]),
    )


def _char_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and buckets of each letter's bigram and trigram, including word boundaries."""
    positions = np.flatnonzero(code_points[1:-1]) + 1
    bigrams = (
        code_points[positions - 1].astype(np.int64) << _CODE_POINT_BITS
        | code_points[positions]
    )
    trigrams = bigrams << _CODE_POINT_BITS | code_points[positions + 1]
    buckets = np.concatenate(
        [hash_to_buckets(bigrams, 0, _BITS), hash_to_buckets(trigrams, 1, _BITS)]
    )
    return np.tile(positions, 2), buckets


def _ngram_counts(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the n-gram buckets and their term frequencies for each text in a slice."""
    code_points = _letter_code_points(texts)
    if len(texts) > 1:
        positions, buckets = _char_ngrams(code_points.values)
        return count_buckets(
            code_points.owners()[positions], buckets, len(texts), _BITS
        )
    # A single-text slice can be arbitrarily large, so count its n-grams in chunks.
    counts = np.zeros(1 << _BITS, np.int64)
    for start in range(0, len(code_points.values), _SLICE_BYTES):
        _, buckets = _char_ngrams(code_points.values[start : start + _SLICE_BYTES + 2])
        counts += np.bincount(buckets, minlength=len(counts))
    nonzero_buckets = np.flatnonzero(counts)
    return (
        RaggedArray(nonzero_buckets, offsets_from_lengths([len(nonzero_buckets)])),
        counts[nonzero_buckets],
    )


def _tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    buckets, counts = _ngram_counts(texts)
    weights = (1 + np.log(counts.astype(np.float32))) * idf[buckets.values]
    norms = np.sqrt(RaggedArray(weights**2, buckets.offsets).sums()).astype(np.float32)
    return _SparseVectors(buckets, weights / np.repeat(norms, buckets.lengths))


def _compute_idf(labelled_df: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(1 << _BITS, np.int64)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            counts += np.bincount(
                _ngram_counts(batch["text"])[0].values, minlength=len(counts)
            )
        yield {"bucket": np.flatnonzero(counts), "texts": counts[counts > 0]}

    partial_counts_df = map_arrow_partitions(
        labelled_df.select("text"), count_doc_frequencies, "bucket int, texts long"
    )
    totals = (
        partial_counts_df.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_frequencies = np.zeros(1 << _BITS)
    doc_frequencies[totals["bucket"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32)


def _fit_centroids(
    labelled_df: DataFrame,
    doc_counts: dict[str, int],
    idf: np.ndarray,
    training: Training,
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster each language within one task; return the centroid labels and centroids as columns."""

    def vectorise(batch: pa.RecordBatch) -> Columns:
        buckets, weights = _tfidf_vectors(batch["text"], idf)
        weight_lists = RaggedArray(weights, buckets.offsets).to_lists()
        return {"buckets": buckets.to_lists(), "weights": weight_lists}

    def cluster_language(sample: pa.Table) -> pa.Table:
        batch = sample.sort_by("draw").combine_chunks().to_batches()[0]
        buckets = RaggedArray.from_lists(batch["buckets"])
        weights = RaggedArray.from_lists(batch["weights"])
        centroids = _spherical_kmeans(
            _SparseVectors(buckets, weights.values), training.centroids
        )
        return pa.table(
            {"lang": batch["lang"][:1], "centroids": [centroids.T.tobytes()]}
        )

    counts_df = labelled_df.sparkSession.createDataFrame(
        list(doc_counts.items()), "lang string, texts long"
    )
    sampled_df = labelled_df.join(broadcast(counts_df), "lang").filter(
        col("draw") * col("texts") <= 2 * training.sample_size + 20
    )
    schema = "lang string, draw double, buckets array<int>, weights array<float>"
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked_df = map_texts(sampled_df, vectorise, schema, _SLICE_BYTES).withColumn(
        "place", rank
    )
    samples_by_lang = ranked_df.filter(col("place") <= training.sample_size).groupBy(
        "lang"
    )
    centroid_rows = sorted(
        samples_by_lang.applyInArrow(
            cluster_language, "lang string, centroids binary"
        ).collect()
    )
    flat_centroids = np.frombuffer(
        b"".join(packed for _, packed in centroid_rows), np.float32
    )
    centroid_counts = [
        len(packed) // flat_centroids.itemsize >> _BITS for _, packed in centroid_rows
    ]
    languages = np.repeat(
        np.array([language for language, _ in centroid_rows], object), centroid_counts
    )
    return languages, flat_centroids.reshape(-1, 1 << _BITS).T.copy()


def _spherical_kmeans(vectors: _SparseVectors, num_clusters: int) -> np.ndarray:
    """Fit unit centroids (as columns) to randomly ordered vectors, dropping empty clusters."""
    row_indices = vectors.buckets.owners()
    assignments = np.arange(len(vectors.buckets.lengths)) % num_clusters
    for _ in range(_KMEANS_STEPS):
        cluster_ids, assignments = np.unique(assignments, return_inverse=True)
        flat_indices = (
            vectors.buckets.values * len(cluster_ids) + assignments[row_indices]
        )
        sums = np.bincount(
            flat_indices, vectors.weights, len(cluster_ids) << _BITS
        ).reshape(-1, len(cluster_ids))
        centroids = (sums / np.linalg.norm(sums, axis=0).clip(1e-12)).astype(np.float32)
        assignments = vectors.cosines(centroids).argmax(axis=1)
    return centroids
