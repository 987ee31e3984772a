"""Binary text classification using logistic regression on hashed term counts.

Training uses Spark ML: each iteration aggregates gradients across the executors, so only a vector
of one weight per bucket is ever collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    greatest,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from tallymill.errors import JobError
from tallymill.operators.ranking import top_n_per_group
from tallymill.operators.tallies import aggregate_to_rows
from tallymill.operators.text_features import (
    NUM_BUCKETS,
    apply_stages_null_safe,
    bucket_collisions,
    hashing_stage,
    token_stages,
    filter_usable_texts,
)
from tallymill.scaling import cached
from tallymill.sources.literals import create_literal_df

INTERCEPT_BUCKET = -1


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for feature hashing and logistic regression."""

    buckets: int = NUM_BUCKETS
    l2: float = 0.01
    iterations: int = 10
    tolerance: float = 1e-6


CONVERGED_CONFIG = TrainingConfig(iterations=1000, tolerance=1e-9)
CANDIDATE_CONFIGS = tuple(
    TrainingConfig(buckets, l2) for buckets in (1000, 10000) for l2 in (0.01, 0.1)
)


class TuningResult(NamedTuple):
    """A report with one row per candidate config, and the best model refitted on all rows."""

    report: DataFrame
    best_model: PipelineModel


def _build_logistic_regression(recipe: TrainingConfig) -> LogisticRegression:
    return LogisticRegression(
        family="binomial",
        maxIter=recipe.iterations,
        regParam=recipe.l2,
        tol=recipe.tolerance,
    )


def _require_rows(examples: DataFrame) -> int:
    """Return the training row count, raising :class:`JobError` if it is zero."""
    row_count = examples.count()
    if row_count == 0:
        raise JobError(
            "There are no usable training rows: none has a text and a label of 0 or 1."
        )
    return row_count


def _feature_stages(recipe: TrainingConfig) -> list[Transformer]:
    return [*token_stages(), hashing_stage(recipe.buckets)]


@contextmanager
def _cached_examples(texts: DataFrame, recipe: TrainingConfig) -> Iterator[DataFrame]:
    """Yield features and labels for usable rows, cached because fitting reads its input twice."""
    features = PipelineModel(_feature_stages(recipe)).transform(
        filter_usable_texts(texts).select("text", "label")
    )
    with cached(features.select("features", "label")) as examples:
        _require_rows(examples)
        yield examples


def train(texts: DataFrame, recipe: TrainingConfig = TrainingConfig()) -> PipelineModel:
    """Fit the classifier on usable rows and return a pipeline that includes the feature stages."""
    with _cached_examples(texts, recipe) as examples:
        return PipelineModel(
            [*_feature_stages(recipe), _build_logistic_regression(recipe).fit(examples)]
        )


def predict(model: PipelineModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``prediction`` and the ``probability`` of label 1 to a batch or streaming DataFrame.

    Both columns are null where the text is null.
    """
    probability = vector_to_array(col("probability"))[1]
    output_cols = {
        "prediction": (probability > 0.5).cast("double"),
        "probability": probability,
    }
    return apply_stages_null_safe(model, df, text_col, output_cols)


def evaluate(predictions: DataFrame) -> DataFrame:
    """Summarize usable predictions in one row: accuracy, false positives, false negatives and the
    majority class share, which is the baseline accuracy of always predicting that class.
    """
    label = col("label")
    prediction = col("prediction")
    row_count = F.count("*")
    positives = count_if(label == 1)
    false_positives = count_if(prediction > label)
    false_negatives = count_if(prediction < label)
    return filter_usable_texts(predictions).agg(
        row_count.alias("test_rows"),
        positives.alias("positive_rows"),
        try_divide(greatest(positives, row_count - positives), row_count).alias(
            "majority_share"
        ),
        false_positives.alias("false_positives"),
        false_negatives.alias("false_negatives"),
        (1 - try_divide(false_positives + false_negatives, row_count)).alias(
            "accuracy"
        ),
    )


def threshold_sweep(
    predictions: DataFrame, threshold_percents: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute true positives, false positives and accuracy at each threshold in a single pass."""
    is_positive = col("label") == 1
    aggregations = [
        {
            "threshold_percent": lit(percent),
            "positive_rows": count_if(is_positive),
            "negative_rows": count_if(~is_positive),
            "true_positives": count_if(
                is_positive & (col("probability") > percent / 100)
            ),
            "false_positives": count_if(
                ~is_positive & (col("probability") > percent / 100)
            ),
        }
        for percent in threshold_percents
    ]
    metrics = aggregate_to_rows(filter_usable_texts(predictions), aggregations)
    correct_count = (
        col("true_positives") + col("negative_rows") - col("false_positives")
    )
    row_count = col("positive_rows") + col("negative_rows")
    return metrics.withColumn("accuracy", try_divide(correct_count, row_count))


def fitted_weights(
    texts: DataFrame, recipe: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Fit the classifier and return each bucket's weight and feature standard deviation.

    The intercept is listed as bucket -1.
    """
    with _cached_examples(texts, recipe) as examples:
        lr_model = _build_logistic_regression(recipe).fit(examples)
        stddevs = (
            examples.agg(Summarizer.std(col("features"))).first()[0].toArray().tolist()
        )
    weights = lr_model.coefficients.toArray().tolist()
    rows = [(INTERCEPT_BUCKET, None, lr_model.intercept)]
    rows += zip(range(len(weights)), stddevs, weights)
    schema = "bucket int, feature_stddev double, weight double"
    return create_literal_df(texts.sparkSession, rows, schema)


def most_influential_terms(
    texts: DataFrame, recipe: TrainingConfig = TrainingConfig(), count: int = 20
) -> DataFrame:
    """Return the most influential buckets per label, each with its most frequent token.

    Hashed features are otherwise hard to interpret. ``influence`` is the absolute log-odds change
    per standard deviation of the bucket's count; ``token_share`` is the token's share of the count.
    """
    bucket_stats = bucket_collisions(filter_usable_texts(texts), recipe.buckets)
    weighted_buckets = bucket_stats.join(
        fitted_weights(texts, recipe).filter(col("weight") != 0), "bucket"
    )
    terms = weighted_buckets.select(
        (col("weight") > 0).cast("int").alias("label"),
        "bucket",
        col("top_token").alias("token"),
        (col("top_token_count") / col("occurrences")).alias("token_share"),
        F.abs(col("weight") * col("feature_stddev")).alias("influence"),
    )
    return top_n_per_group(terms, "label", [desc("influence"), asc("bucket")], count)


def _features_with_folds(
    texts: DataFrame, bucket_counts: set[int], num_folds: int
) -> DataFrame:
    """Return each usable row's label, fold and one ``features_<n>`` column per bucket count."""
    hashing_stages = [
        hashing_stage(count).setOutputCol(f"features_{count}")
        for count in bucket_counts
    ]
    features = PipelineModel([*token_stages(), *hashing_stages]).transform(
        filter_usable_texts(texts)
    )
    fold = pmod(xxhash64("id"), lit(num_folds)).cast("int").alias("fold")
    return features.select(
        "label", fold, *(stage.getOutputCol() for stage in hashing_stages)
    )


def _build_cross_validator(
    candidates: Sequence[TrainingConfig], num_folds: int
) -> CrossValidator:
    lr = _build_logistic_regression(TrainingConfig())
    param_grid = [
        {
            lr.featuresCol: f"features_{config.buckets}",
            lr.regParam: config.l2,
            lr.maxIter: config.iterations,
            lr.tol: config.tolerance,
        }
        for config in candidates
    ]
    return CrossValidator(
        estimator=lr,
        estimatorParamMaps=param_grid,
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        numFolds=num_folds,
        foldCol="fold",
        parallelism=len(candidates),
    )


def tune(
    texts: DataFrame,
    candidates: Sequence[TrainingConfig] = CANDIDATE_CONFIGS,
    num_folds: int = 3,
) -> TuningResult:
    """Select the best config by cross-validated accuracy; ties go to the earlier candidate.

    Folds are assigned by hashing ``id``, so they are stable across repartitioning and task
    retries. Texts are tokenized and hashed once before the search rather than once per fit.
    """
    bucket_counts = {config.buckets for config in candidates}
    with cached(_features_with_folds(texts, bucket_counts, num_folds)) as examples:
        train_rows = _require_rows(examples)
        cv_model = _build_cross_validator(candidates, num_folds).fit(examples)
    accuracies = [float(accuracy) for accuracy in cv_model.avgMetrics]
    best_index = accuracies.index(max(accuracies))
    report = create_literal_df(
        texts.sparkSession,
        [
            (
                index + 1,
                config.buckets,
                config.l2,
                train_rows,
                accuracies[index],
                index == best_index,
            )
            for index, config in enumerate(candidates)
        ],
        "candidate_no int, bucket_count int, l2 double, train_rows bigint, "
        "mean_accuracy double, is_best boolean",
    )
    lr_model = cv_model.bestModel.setFeaturesCol("features")
    return TuningResult(
        report, PipelineModel([*_feature_stages(candidates[best_index]), lr_model])
    )
