"""Test the classifier against feature hashing and logistic regression in plain Python and NumPy."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tallymill.errors import JobError
from tallymill.jobs import classifier as jobs
from tallymill.operators import classifier
from tallymill.operators.text_features import english_stop_words
from tallymill.plans import classifier as plans
from tallymill.plans.messages import message_classify_stream
from tallymill.plans.sql_parts import STOP_WORDS
from tallymill.sources.literals import create_literal_df
from tallymill.sources.models import load_model, save_model
from tallymill.sources.tables import SCHEMAS, read_table
from tallymill.streaming import sinks
from tallymill.streaming.messages import start_classification
from tests import by_hand
from tests.building import append_records, write_text
from tests.comparing import assert_rows, group_by_key, collect_rows, sql_rows

L2 = 0.01

TINY_DATASET = [
    (1, "the soup is tasty", 1.0, "train"),
    (2, "bread and soup", 1.0, "train"),
    (3, "fresh bread", 1.0, "train"),
    (4, "the engine is loud", 0.0, "train"),
    (5, "brakes and engine", 0.0, "train"),
    (6, "worn brakes", 0.0, "train"),
    (7, "Hot SOUP", 1.0, "test"),
    (8, "an old engine", 0.0, "test"),
]


@pytest.fixture(scope="module")
def labeled(spark):
    return lambda rows: create_literal_df(
        spark, rows, SCHEMAS["labeled_texts"]
    ).coalesce(1)


@pytest.fixture(scope="module")
def tiny_model(labeled):
    return classifier.train(jobs.subset(labeled(TINY_DATASET), "train"))


def _load_features_and_labels(data_dir, subset):
    """Return the term-count matrix, with a trailing intercept column of ones, and the labels."""
    predicate = f"subset = '{subset}' AND text IS NOT NULL AND label IN (0, 1)"
    rows = sql_rows(
        f"SELECT text, label FROM labeled_texts WHERE {predicate}", data_dir
    )
    features = np.zeros((len(rows), 1001))
    features[:, -1] = 1
    for row, (text, _) in zip(features, rows):
        for token in by_hand.tokens(text):
            row[by_hand.bucket(token)] += 1
    return features, np.array([label for _, label in rows])


def _regularised_log_loss(weights, features, labels):
    margins = features @ weights
    penalty = L2 / 2 * np.sum(weights**2 * features.var(axis=0, ddof=1))
    return np.mean(np.logaddexp(0, margins) - labels * margins) + penalty


def _fit_newton(features, labels):
    """Fit by Newton's method. The tiny ridge only avoids a singular Hessian from unused buckets."""
    weights = np.zeros(features.shape[1])
    penalties = L2 * features.var(axis=0, ddof=1)
    for _ in range(15):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (probs - labels) / len(labels) + penalties * weights
        hessian = (features.T * probs * (1 - probs)) @ features / len(labels)
        weights -= np.linalg.solve(hessian + np.diag(penalties + 1e-12), gradient)
    assert np.abs(gradient).max() < 1e-9
    return weights


@pytest.fixture(scope="module")
def converged_accuracy(larger_dir):
    weights = _fit_newton(*_load_features_and_labels(larger_dir, "train"))
    features, labels = _load_features_and_labels(larger_dir, "test")
    return np.mean((features @ weights > 0) == labels)


def _tokens_by_id(data_dir):
    texts = sql_rows(
        "SELECT id, text FROM labeled_texts WHERE text IS NOT NULL", data_dir
    )
    return [
        (text_id, token) for text_id, text in texts for token in by_hand.tokens(text)
    ]


def test_sql_stop_words_match_spark_defaults(spark):
    assert english_stop_words() == STOP_WORDS


def test_hashed_features(spark, data_dir):
    assert (by_hand.bucket("b"), by_hand.bucket("")) == (165, 372)
    counts = Counter(
        (text_id, by_hand.bucket(token)) for text_id, token in _tokens_by_id(data_dir)
    )
    expected = [(*key, count) for key, count in counts.items()]
    assert_rows(plans.text_hashed_features(spark, data_dir), expected)


def test_bucket_collisions(spark, data_dir):
    counts = Counter(token for _, token in _tokens_by_id(data_dir))
    expected = []
    for bucket, tokens in group_by_key(
        (by_hand.bucket(token), token) for token in counts
    ).items():
        top_token = min(tokens, key=lambda token: (-counts[token], token.encode()))
        expected.append(
            (
                bucket,
                len(tokens),
                sum(map(counts.get, tokens)),
                top_token,
                counts[top_token],
            )
        )
    assert_rows(plans.text_bucket_collisions(spark, data_dir), expected)


@pytest.mark.parametrize("data_dir", ["larger_dir", "odd_dir"], indirect=True)
def test_converged_weights_reach_minimum_loss(spark, data_dir):
    intercept, *buckets = sorted(
        collect_rows(plans.text_model_converged_weights(spark, data_dir))
    )
    bucket_ids, stddevs, weights = zip(*buckets)
    features, labels = _load_features_and_labels(data_dir, "train")
    assert intercept[:2] == (-1, None) and bucket_ids == tuple(range(1000))
    assert stddevs == pytest.approx(features.std(axis=0, ddof=1)[:-1])
    assert all(weight == 0 for _, stddev, weight in buckets if stddev == 0)
    min_loss = _regularised_log_loss(_fit_newton(features, labels), features, labels)
    assert (
        _regularised_log_loss(np.array([*weights, intercept[2]]), features, labels)
        < min_loss + 1e-5
    )


def test_held_out_accuracy_is_close_to_converged_model(
    spark, larger_dir, converged_accuracy
):
    report = plans.text_classifier_accuracy(spark, larger_dir).first()
    _, labels = _load_features_and_labels(larger_dir, "test")
    assert (report.test_rows, report.positive_rows) == (len(labels), labels.sum())
    assert report.accuracy >= converged_accuracy - 0.03 > report.majority_share
    sweep_df = plans.text_classifier_thresholds(spark, larger_dir)
    assert sweep_df.filter("threshold_percent = 50").first().accuracy == pytest.approx(
        report.accuracy
    )


def test_evaluation_counts_only_valid_rows(spark):
    label_probs = [
        (1.0, 0.9),
        (1.0, 0.5),
        (0.0, 0.7),
        (0.0, 0.2),
        (0.0, 0.1),
        (-1.0, 1.0),
        (None, 1.0),
    ]
    rows = [("text", label, prob, float(prob > 0.5)) for label, prob in label_probs]
    schema = "text string, label double, probability double, prediction double"
    scored_df = create_literal_df(spark, rows, schema)
    assert_rows(classifier.evaluate(scored_df), [(5, 2, 0.6, 1, 1, 0.6)])
    expected_sweep = [
        (15, 2, 3, 2, 2, 0.6),
        (50, 2, 3, 1, 1, 0.6),
        (70, 2, 3, 1, 0, 0.8),
    ]
    assert_rows(classifier.threshold_sweep(scored_df, [15, 50, 70]), expected_sweep)
    assert_rows(classifier.evaluate(scored_df.limit(0)), [(0, 0, None, 0, 0, None)])
    expected_empty_sweep = [(percent, 0, 0, 0, 0, None) for percent in range(5, 100, 5)]
    assert_rows(classifier.threshold_sweep(scored_df.limit(0)), expected_empty_sweep)


def test_saved_model_is_fit_only_on_valid_training_rows(
    labeled, tiny_model, output, capsys
):
    invalid_rows = [
        (20, None, 0.0, "train"),
        (21, "soup", -1.0, "train"),
        (22, "soup", None, "train"),
    ]
    non_training_rows = [(23, "soup", 0.0, "new"), (24, None, 0.0, "test")]
    predictions_df = jobs.train_and_test(
        labeled(TINY_DATASET + invalid_rows + non_training_rows), output
    )
    expected_df = classifier.predict(
        tiny_model, labeled(TINY_DATASET[-2:]).drop("subset")
    )
    assert_rows(predictions_df, collect_rows(expected_df))
    assert_rows(predictions_df.select("id", "prediction"), [(7, 1.0), (8, 0.0)])
    assert "Test accuracy: 1.0" in capsys.readouterr().out


def test_job_matches_batch_scoring_on_edge_case_texts(spark, odd_dir):
    predictions_df = plans.text_classifier_job(spark, odd_dir)
    test_set_sql = "SELECT id, text, label FROM labeled_texts WHERE subset = 'test' AND text IS NOT NULL"
    assert_rows(
        predictions_df.select("id", "text", "label"), sql_rows(test_set_sql, odd_dir)
    )

    scores_df = plans.text_model_batch_scoring(spark, odd_dir)
    all_rows = sql_rows(
        "SELECT id, subset, text IS NOT NULL FROM labeled_texts", odd_dir
    )
    assert_rows(scores_df.select("id", "subset", "scored"), all_rows)
    output_cols = ("id", "prediction", "probability")
    assert_rows(
        scores_df.filter("NOT scored").select(*output_cols),
        [(200, None, None), (203, None, None)],
    )
    test_scores_df = scores_df.filter("scored AND subset = 'test'").select(*output_cols)
    assert_rows(test_scores_df, collect_rows(predictions_df.select(*output_cols)))


@pytest.mark.parametrize(
    "query", [plans.text_classifier_job, plans.text_classifier_tuning]
)
def test_training_on_empty_input_raises_job_error(spark, empty_dir, query):
    with pytest.raises(JobError, match="no usable training rows"):
        query(spark, empty_dir)


def test_scoring_without_a_model_raises_job_error(labeled, tmp_path, output):
    with pytest.raises(JobError, match="no saved model"):
        jobs.score(labeled(TINY_DATASET), str(tmp_path), output)


def test_save_model_overwrites_only_saved_models(
    spark, labeled, tiny_model, tmp_path, output
):
    jobs.train_and_save(
        labeled(TINY_DATASET), output, classifier.TrainingConfig(buckets=16)
    )
    save_model(spark, tiny_model, output)
    assert load_model(spark, output).stages[-1].numFeatures == 1000
    with pytest.raises(JobError, match="other than a saved model"):
        save_model(spark, tiny_model, write_text(tmp_path / "notes/keep.txt", "keep"))
    assert (tmp_path / "notes/keep.txt").exists()


def test_tuning_saves_the_best_candidate(spark, larger_dir, converged_accuracy, output):
    texts_df = read_table(spark, larger_dir, "labeled_texts")
    report = jobs.tune_and_save(texts_df, output).collect()
    candidates = [(1, 1000, 0.01), (2, 1000, 0.1), (3, 10000, 0.01), (4, 10000, 0.1)]
    assert [row[:3] for row in report] == candidates
    (best,) = [row for row in report if row.is_best]
    assert best == max(report, key=lambda row: row.mean_accuracy)

    features, labels = _load_features_and_labels(larger_dir, "train")
    folds = [np.arange(len(labels)) % 3 == fold for fold in range(3)]
    is_correct = [
        (features[f] @ _fit_newton(features[~f], labels[~f]) > 0) == labels[f]
        for f in folds
    ]
    assert report[0].train_rows == len(labels)
    assert report[0].mean_accuracy == pytest.approx(
        np.concatenate(is_correct).mean(), abs=0.04
    )

    model = load_model(spark, output)
    assert (model.stages[-1].numFeatures, model.stages[-1].getRegParam()) == best[1:3]
    test_metrics_df = classifier.evaluate(
        classifier.predict(model, jobs.subset(texts_df, "test"))
    )
    assert test_metrics_df.first().accuracy >= converged_accuracy - 0.03


def test_folds_do_not_depend_on_order_or_partitioning(spark, sample_dir):
    train_df = jobs.subset(read_table(spark, sample_dir, "labeled_texts"), "train")
    input_dfs = (train_df, train_df.orderBy("text").repartition(3))
    configs = [classifier.TrainingConfig(iterations=2)]
    baseline_report, shuffled_report = (
        classifier.tune(df, configs).report for df in input_dfs
    )
    assert_rows(baseline_report, collect_rows(shuffled_report))


def test_influential_terms_rank_buckets_by_weight_times_stddev(spark, sample_dir):
    features, _ = _load_features_and_labels(sample_dir, "train")
    lr_model = load_model(
        spark, plans.train_and_save_classifier(spark, sample_dir)
    ).stages[-1]
    scaled_weights = lr_model.coefficients.toArray() * features.std(axis=0, ddof=1)[:-1]
    expected = [
        (label, rank, float(influence))
        for label, influences in ((0, -scaled_weights), (1, scaled_weights))
        for rank, influence in enumerate(sorted(influences, reverse=True)[:20], 1)
    ]
    terms_df = plans.text_model_strongest_terms(spark, sample_dir)
    assert_rows(terms_df.select("label", "place", "influence"), expected)
    assert all(by_hand.bucket(term.token) == term.bucket for term in terms_df.collect())


def test_influential_terms_discriminate_between_classes(labeled):
    terms_df = classifier.most_influential_terms(
        jobs.subset(labeled(TINY_DATASET), "train"), count=2
    )
    expected = [
        (1, "soup", 1.0),
        (1, "bread", 1.0),
        (0, "engine", 1.0),
        (0, "brakes", 1.0),
    ]
    assert_rows(terms_df.select("label", "token", "token_share"), expected)


def test_stream_scores_each_message_once(
    spark, tiny_model, tmp_path, topic, run, output
):
    model_path = str(tmp_path / "model")
    sink = sinks.parquet_folder(output)
    save_model(spark, tiny_model, model_path)
    for message in (b"soup", b"engine"):
        append_records(topic, message, None)
        start_classification(spark, topic, model_path, sink, run).awaitTermination()
    scored_df = spark.read.parquet(output).select("message", "prediction")
    assert_rows(scored_df, [("soup", 1.0), ("engine", 0.0)])


def test_stream_matches_batch_scoring_on_edge_case_messages(spark, odd_dir):
    streamed_df = message_classify_stream(spark, odd_dir)
    non_null_sql = (
        "SELECT record_value FROM message_topic WHERE record_value IS NOT NULL"
    )
    texts = [
        (value.decode(errors="replace"),)
        for (value,) in sql_rows(non_null_sql, odd_dir)
    ]
    model = load_model(spark, plans.train_and_save_classifier(spark, odd_dir))
    batch_df = classifier.predict(model, create_literal_df(spark, texts, "text string"))
    assert_rows(
        streamed_df.select("message", "prediction", "probability"),
        collect_rows(batch_df),
    )
