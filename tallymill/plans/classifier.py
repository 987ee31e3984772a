"""Feature extraction, training, evaluation and scoring for the ``labeled_texts`` classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import classifier as jobs
from tallymill.operators import classifier, text_features
from tallymill.plans import sql_parts as sql
from tallymill.session import new_work_path
from tallymill.sources.tables import read_table


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_texts")


def _predict_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = _read_texts(spark, data_dir)
    model = classifier.train(jobs.subset(texts, "train"))
    return classifier.predict(model, jobs.subset(texts, "test"))


def train_and_save_classifier(spark: SparkSession, data_dir: str) -> str:
    """Train the classifier, save it to a new work directory and return the model path."""
    model_path = new_work_path(spark, "classifier")
    jobs.train_and_save(_read_texts(spark, data_dir), model_path)
    return model_path


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's tokens before and after English stop word removal."""
    tokenized = text_features.with_tokens(_read_texts(spark, data_dir))
    return tokenized.select("id", "words", "filtered_words")


# DuckDB's lower() maps code points one-to-one, so replace U+0130 first: it is the only
# uppercase letter whose lowercase form has two code points.
_TOKENS_SQL = f"""
SELECT *, list_filter(words, lambda w: NOT list_contains({sql.STOP_WORD_LIST}, w)) AS filtered_words
FROM (
    SELECT id, label, CASE WHEN text <> '' AND body = '' THEN []
        ELSE string_split(regexp_replace(body, '[{sql.WHITE_SPACE}]', ' ', 'g'), ' ') END AS words
    FROM (
        SELECT *, regexp_replace(
            lower(replace(text, 'İ', 'i' || chr(775))), '[{sql.WHITE_SPACE}]+$', '') AS body
        FROM labeled_texts
    )
)
"""

TEXT_TOKENS_SQL = f"SELECT id, words, filtered_words FROM ({_TOKENS_SQL})"


def text_training_set_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the training rows and count all texts by subset, class and validity."""
    return jobs.inspect_texts(_read_texts(spark, data_dir))


TEXT_USABILITY_SQL = f"""
SELECT subset, status, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY subset) AS subset_share,
       count(*) FILTER (text IS NULL OR list_filter(filtered_words, lambda w: w <> '') = [])
           AS wordless_rows
FROM (
    SELECT subset, text, filtered_words, CASE WHEN text IS NULL THEN 'no_text'
        WHEN texts.label IS NULL THEN 'no_label' WHEN texts.label = 0 THEN 'class_0'
        WHEN texts.label = 1 THEN 'class_1' ELSE 'bad_label' END AS status
    FROM labeled_texts texts JOIN ({_TOKENS_SQL}) USING (id)
) GROUP BY subset, status
"""


def text_hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's non-zero term counts across the classifier's 1000 hash buckets."""
    return text_features.hashed_features(_read_texts(spark, data_dir))


def text_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct tokens per hash bucket to check whether 1000 buckets are enough."""
    return text_features.bucket_collisions(_read_texts(spark, data_dir))


def text_top_terms_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent terms per class."""
    return text_features.top_terms_by_label(_read_texts(spark, data_dir))


TEXT_TOP_TERMS_BY_LABEL_SQL = f"""
SELECT label::INT AS label,
       row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, token)::INT AS place,
       token, count(*) AS occurrences, count(DISTINCT id) AS text_count
FROM (SELECT id, label, unnest(filtered_words) AS token FROM ({_TOKENS_SQL}))
WHERE label IN (0, 1) AND token <> '' GROUP BY label, token QUALIFY place <= 20
"""


def text_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, print its accuracy and return its test predictions."""
    return jobs.train_and_test(
        _read_texts(spark, data_dir), new_work_path(spark, "classifier")
    )


def text_classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set accuracy, errors by type and the baseline for comparison."""
    return classifier.evaluate(_predict_test_set(spark, data_dir))


def text_classifier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report true and false positives on the test set at thresholds from 5% to 95%."""
    return classifier.threshold_sweep(_predict_test_set(spark, data_dir))


def text_classifier_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate two bucket counts and two regularization values, and save the best model."""
    return jobs.tune_and_save(
        _read_texts(spark, data_dir), new_work_path(spark, "classifier")
    )


def text_model_converged_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converged model's weights as a reference for the 10-iteration model."""
    train_df = jobs.subset(_read_texts(spark, data_dir), "train")
    return classifier.fitted_weights(train_df, classifier.CONVERGED_CONFIG)


def text_model_strongest_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most influential features per class, mapped back to their tokens."""
    return classifier.most_influential_terms(
        jobs.subset(_read_texts(spark, data_dir), "train")
    )


def text_model_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all texts, labeled or not, with the saved model and write the scores to a table."""
    unlabeled_texts = _read_texts(spark, data_dir).drop("label")
    model_path = train_and_save_classifier(spark, data_dir)
    return jobs.score(unlabeled_texts, model_path, new_work_path(spark, "scores"))
