"""Batch jobs for training, tuning and scoring with the text classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.operators import classifier
from tallymill.operators.classifier import TrainingConfig
from tallymill.operators.text_features import usability_report, filter_usable_texts
from tallymill.session import truncate_lineage
from tallymill.sources.models import load_model, save_model

PREVIEW_ROWS = 20


def subset(texts: DataFrame, name: str) -> DataFrame:
    """Filter on the ``subset`` column to select the ``train``, ``test`` or ``new`` split."""
    return texts.filter(col("subset") == name)


def preview_training_rows(texts: DataFrame) -> None:
    """Print a preview of the usable training rows."""
    print("Training rows:")
    filter_usable_texts(subset(texts, "train")).select("id", "text", "label").show(
        PREVIEW_ROWS
    )


def inspect_texts(texts: DataFrame) -> DataFrame:
    """Preview the training rows and return a breakdown of all texts by subset and usability."""
    preview_training_rows(texts)
    return usability_report(texts)


def train_and_save(
    texts: DataFrame, model_path: str, config: TrainingConfig = TrainingConfig()
) -> None:
    """Fit a model on the training split and save it, overwriting any existing model."""
    save_model(
        texts.sparkSession, classifier.train(subset(texts, "train"), config), model_path
    )


def train_and_test(
    texts: DataFrame, model_path: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Preview the data, train and save the model, print its accuracy and return its predictions.

    The test split is scored with the model reloaded from ``model_path``, so the accuracy reflects
    the model that downstream jobs will load.
    """
    preview_training_rows(texts)
    train_and_save(texts, model_path, config)
    test_texts = subset(texts, "test").filter(col("text").isNotNull()).drop("subset")
    model = load_model(texts.sparkSession, model_path)
    predictions = truncate_lineage(classifier.predict(model, test_texts))
    print(f"Test accuracy: {classifier.evaluate(predictions).first().accuracy}")
    return predictions


def tune_and_save(texts: DataFrame, model_path: str) -> DataFrame:
    """Cross-validate on the training split, save the best model and return the tuning report."""
    tuning_result = classifier.tune(subset(texts, "train"))
    save_model(texts.sparkSession, tuning_result.best_model, model_path)
    return tuning_result.report


def score(texts: DataFrame, model_path: str, output_path: str) -> DataFrame:
    """Score the ``text`` column with a saved model, write the scores to Parquet and return them.

    Labels are not required. The output keeps all columns except ``text`` and overwrites any
    existing scores.
    """
    model = load_model(texts.sparkSession, model_path)
    flagged_texts = texts.withColumn("scored", col("text").isNotNull())
    scores = classifier.predict(model, flagged_texts).drop("text")
    scores.write.mode("overwrite").parquet(output_path)
    return texts.sparkSession.read.schema(scores.schema).parquet(output_path)
