"""Classifier persistence. Text preprocessing and weights are saved together to stay in sync."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tallymill.errors import JobError
from tallymill.sources import filesystem

_MODEL_SUBDIRS = {"metadata", "stages"}


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model, overwriting any existing one. Fail if the path contains anything else."""
    if filesystem.exists(spark, path):
        entry_names = {
            entry.path.rpartition("/")[2]
            for entry in filesystem.list_folder(spark, path)
        }
        if not entry_names <= _MODEL_SUBDIRS:
            raise JobError(f"{path} holds something other than a saved model.")
    model.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved model."""
    if not all(
        filesystem.exists(spark, f"{path}/{subdir}") for subdir in _MODEL_SUBDIRS
    ):
        raise JobError(f"There is no saved model at {path}. Train one first.")
    return PipelineModel.load(path)
