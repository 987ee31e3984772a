"""Tests for model persistence: reloaded models produce the same predictions as the originals."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tallymill.errors import JobError
from tallymill.llm.languages import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tallymill.llm.quality import QualityModel, fit_quality_model, score_quality
from tallymill.llm.queries import read_documents
from tests.comparing import collect_rows
from tests.llm.corpus import documents, random_prose


@pytest.mark.parametrize(
    ("kind", "fit", "apply"),
    [
        (QualityModel, fit_quality_model, score_quality),
        (LanguageModel, fit_language_model, identify_languages),
    ],
)
def test_save_load_round_trip_preserves_predictions(
    spark, corpus, output, kind, fit, apply
):
    docs_df = read_documents(spark, corpus)
    model = fit(docs_df)
    model.save(spark, output)
    assert collect_rows(apply(docs_df, kind.load(spark, output))) == collect_rows(
        apply(docs_df, model)
    )


def test_rejects_overwrite_and_loading_as_wrong_model_type(spark, output):
    model = fit_quality_model(documents(spark, [random_prose(60, 1)]))
    model.save(spark, output)
    with pytest.raises(AnalysisException):
        model.save(spark, output)
    with pytest.raises(JobError):
        LanguageModel.load(spark, output)
