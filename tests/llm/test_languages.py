"""Tests for language identification: held-out accuracy and outlier rejection."""

from __future__ import annotations

import zlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tallymill.errors import JobError
from tallymill.llm.languages import Training, fit_language_model, identify_languages
from tallymill.llm.queries import language_predictions, read_documents
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import documents, random_prose, read_document_rows

LATIN = "abdegiklmnoru"
CYRILLIC = "абвгдежзиклмно"
GREEK = "αβγδεζηθικλμ"


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_predicts_known_language_for_every_text_with_letters(spark, corpus):
    rows = read_document_rows(corpus, ("doc_id", "text", "lang"))
    training_languages = {
        lang for doc_id, _, lang in rows if not is_held_out(doc_id)
    } - {None}
    predictions = language_predictions(spark, corpus).collect()
    for prediction, (doc_id, text, _) in zip(predictions, rows, strict=True):
        assert (prediction.doc_id, prediction.held_out) == (doc_id, is_held_out(doc_id))
        if any(map(str.isalpha, text or "")):
            assert (
                prediction.lang_pred in training_languages
                and 0 <= prediction.score <= 1
            )
        else:
            assert (prediction.lang_pred, prediction.score, prediction.outlier) == (
                "und",
                0,
                True,
            )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, larger_dir, tmp_path
):
    docs_df = read_documents(spark, larger_dir)
    predictions_df = language_predictions(spark, larger_dir)
    held_out_df = predictions_df.filter("held_out").join(docs_df, "doc_id")
    doc_ids, y_true, y_pred = zip(
        *held_out_df.select("doc_id", "lang", "lang_pred").collect()
    )
    assert sum(map(str.__eq__, y_true, y_pred)) >= 0.98 * len(doc_ids)
    mislabeled_df = docs_df.withColumn(
        "lang", when(col("doc_id").isin(*doc_ids), "zz").otherwise(docs_df.lang)
    )
    mislabeled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(
        language_predictions(spark, str(tmp_path)), collect_rows(predictions_df)
    )


def test_supports_multi_script_languages_and_rejects_outliers(spark):
    lang_alphabets = [("both", LATIN), ("both", CYRILLIC), ("other", "cfhjpqstvwxyz")]
    rows = [
        (i, random_prose(150, i, lang_alphabets[i % 3][1]), lang_alphabets[i % 3][0])
        for i in range(150)
    ]
    model = fit_language_model(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )
    texts = [random_prose(400, 1000, alphabet) for alphabet in (LATIN, CYRILLIC, GREEK)]
    predictions_df = identify_languages(documents(spark, texts), model).select(
        "language", "rejected"
    )
    assert collect_rows(predictions_df) == [
        ("both", False),
        ("both", False),
        ("und", True),
    ]
    assert list(model.languages).count("both") > 1

    batch = pa.record_batch(
        {"text": [random_prose(100_000, 1, CYRILLIC).encode(), b"another"]}
    )
    assert model.predict(batch[:1])["score"][0] == model.predict(batch)["score"][0]


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = documents(spark, ["Some text"]).withColumn("lang", lit(None))
    assert_rows(
        identify_languages(docs_df, fit_language_model(docs_df)),
        [(0, "und", "und", 0.0, True)],
    )


def test_fit_raises_when_max_languages_is_exceeded(spark):
    docs_df = documents(spark, "abc").withColumn("lang", col("text"))
    with pytest.raises(JobError, match="over 2 languages"):
        fit_language_model(docs_df, Training(max_languages=2))
