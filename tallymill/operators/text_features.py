"""Text features for the classifier: tokenization, stop word removal and hashed term counts.

These views run the same Spark ML stages as the model, so they cannot drift from it. Text is
lowercased and split on each ASCII whitespace character. Punctuation stays in its token, and only
trailing empty tokens are dropped.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrays_zip,
    asc,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode_outer,
    inline,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    unwrap_udt,
    when,
)

from tallymill.operators.ranking import top_n_per_group

NUM_BUCKETS = 1000


def english_stop_words() -> list[str]:
    """Return Spark's default English stop words."""
    return StopWordsRemover.loadDefaultStopWords("english")


def token_stages() -> list[Transformer]:
    """Build the tokenization and stop word stages: ``text`` to ``words`` to ``filtered_words``."""
    return [
        Tokenizer(inputCol="text", outputCol="words"),
        # Tokens are already lowercase; case-sensitive matching avoids lowercasing them again.
        StopWordsRemover(
            inputCol="words", outputCol="filtered_words", caseSensitive=True
        ),
    ]


def hashing_stage(num_buckets: int = NUM_BUCKETS) -> HashingTF:
    """Build the stage that hashes ``filtered_words`` into per-bucket counts in ``features``."""
    return HashingTF(
        inputCol="filtered_words", outputCol="features", numFeatures=num_buckets
    )


def filter_usable_texts(texts: DataFrame) -> DataFrame:
    """Keep rows usable for training or evaluation: non-null text and a label of 0 or 1."""
    return texts.filter(col("text").isNotNull() & col("label").isin(0.0, 1.0))


def apply_stages_null_safe(
    transformer: Transformer,
    texts: DataFrame,
    text_col: str,
    outputs: dict[str, Column],
) -> DataFrame:
    """Apply ``transformer`` and add the ``outputs`` columns, null where ``text_col`` is null.

    The stages fail on null, so nulls are replaced with empty strings and their outputs discarded.
    """
    inputs = texts.select(
        struct("*").alias("row"), coalesce(text_col, lit("")).alias("text")
    )
    has_text = col("row")[text_col].isNotNull()
    output_cols = [when(has_text, expr).alias(name) for name, expr in outputs.items()]
    return transformer.transform(inputs).select("row.*", *output_cols)


def with_tokens(texts: DataFrame) -> DataFrame:
    """Tokenize ``text``, adding the ``words`` and ``filtered_words`` columns."""
    outputs = {name: col(name) for name in ("words", "filtered_words")}
    return apply_stages_null_safe(PipelineModel(token_stages()), texts, "text", outputs)


def usability_report(texts: DataFrame) -> DataFrame:
    """Report row count, subset share and wordless row count by ``subset`` and ``status``.

    The status is the row's class, or the reason it is unusable for training or evaluation. A text
    is wordless if it is null or contains only empty tokens and stop words.
    """
    label = col("label")
    status = (
        when(col("text").isNull(), "no_text")
        .when(label.isNull(), "no_label")
        .when(label == 0, "class_0")
        .when(label == 1, "class_1")
        .otherwise("bad_label")
    )
    is_wordless = coalesce(array_max("filtered_words"), lit("")) == ""
    grouped = with_tokens(texts).groupBy("subset", status.alias("status"))
    counts = grouped.agg(
        count("*").alias("row_count"), count_if(is_wordless).alias("wordless")
    )
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy("subset"))
    report_cols = {"subset_share": share, "wordless_rows": col("wordless")}
    return counts.withColumns(report_cols).drop("wordless")


def _tokenize(texts: DataFrame) -> DataFrame:
    return PipelineModel(token_stages()).transform(
        texts.filter(col("text").isNotNull())
    )


def hashed_features(texts: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Return each text's non-zero features as rows of id, bucket and term_count."""
    features = hashing_stage(num_buckets).transform(_tokenize(texts))
    vectors = features.select("id", unwrap_udt("features").alias("vector"))
    exploded = vectors.select(
        "id", inline(arrays_zip("vector.indices", "vector.values"))
    )
    return exploded.toDF("id", "bucket", "term_count").withColumn(
        "term_count", col("term_count").cast("bigint")
    )


def bucket_collisions(texts: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Report the distinct token count and the most frequent token in each hash bucket.

    Tokens are counted first, so each distinct token is hashed once.
    """
    exploded = explode_outer("filtered_words").alias("token")
    tokens = _tokenize(texts).select(exploded).filter(col("token").isNotNull())
    vocabulary = (
        tokens.groupBy("token").count().withColumn("filtered_words", array("token"))
    )
    bucket = unwrap_udt("features")["indices"][0].alias("bucket")
    return (
        hashing_stage(num_buckets)
        .transform(vocabulary)
        .groupBy(bucket)
        .agg(
            count("*").alias("distinct_tokens"),
            F.sum("count").alias("occurrences"),
            min_by("token", struct(-col("count"), "token")).alias("top_token"),
            F.max("count").alias("top_token_count"),
        )
    )


def top_terms_by_label(texts: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most frequent non-empty tokens per class, with their document frequency.

    Each text's tokens are concatenated with its distinct tokens, so term and document frequency
    are both plain sums and no text id has to be shuffled.
    """
    tokenized = _tokenize(filter_usable_texts(texts)).select(
        col("label").cast("int"),
        "filtered_words",
        size("filtered_words").alias("length"),
    )
    combined = concat("filtered_words", array_distinct("filtered_words"))
    tokens = tokenized.select(
        "label", "length", posexplode(combined).alias("position", "token")
    )
    is_occurrence = col("position") < col("length")
    counts = (
        tokens.filter(col("token") != "")
        .groupBy("label", "token")
        .agg(
            count_if(is_occurrence).alias("occurrences"),
            count_if(~is_occurrence).alias("text_count"),
        )
    )
    return top_n_per_group(counts, "label", [desc("occurrences"), asc("token")], n)
