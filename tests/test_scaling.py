"""Tests for behavior not visible in small results: pruning, shuffles, data skew and task retries."""

from __future__ import annotations

import re
from threading import Barrier

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    md5,
    repeat,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tallymill.jobs.transactions import backfill_window_totals, publish_purchases
from tallymill.operators import purchase_totals, purchases, tree
from tallymill.operators.purchase_totals import Windowing
from tallymill.operators.users import current_users, merge_users
from tallymill.operators.words import word_counts
from tallymill.plans import (
    classifier,
    readings,
    sales,
    storage,
    transactions,
    users,
    words,
)
from tallymill.scaling import broadcast_if_small, cached, run_concurrently
from tallymill.settings import scoped_settings
from tallymill.sources.tables import read_table
from tallymill.streaming import transactions as streams
from tests.building import utc_time, append_records, encode_purchase
from tests.comparing import assert_matches_sql

ROWS, TASKS = 30_000, 6

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
}


@pytest.fixture
def final_plan(capsys):
    def execute_and_explain(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return execute_and_explain


def count_shuffled_rows(df) -> int:
    """Run the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        children = node.children()
        metric = node.metrics().get("shuffleRecordsWritten")
        child_total = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    with scoped_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
        return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (sales.profit_by_category, "ReadSchema: struct<category:string,profit:int>"),
        (sales.avg_profit_by_country, "ReadSchema: struct<country:string,profit:int>"),
        (sales.top_products, "ReadSchema: struct<product:string,order_quantity:int>"),
        (sales.top_products, "TakeOrderedAndProject(limit=5"),
        (sales.retail_top_products_by_country, "row_number(), 5, Partial"),
        (sales.retail_csv_infer_types, "EqualTo(line_no,1)"),
        (words.word_count, "ReadSchema: struct<line:string>"),
        (words.word_vocabulary_estimate, "ReusedExchange"),
        (users.warehouse_users_job, "GreaterThan(age,26)"),
        (storage.storage_root_listing, "PushedFilters: [IsNull(parent_id)]"),
        (
            transactions.transaction_top_products_hourly,
            "ReadSchema: struct<record_value:binary>",
        ),
    ],
)
def test_plan_applies_expected_optimization(
    spark, sample_dir, final_plan, query, expected
):
    assert expected in final_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [
        words.word_heavy_hitters,
        readings.etl_value_quantiles,
        transactions.transaction_late_records,
        storage.storage_directory_usage,
        classifier.text_hashed_features,
        classifier.text_classifier_thresholds,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, sample_dir, final_plan, query):
    plan = final_plan(query(spark, sample_dir))
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)


def _window_totals(bought):
    return purchase_totals.user_window_totals(bought, Windowing())


def test_window_totals_parse_each_record_once_and_shuffle_once(
    spark, sample_dir, final_plan
):
    purchases_df = purchases.parse_timed_purchases(
        read_table(spark, sample_dir, "transaction_topic")
    )
    plan = final_plan(_window_totals(purchases_df))
    assert plan.count("from_json(StructField(user_id") == 1
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("operator", [word_counts, current_users, _window_totals])
def test_hot_key_is_shuffled_once_per_task(spark, operator):
    one_col = (col("id") >= 0).cast("int")
    hot_key_df = spark.range(ROWS, numPartitions=TASKS).select(
        *(one_col.alias(name) for name in ("id", "age", "load_no", "amount")),
        *(
            repeat(lit("hot"), one_col).alias(name)
            for name in ("line", "name", "user_id")
        ),
        timestamp_seconds(one_col).alias("event_time"),
    )
    assert TASKS <= count_shuffled_rows(operator(hot_key_df)) <= TASKS + 1


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, topic, run, output, capsys
):
    append_records(topic, encode_purchase(utc_time(1)))
    query = streams.start_resend_filter(spark, topic, output, run)
    query.awaitTermination()
    query.explain()
    assert "partial_min" in capsys.readouterr().out.partition("Exchange")[2]


@pytest.mark.parametrize(
    ("view", "crowded_parent"),
    [(tree.recursive_listing, 0), (tree.unreachable_entries, -1)],
)
def test_large_directory_uses_skew_join(spark, final_plan, view, crowded_parent):
    id_col = col("id")
    entries_df = spark.range(ROWS, numPartitions=TASKS).select(
        id_col.alias("entry_id"),
        when(id_col >= 50, crowded_parent).cast("bigint").alias("parent_id"),
        md5(id_col.cast("string")).alias("name"),
        (id_col < 50).alias("is_dir"),
        id_col.alias("size_bytes"),
    )
    with scoped_settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in final_plan(view(entries_df))


def test_join_side_is_broadcast_only_within_row_limit(spark, final_plan):
    def build_join(max_rows):
        return spark.range(100).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        )

    assert "BroadcastHashJoin" in final_plan(build_join(10))
    assert "Broadcast" not in final_plan(build_join(9))


def test_pointer_doubling_uses_skew_join_for_shared_ancestor(spark, final_plan):
    id_col = col("id")
    pointers_df = spark.range(ROWS, numPartitions=TASKS).select(
        id_col.alias("entry_id"),
        when(id_col >= 50, 0).cast("bigint").alias("ancestor_id"),
        md5(id_col.cast("string")).alias("path"),
    )
    with scoped_settings(spark, LARGE_SCALE_CONF):
        doubled_df = tree.double_pointers(
            pointers_df, pointers_df.filter("ancestor_id IS NULL")
        )
        assert "skew=true" in final_plan(doubled_df)


def test_word_count_shuffles_once(spark, sample_dir, final_plan):
    assert final_plan(words.word_count(spark, sample_dir)).count("Exchange") == 1


def test_late_purchases_are_not_decoded_twice(spark, sample_dir, final_plan):
    assert "from_json" not in final_plan(
        transactions.transaction_late_records(spark, sample_dir)
    )


def _make_users(spark, count):
    columns = ["id", "string(id) AS name", "int(id) AS age", "1 AS load_no"]
    return spark.range(count).selectExpr(*columns)


def test_small_upsert_does_not_shuffle_existing_users(spark):
    with scoped_settings(spark, LARGE_SCALE_CONF):
        assert (
            count_shuffled_rows(
                merge_users(_make_users(spark, ROWS), _make_users(spark, 5))
            )
            <= 10
        )


def test_small_batch_does_not_shuffle_full_age_lookup(spark):
    purchases_df = spark.range(5).selectExpr(
        "'user' || id AS user_id",
        "1.0D AS amount",
        "timestamp_seconds(id) AS event_time",
    )
    with scoped_settings(spark, LARGE_SCALE_CONF):
        totals_df = purchase_totals.age_class_totals(
            _window_totals(purchases_df), _make_users(spark, ROWS)
        )
        assert count_shuffled_rows(totals_df) <= 20


def test_partial_backfill_and_subsequent_read_do_not_shuffle_history(spark, output):
    purchases_df = spark.range(ROWS).selectExpr(
        "'user1' AS user_id",
        "1.0D AS amount",
        "timestamp_seconds(id * 300) AS event_time",
    )
    table = streams.window_totals_table(spark, output)
    table.replace(_window_totals(purchases_df))
    in_last_five_windows = unix_seconds("window_start") >= (ROWS - 5) * 300
    duplicated_df = purchases_df.union(purchases_df)
    corrections_df = purchase_totals.corrected_totals(
        duplicated_df, table.read(), Windowing(), in_last_five_windows
    )
    assert count_shuffled_rows(corrections_df) == 15
    table.upsert(corrections_df)
    assert count_shuffled_rows(table.read()) == 10
    assert table.read().agg(F.sum("transaction_count")).first()[0] == ROWS + 5


def test_cache_is_released(spark):
    with cached(spark.range(3)) as df:
        assert df.storageLevel.useDisk
    assert not df.storageLevel.useDisk


def _fail_first_attempt(df):
    """Make each task fail on its first attempt after emitting all of its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of a task")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_task_retries_do_not_drop_or_duplicate_purchases(
    spark, sample_dir, topic, output
):
    publish_purchases(
        _fail_first_attempt(read_table(spark, sample_dir, "transaction_outbox")), topic
    )
    table = streams.window_totals_table(spark, output)
    backfill_window_totals(_fail_first_attempt(topic.read(spark)), table)
    assert_matches_sql(
        table.read(), transactions.TRANSACTION_PUBLISH_CONSUME_SQL, sample_dir
    )


def test_concurrent_steps_overlap_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def read_team_property():
        barrier.wait()
        return sc.getLocalProperty("team")

    sc.setLocalProperty("team", "sales")
    try:
        assert run_concurrently(spark, [read_team_property, read_team_property]) == [
            "sales",
            "sales",
        ]
    finally:
        sc.setLocalProperty("team", None)


def test_concurrent_step_failure_is_propagated(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
