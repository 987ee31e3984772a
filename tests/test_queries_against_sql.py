"""Compare each built-in query with its DuckDB SQL on typical, edge-case and empty tables."""

from __future__ import annotations

import pytest

from tallymill.plans import (
    classifier,
    messages,
    readings,
    sales,
    storage,
    topics,
    transactions,
    users,
    values,
    words,
)
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    values.greeting_text: values.GREETING_TEXT_SQL,
    values.integer_sum: values.INTEGER_SUM_SQL,
    values.list_increment: values.LIST_INCREMENT_SQL,
    values.parity_label: values.PARITY_LABEL_SQL,
    values.text_length: values.TEXT_LENGTH_SQL,
    values.words_join: values.WORDS_JOIN_SQL,
    words.word_count: words.WORD_COUNT_SQL,
    words.word_count_top: words.WORD_COUNT_TOP_SQL,
    words.word_count_counters: words.WORD_COUNT_COUNTERS_SQL,
    words.word_count_merge: words.WORD_COUNT_MERGE_SQL,
    sales.profit_by_category: sales.PROFIT_BY_CATEGORY_SQL,
    sales.avg_profit_by_country: sales.AVG_PROFIT_BY_COUNTRY_SQL,
    sales.top_products: sales.TOP_PRODUCTS_SQL,
    sales.retail_top_products_by_country: sales.RETAIL_TOP_PRODUCTS_BY_COUNTRY_SQL,
    sales.retail_profit_drilldown: sales.RETAIL_PROFIT_DRILLDOWN_SQL,
    sales.retail_order_checks: sales.RETAIL_ORDER_CHECKS_SQL,
    sales.retail_warehouse_monthly: sales.RETAIL_WAREHOUSE_MONTHLY_SQL,
    sales.retail_csv_export: sales.RETAIL_CSV_EXPORT_SQL,
    sales.retail_csv_load: sales.RETAIL_CSV_LOAD_SQL,
    sales.retail_csv_infer_types: sales.RETAIL_CSV_INFER_TYPES_SQL,
    transactions.transaction_publish_consume: transactions.TRANSACTION_PUBLISH_CONSUME_SQL,
    transactions.transaction_decode: transactions.TRANSACTION_DECODE_SQL,
    transactions.transaction_quarantine: transactions.TRANSACTION_QUARANTINE_SQL,
    transactions.transaction_window_stream: transactions.USER_WINDOW_TOTALS_SQL,
    transactions.transaction_window_backfill: transactions.USER_WINDOW_TOTALS_SQL,
    transactions.transaction_late_records: transactions.TRANSACTION_LATE_RECORDS_SQL,
    transactions.transaction_watermark_losses: transactions.WATERMARK_LOSSES_SQL,
    transactions.transaction_daily_user_totals: transactions.TRANSACTION_DAILY_USER_TOTALS_SQL,
    transactions.transaction_top_products_hourly: transactions.TRANSACTION_TOP_PRODUCTS_HOURLY_SQL,
    transactions.transaction_leaderboard_stream: transactions.TRANSACTION_LEADERBOARD_SQL,
    transactions.transaction_resend_filter_stream: transactions.DISTINCT_PURCHASES_SQL,
    transactions.transaction_sliding_stream: transactions.PRODUCT_SLIDING_TOTALS_SQL,
    transactions.transaction_session_stream: transactions.CLOSED_SESSIONS_SQL,
    transactions.transaction_age_totals_stream: transactions.AGE_CLASS_TOTALS_SQL,
    topics.topic_offset_ranges: topics.TOPIC_OFFSET_RANGES_SQL,
    messages.message_enrich_backfill: messages.ENRICHED_MESSAGES_SQL,
    messages.message_traffic_stream: messages.MESSAGE_TRAFFIC_SQL,
    messages.message_word_count_stream: messages.MESSAGE_WORD_COUNT_SQL,
    readings.etl_run_audit: readings.ETL_RUN_AUDIT_SQL,
    readings.etl_hourly_counts_stream: readings.HOURLY_CATEGORY_COUNTS_SQL,
    users.warehouse_users_job: users.OLDER_USERS_SQL,
    users.warehouse_users_upsert: users.CURRENT_USERS_SQL,
    users.warehouse_users_repeats: users.DUPLICATE_USERS_SQL,
    storage.storage_root_listing: storage.STORAGE_ROOT_LISTING_SQL,
    storage.storage_directory_summary: storage.STORAGE_DIRECTORY_SUMMARY_SQL,
    storage.storage_output_check: storage.STORAGE_OUTPUT_CHECK_SQL,
    storage.storage_recursive_listing: storage.STORAGE_RECURSIVE_LISTING_SQL,
    storage.storage_directory_usage: storage.STORAGE_DIRECTORY_USAGE_SQL,
    storage.storage_unreachable_entries: storage.STORAGE_UNREACHABLE_ENTRIES_SQL,
    classifier.text_tokens: classifier.TEXT_TOKENS_SQL,
    classifier.text_training_set_report: classifier.TEXT_USABILITY_SQL,
    classifier.text_top_terms_by_label: classifier.TEXT_TOP_TERMS_BY_LABEL_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query, data_dir):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize("data_dir", ["sample_dir", "odd_dir"], indirect=True)
def test_daily_etl_matches_reference_sql(spark, data_dir):
    counts_df = readings.daily_etl_job(spark, data_dir)
    assert_matches_sql(counts_df, readings.CATEGORY_COUNTS_SQL, data_dir)
