"""Purchases: publishing ``transaction_outbox``, and totals and audits of ``transaction_topic``.

The streaming queries take the topic as a backlog, run until they have caught up and return what
they stored.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.functions.json import parse_json_fields
from tallymill.jobs import transactions as jobs
from tallymill.operators import lateness, purchase_totals, purchases
from tallymill.operators.purchase_totals import Windowing
from tallymill.plans import sql_parts as sql
from tallymill.session import new_work_path
from tallymill.sources.catalog import create_empty_database
from tallymill.sources.tables import open_archived_topic, read_table
from tallymill.sources.topics import RECORD_ID_COLUMNS, FolderTopic, Topic
from tallymill.streaming import sinks
from tallymill.streaming import transactions as streams
from tallymill.streaming.backlog import process_backlog_to_table, new_backlog_run

_DECODED_SQL = """
SELECT *, doc ->> '$.user_id' AS user_id, doc ->> '$.product_id' AS product_id,
       CASE WHEN json_type(doc, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           THEN try_cast(doc ->> '$.amount' AS DOUBLE) END AS amount,
       CASE WHEN json_type(doc, '$.timestamp') = 'UBIGINT'
               AND try_cast(doc ->> '$.timestamp' AS BIGINT) < epoch_ms(TIMESTAMP '3000-01-01')
           THEN try_cast(doc ->> '$.timestamp' AS BIGINT) END AS event_ms
FROM (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS doc
    FROM (SELECT *, decode(record_value, 'replace') AS body FROM transaction_topic)
)
"""

TIMED_PURCHASES_SQL = f"""
SELECT *, {sql.utc_date('appended_at')} AS arrival_date, {sql.timestamp_from_millis('event_ms')} AS event_time,
       {sql.timestamp_from_millis('event_ms // 300000 * 300000')} AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end
FROM ({_DECODED_SQL}) WHERE event_ms IS NOT NULL
"""

PURCHASE_LATENESS_SQL = f"""
WITH bought AS ({TIMED_PURCHASES_SQL}), marks AS (
    SELECT arrival_date, (
        SELECT max(event_time) - INTERVAL 1 MINUTE FROM bought
        WHERE bought.arrival_date < batches.arrival_date
    ) AS watermark_time
    FROM (SELECT DISTINCT arrival_date FROM bought) batches
)
SELECT *, coalesce(window_end <= watermark_time, false) AS is_late
FROM bought JOIN marks USING (arrival_date)
"""

PURCHASE_MEASURES_SQL = "count(*) AS transaction_count, sum(amount) AS total_amount"


def _open_transaction_topic(data_dir: str) -> Topic:
    return open_archived_topic(data_dir, "transaction_topic")


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_topic")


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.parse_timed_purchases(_read_records(spark, data_dir))


def _publish_outbox(spark: SparkSession, data_dir: str) -> Topic:
    topic = FolderTopic(new_work_path(spark, "transactions"))
    jobs.publish_purchases(read_table(spark, data_dir, "transaction_outbox"), topic)
    return topic


def _run_window_totals_stream(
    spark: SparkSession, topic: Topic, windowing: Windowing
) -> DataFrame:
    start_job = partial(streams.start_window_totals, windowing=windowing)
    return process_backlog_to_table(
        spark, topic, start_job, streams.window_totals_table
    )


def transaction_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pending purchases and return each record with its parsed payload fields."""
    records = _publish_outbox(spark, data_dir).read(spark)
    value = col("record_value").cast("string")
    payload = parse_json_fields(value, purchases.MESSAGE_SCHEMA).alias("sent")
    parsed = records.select("record_key", value, payload).select(
        "record_key", value, "sent.*"
    )
    return parsed.withColumnRenamed("timestamp", "timestamp_ms")


def transaction_publish_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pending purchases, then stream window totals from the published records.

    This producer is known to emit epoch milliseconds, so the year range check is skipped.
    """
    topic = _publish_outbox(spark, data_dir)
    return _run_window_totals_stream(spark, topic, Windowing(any_year=True))


TRANSACTION_PUBLISH_CONSUME_SQL = f"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, user_id,
       {PURCHASE_MEASURES_SQL}
FROM (
    SELECT {sql.window_start('created_at', 5)} AS window_start, user_id,
           round(try_cast(amount::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE AS amount
    FROM transaction_outbox WHERE created_at IS NOT NULL
) GROUP BY ALL
"""


def transaction_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record into typed columns, with nulls for missing or invalid fields."""
    decoded = purchases.decode(_read_records(spark, data_dir))
    return decoded.select(*RECORD_ID_COLUMNS, *purchases.PURCHASE_COLUMNS)


TRANSACTION_DECODE_SQL = f"""
SELECT partition_no, record_offset, user_id, product_id, amount,
       {sql.timestamp_from_millis('event_ms')} AS event_time
FROM ({_DECODED_SQL})
"""


def transaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stream and return the quarantined records with their rejection reasons."""
    output_path, run = new_backlog_run(spark, "validation")
    streams.start_validation(
        spark, _open_transaction_topic(data_dir), output_path, run
    ).awaitTermination()
    return streams.read_quarantine(spark, output_path).drop("record_value")


TRANSACTION_QUARANTINE_SQL = f"""
SELECT partition_no, record_offset, record_key, CASE
    WHEN record_value IS NULL OR octet_length(record_value) = 0 THEN 'no_value'
    WHEN doc IS NULL THEN 'unreadable'
    WHEN event_ms IS NULL THEN 'no_timestamp'
    WHEN user_id IS NULL THEN 'no_user'
    WHEN product_id IS NULL THEN 'no_product'
    WHEN amount IS NULL THEN 'no_amount' END AS reason
FROM ({_DECODED_SQL}) WHERE reason IS NOT NULL
"""


def transaction_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each user's purchase count and amount per 5-minute window into a table."""
    return _run_window_totals_stream(
        spark, _open_transaction_topic(data_dir), Windowing()
    )


def transaction_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of per-user window totals in one batch run."""
    table = streams.window_totals_table(spark, new_work_path(spark, "window-totals"))
    jobs.backfill_window_totals(_read_records(spark, data_dir), table)
    return table.read()


USER_WINDOW_TOTALS_SQL = f"""
SELECT window_start, window_end, user_id, {PURCHASE_MEASURES_SQL}
FROM ({TIMED_PURCHASES_SQL}) GROUP BY ALL
"""


def transaction_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late purchases a 1-minute watermark would drop with daily micro-batches."""
    return lateness.late_purchases(_read_purchases(spark, data_dir), Windowing())


TRANSACTION_LATE_RECORDS_SQL = f"""
SELECT partition_no, record_offset, user_id, amount, event_time, watermark_time
FROM ({PURCHASE_LATENESS_SQL}) WHERE is_late
"""


def transaction_watermark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare data loss for watermark delays from 1 minute to 2 days, with daily micro-batches."""
    return lateness.watermark_losses(_read_purchases(spark, data_dir), Windowing())


WATERMARK_LOSSES_SQL = f"""
WITH choices AS (SELECT unnest([60, 600, 3600, 21600, 86400, 172800]) AS lateness_seconds),
judged AS (
    SELECT amount, epoch_ms(watermark_time) + 60000 - epoch_ms(window_end) AS behind_ms
    FROM ({PURCHASE_LATENESS_SQL})
)
SELECT lateness_seconds, (SELECT count(*) FROM judged) - count(behind_ms) AS kept_count,
       count(behind_ms) AS late_count, coalesce(sum(amount), 0) AS late_amount
FROM choices LEFT JOIN judged ON behind_ms >= lateness_seconds * 1000 GROUP BY lateness_seconds
"""


def transaction_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily quantiles of the delay from event time to arrival in the topic."""
    return lateness.delay_quantiles(_read_purchases(spark, data_dir))


def transaction_daily_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily totals per user to a warehouse table and return its contents."""
    database = create_empty_database(spark, "purchases")
    daily_totals = jobs.write_daily_user_totals(
        _read_records(spark, data_dir), database
    ).read()
    return daily_totals.select("event_date", *daily_totals.drop("event_date").columns)


TRANSACTION_DAILY_USER_TOTALS_SQL = f"""
SELECT event_time::DATE AS event_date, user_id, {PURCHASE_MEASURES_SQL},
       count(DISTINCT window_start) AS active_windows, max(in_window) AS peak_window_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY window_start, user_id) AS in_window
    FROM ({TIMED_PURCHASES_SQL})
) GROUP BY ALL
"""


def transaction_top_products_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by purchase count for each hour."""
    return purchase_totals.top_products_hourly(_read_purchases(spark, data_dir))


TRANSACTION_TOP_PRODUCTS_HOURLY_SQL = f"""
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, product_id)::INT AS place,
       product_id, {PURCHASE_MEASURES_SQL}
FROM (SELECT *, date_trunc('hour', event_time) AS hour_start FROM ({TIMED_PURCHASES_SQL}))
WHERE product_id IS NOT NULL GROUP BY hour_start, product_id QUALIFY place <= 5
"""


def transaction_leaderboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the running top five products by purchase count and return the final ranking."""
    output_path, run = new_backlog_run(spark, "leaderboard")
    streams.start_leaderboard(
        spark, _open_transaction_topic(data_dir), output_path, run
    ).awaitTermination()
    return streams.leaderboard_table(spark, output_path).read()


TRANSACTION_LEADERBOARD_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS place, product_id,
       {PURCHASE_MEASURES_SQL}
FROM ({TIMED_PURCHASES_SQL}) WHERE product_id IS NOT NULL GROUP BY product_id QUALIFY place <= 5
"""


def transaction_resend_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the purchase stream and return the distinct purchases."""
    output_path, run = new_backlog_run(spark, "distinct-purchases")
    streams.start_resend_filter(
        spark, _open_transaction_topic(data_dir), output_path, run
    ).awaitTermination()
    return streams.distinct_purchases_log(spark, output_path).read()


DISTINCT_PURCHASES_SQL = f"""
SELECT DISTINCT user_id, product_id, amount, event_time FROM ({TIMED_PURCHASES_SQL})
"""


def transaction_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream purchase totals per product over a 5-minute window that slides every minute."""
    topic = _open_transaction_topic(data_dir)
    return process_backlog_to_table(
        spark, topic, streams.start_sliding_totals, streams.sliding_totals_table
    )


PRODUCT_SLIDING_TOTALS_SQL = f"""
SELECT date_trunc('minute', event_time) - to_minutes(back) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, product_id, {PURCHASE_MEASURES_SQL}
FROM (SELECT event_time, product_id, amount, unnest(range(5)) AS back FROM ({TIMED_PURCHASES_SQL}))
GROUP BY window_start, product_id
"""


def transaction_session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the purchase stream by user and return the closed sessions."""
    output_path, run = new_backlog_run(spark, "sessions")
    sink = sinks.parquet_folder(output_path)
    streams.start_sessions(
        spark, _open_transaction_topic(data_dir), sink, run
    ).awaitTermination()
    return spark.read.schema(streams.SESSION_SCHEMA).parquet(output_path)


CLOSED_SESSIONS_SQL = f"""
WITH bought AS ({TIMED_PURCHASES_SQL}), marked AS (
    SELECT user_id, amount, event_time, event_ms - lag(event_ms) OVER in_time > 300000 AS opens
    FROM bought WINDOW in_time AS (PARTITION BY user_id ORDER BY event_ms)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
    FROM marked
)
SELECT user_id, min(event_time) AS session_start,
       max(event_time) + INTERVAL 5 MINUTE AS session_end, {PURCHASE_MEASURES_SQL}
FROM numbered GROUP BY user_id, session_no
HAVING session_end <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM bought)
"""


def transaction_age_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream window totals by the buyer's age in ``user_loads``: over 26, up to 26 or unknown."""
    output_path, run = new_backlog_run(spark, "age-totals")
    user_loads = read_table(spark, data_dir, "user_loads")
    streams.start_age_totals(
        spark, _open_transaction_topic(data_dir), user_loads, output_path, run
    ).awaitTermination()
    return streams.age_totals_table(spark, output_path).read()


AGE_CLASS_TOTALS_SQL = f"""
WITH ages AS (
    SELECT 'user' || id AS user_id, max(age) AS age
    FROM (SELECT * FROM user_loads QUALIFY load_no = max(load_no) OVER (PARTITION BY id))
    GROUP BY id
)
SELECT window_start,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age > 26 THEN 'over_26' ELSE 'up_to_26' END
           AS age_class,
       {PURCHASE_MEASURES_SQL}
FROM ({TIMED_PURCHASES_SQL}) LEFT JOIN ages USING (user_id) GROUP BY ALL
"""


def transaction_active_users_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the approximate count of distinct buyers per hour."""
    topic = _open_transaction_topic(data_dir)
    return process_backlog_to_table(
        spark, topic, streams.start_active_users, streams.active_users_table
    )
