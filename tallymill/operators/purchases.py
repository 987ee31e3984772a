"""Encode, decode and validate the JSON purchase records of the transactions topic.

A record's value is one object with ``user_id`` and ``product_id`` (strings), ``amount`` (a number)
and ``timestamp`` (integer epoch milliseconds). All functions also support streaming DataFrames.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    current_timestamp,
    least,
    lit,
    octet_length,
    struct,
    timestamp_millis,
    to_json,
    unix_millis,
    when,
)

from tallymill.functions.evaluation import evaluate_once
from tallymill.functions.json import (
    ends_at_first_brace,
    is_one_json_object,
    parse_json_fields,
)
from tallymill.functions.parsing import finite_or_null
from tallymill.functions.time import epoch_instant
from tallymill.operators.time_windows import Watermark, trailing_watermark

MESSAGE_SCHEMA = "user_id string, product_id string, amount double, timestamp bigint"
PURCHASE_SCHEMA = (
    "user_id string, product_id string, amount double, event_time timestamp"
)
PURCHASE_COLUMNS = ("user_id", "product_id", "amount", "event_time")


def encode(purchases: DataFrame) -> DataFrame:
    """Serialize user_id, product_id, amount and created_at as JSON records keyed by user.

    Amounts are rounded to cents, with ties away from zero. JSON cannot represent NaN or infinity,
    so these amounts are omitted, like nulls.
    """
    message = struct(
        "user_id",
        "product_id",
        F.round(finite_or_null(col("amount")), 2).alias("amount"),
        unix_millis("created_at").alias("timestamp"),
    )
    return purchases.select(
        col("user_id").alias("record_key"), to_json(message).alias("record_value")
    )


def decode(
    records: DataFrame, epoch_unit: str = "ms", allow_any_year: bool = False
) -> DataFrame:
    """Add the parsed purchase fields and a ``readable`` flag to every record.

    A missing or invalid field becomes null without affecting the others. All fields are null if the
    value is not exactly one JSON object. The epoch unit is never inferred. Timestamps outside the
    years 1970 to 2999 are invalid unless ``allow_any_year`` is set.

    Each record is parsed once. Full syntax validation only runs on the few percent of records that
    lack a field or may have content beyond the object.
    """
    payload = col("record_value").cast("string")
    message = col("message")
    readable = col("readable")
    fields = ("user_id", "product_id", "amount", "timestamp")
    has_all_fields = reduce(and_, [message[name].isNotNull() for name in fields])
    is_readable = when(has_all_fields & ends_at_first_brace(payload), True).otherwise(
        is_one_json_object(payload)
    )
    event_time = epoch_instant(message["timestamp"], epoch_unit, allow_any_year)
    parsed = records.withColumn("message", parse_json_fields(payload, MESSAGE_SCHEMA))
    validated = parsed.withColumn("is_readable", is_readable)
    return validated.withColumn("readable", evaluate_once(col("is_readable"))).select(
        *records.columns,
        "readable",
        when(readable, message["user_id"]).alias("user_id"),
        when(readable, message["product_id"]).alias("product_id"),
        when(readable, finite_or_null(message["amount"])).alias("amount"),
        when(readable, event_time).alias("event_time"),
    )


def parse_timed_purchases(
    records: DataFrame, epoch_unit: str = "ms", allow_any_year: bool = False
) -> DataFrame:
    """Decode records and keep those with an event time, as only these count toward totals."""
    return decode(records, epoch_unit, allow_any_year).filter(
        col("event_time").isNotNull()
    )


def with_rejection_reason(decoded: DataFrame) -> DataFrame:
    """Add a ``reason`` column naming the first failed check, or null for a valid record."""
    reason = (
        when(coalesce(octet_length("record_value"), lit(0)) == 0, "no_value")
        .when(~col("readable"), "unreadable")
        .when(col("event_time").isNull(), "no_timestamp")
        .when(col("user_id").isNull(), "no_user")
        .when(col("product_id").isNull(), "no_product")
        .when(col("amount").isNull(), "no_amount")
    )
    return decoded.withColumn("reason", reason)


def _shift_timestamp(time_col: str, millis: int) -> Column:
    return timestamp_millis(unix_millis(time_col) + millis).alias(time_col)


def flag_resends(
    purchases: DataFrame,
    retention: timedelta,
    watermark: Watermark = trailing_watermark,
) -> DataFrame:
    """Return all purchases, plus an ``is_resend`` row for each one seen in an earlier batch.

    Streaming queries must use update mode. Purchases stay in state until they are ``retention``
    older than the latest event time, capped at arrival time. Spark uses the lower of the two
    watermarks, so a clock that runs ahead cannot evict state early. State is only used to flag
    resends, so a purchase behind the watermark still passes through.

    A streaming ``dropDuplicates`` would send every duplicate from a producer stuck in a retry loop
    to one task. Partial aggregation collapses them before the shuffle. The aggregation emits a
    purchase in each batch that contains it, and differing batch timestamps indicate a resend.
    """
    *value_cols, time_col = PURCHASE_COLUMNS
    capped = purchases.select(
        *PURCHASE_COLUMNS, least(time_col, "appended_at").alias("trusted")
    )
    passthrough = watermark(capped, "trusted", retention).drop("trusted")
    # The watermark starts at the epoch and rejects timestamps equal to it, so shift them by 1 ms.
    shifted = purchases.select(
        *value_cols, _shift_timestamp(time_col, 1), current_timestamp().alias("seen_at")
    )
    grouped = watermark(shifted, time_col, retention).groupBy(*PURCHASE_COLUMNS)
    resends = grouped.agg(
        (F.min("seen_at") < F.max("seen_at")).alias("is_resend")
    ).filter("is_resend")
    resend_flags = resends.select(
        *value_cols, _shift_timestamp(time_col, -1), "is_resend"
    )
    return passthrough.withColumn("is_resend", lit(False)).unionByName(resend_flags)


def deduplicate_purchases(flagged: DataFrame) -> DataFrame:
    """Deduplicate one batch of :func:`flag_resends` output and drop known resends."""
    deduped = flagged.groupBy(*PURCHASE_COLUMNS).agg(
        bool_or("is_resend").alias("is_resend")
    )
    return deduped.filter(~col("is_resend")).drop("is_resend")
