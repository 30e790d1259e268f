"""Streaming jobs that maintain running totals, each with a matching reader function.

Each batch is aggregated and added to a ledger. There is no watermark, so arbitrarily late rows still update the totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tillwatch.analytics import measures
from tillwatch.analytics.merchants import merchant_totals
from tillwatch.functions.numbers import ratio
from tillwatch.functions.predicates import all_not_null, is_payment
from tillwatch.functions.tiers import risk_level
from tillwatch.functions.times import (
    date_of,
    truncate_to_hour,
    explode_window_end_dates,
)
from tillwatch.jobs.incremental import merchant_ledger
from tillwatch.jobs.ledger import Ledger
from tillwatch.operators.cleaning import filter_accepted, drop_invalid
from tillwatch.operators.quality import is_reasonable_fraud_rate
from tillwatch.schema import ARRIVAL_ORDER_COLUMNS, TOTAL_AMOUNT_TYPE
from tillwatch.sources.messages import decode
from tillwatch.streaming.progress import StreamCheckpoint


def start_merchant_risk(
    messages: DataFrame, path: str, progress: StreamCheckpoint
) -> StreamingQuery:
    """Keep merchant risk current from the topic, for ``incremental.read_merchant_risk``.

    The first valid message of each id counts.
    """
    ledger = merchant_ledger(
        messages.sparkSession, progress.claim(messages.sparkSession, path)
    )
    valid_df = filter_accepted(decode(messages)).select(
        *ARRIVAL_ORDER_COLUMNS, "transaction_id", "merchant", "amount", "is_fraud"
    )

    def process_batch(_: DataFrame, deduplicated_df: DataFrame, batch_id: str) -> None:
        ledger.add(batch_id, merchant_totals(deduplicated_df))

    return progress.for_each_first_arrival(valid_df, process_batch)


def start_hourly_fraud(
    file_rows: DataFrame, path: str, progress: StreamCheckpoint
) -> StreamingQuery:
    """Maintain volume and fraud totals by event hour and risk level as files arrive, using the first valid row per id."""
    ledger = _open_hourly_ledger(
        file_rows.sparkSession, progress.claim(file_rows.sparkSession, path)
    )
    group_keys = {
        "hour_start": truncate_to_hour("timestamp"),
        "risk_level": risk_level(col("amount")),
    }
    valid_df = (
        drop_invalid(file_rows)
        .withColumns(group_keys)
        .select("row_id", "transaction_id", *group_keys, "amount", "is_fraud")
    )

    def process_batch(_: DataFrame, deduplicated_df: DataFrame, batch_id: str) -> None:
        totals = deduplicated_df.groupBy(*group_keys).agg(
            measures.txn_count(), measures.total_amount(), measures.fraud_count()
        )
        ledger.add(batch_id, totals)

    return progress.for_each_first_arrival(valid_df, process_batch, ["row_id"])


def read_hourly_fraud(spark: SparkSession, path: str) -> DataFrame:
    """Return the current totals written by ``start_hourly_fraud``."""
    return _open_hourly_ledger(spark, path).read()


def start_account_volume(
    staged: DataFrame, path: str, progress: StreamCheckpoint
) -> StreamingQuery:
    """Maintain per-account payment totals over seven-day sliding windows, keyed by ``end_date``.

    Payments are pre-aggregated by day before being exploded into their seven windows.
    """
    ledger = _open_volume_ledger(
        staged.sparkSession, progress.claim(staged.sparkSession, path)
    )
    payments = staged.filter(
        is_payment() & all_not_null("account_number", "timestamp")
    ).withColumn("day", date_of("timestamp"))

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        by_account_day = batch_df.groupBy("account_number", "day")
        daily_totals = by_account_day.agg(
            count("*").alias("txn_count_7d"), F.sum("amount").alias("amount_sum_7d")
        )
        ledger.add(
            batch_id,
            daily_totals.withColumn("end_date", explode_window_end_dates("day", 7)),
        )

    return progress.for_each_batch(
        payments.select("account_number", "day", "amount"), process_batch
    )


def read_account_volume(spark: SparkSession, path: str) -> DataFrame:
    """Return the current totals written by ``start_account_volume``."""
    return _open_volume_ledger(spark, path).read()


def start_quality_monitor(
    messages: DataFrame, path: str, progress: StreamCheckpoint
) -> StreamingQuery:
    """Maintain data quality metrics per arrival hour: invalid messages, duplicates, non-positive amounts and fraud rate."""
    ledger = _open_health_ledger(
        messages.sparkSession, progress.claim(messages.sparkSession, path)
    )
    arrival_hour = truncate_to_hour("arrived_at").alias("arrival_hour")
    decoded_df = decode(messages).select(
        *ARRIVAL_ORDER_COLUMNS, "transaction_id", "amount", "is_fraud", "reject_reason"
    )

    def process_batch(
        batch_df: DataFrame, deduplicated_df: DataFrame, batch_id: str
    ) -> None:
        counts = batch_df.groupBy(arrival_hour).agg(
            count("*").alias("message_count"),
            count("reject_reason").alias("invalid_count"),
            count_if(col("amount") <= 0).alias("bad_amount_count"),
            F.sum("is_fraud").alias("label_sum"),
            count("is_fraud").alias("label_count"),
        )
        new_id_counts = deduplicated_df.groupBy(arrival_hour).agg(
            count("*").alias("new_id_count")
        )
        ledger.add(
            batch_id,
            counts.unionByName(new_id_counts, allowMissingColumns=True).fillna(0),
        )

    return progress.for_each_first_arrival(decoded_df, process_batch)


def read_topic_health(spark: SparkSession, path: str) -> DataFrame:
    """Return the current data quality metrics from ``start_quality_monitor``."""
    totals = _open_health_ledger(spark, path).read()
    fraud_rate = ratio("label_sum", "label_count")
    return totals.select(
        "arrival_hour",
        "message_count",
        "invalid_count",
        (col("message_count") - col("invalid_count") - col("new_id_count")).alias(
            "repeat_count"
        ),
        "bad_amount_count",
        fraud_rate.alias("fraud_rate"),
        is_reasonable_fraud_rate(fraud_rate).alias("fraud_rate_reasonable"),
    )


def _open_hourly_ledger(spark: SparkSession, path: str) -> Ledger:
    measure_schema = (
        f"txn_count bigint, total_amount {TOTAL_AMOUNT_TYPE}, fraud_count bigint"
    )
    return Ledger(
        spark, path, "hour_start timestamp_ntz, risk_level string", measure_schema
    )


def _open_volume_ledger(spark: SparkSession, path: str) -> Ledger:
    measure_schema = f"txn_count_7d bigint, amount_sum_7d {TOTAL_AMOUNT_TYPE}"
    return Ledger(spark, path, "account_number string, end_date date", measure_schema)


def _open_health_ledger(spark: SparkSession, path: str) -> Ledger:
    measure_columns = (
        "message_count",
        "invalid_count",
        "new_id_count",
        "bad_amount_count",
        "label_sum",
        "label_count",
    )
    return Ledger(
        spark,
        path,
        "arrival_hour timestamp_ntz",
        ", ".join(f"{name} bigint" for name in measure_columns),
    )
