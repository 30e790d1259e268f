"""Queries that replay a table through a streaming job and return the final contents of its sink."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics.merchants import risky_merchants
from tillwatch.jobs.incremental import read_merchant_risk
from tillwatch.ml.model import FraudModel
from tillwatch.plans.shared_sql import (
    ARRIVAL_NUMBER,
    COLUMNS,
    DECODED_MESSAGES,
    DEDUPED_MESSAGES,
    DEDUPED_VALID_FILE_ROWS,
    FRAUD_COUNT,
    MASKED_COLUMNS,
    MESSAGE_FIELDS,
    PAYMENTS,
    IS_REASONABLE_FRAUD_RATE,
    RISK_LEVEL,
    TIERS,
    TOTAL_AMOUNT,
    build_merchant_risk_sql,
)
from tillwatch.plans.workspace import QueryWorkspace
from tillwatch.scratch import materialize
from tillwatch.sources.dataset import load
from tillwatch.streaming import bursts, feeds, totals


def stream_masked_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic into a feed of cleaned, masked and classified transactions."""
    workspace = QueryWorkspace(spark, data_dir, "masked-feed")
    output_path = workspace.path("feed")
    rejects_table = workspace.table("rejects")
    workspace.replay(
        "topic_messages",
        lambda df: feeds.start_masked_feed(
            df, output_path, rejects_table, workspace.progress
        ),
    )
    return feeds.read_feed(spark, output_path)


STREAM_MASKED_FEED_SQL = f"""
    SELECT * REPLACE ({MASKED_COLUMNS}), {TIERS} FROM (SELECT {COLUMNS} FROM {DEDUPED_MESSAGES}) WHERE amount > 0
"""


def stream_merchant_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant risk table as maintained straight from the topic."""
    workspace = QueryWorkspace(spark, data_dir, "merchant-risk")
    output_path = workspace.path("merchant_risk")
    workspace.replay(
        "topic_messages",
        lambda df: totals.start_merchant_risk(df, output_path, workspace.progress),
    )
    return read_merchant_risk(spark, output_path)


STREAM_MERCHANT_RISK_SQL = build_merchant_risk_sql(DEDUPED_MESSAGES)


def stream_hourly_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and fraud counts by event hour and risk level as files arrive."""
    workspace = QueryWorkspace(spark, data_dir, "hourly-fraud")
    output_path = workspace.path("hourly_fraud")
    workspace.replay(
        "file_transactions",
        lambda df: totals.start_hourly_fraud(df, output_path, workspace.progress),
    )
    return totals.read_hourly_fraud(spark, output_path)


STREAM_HOURLY_FRAUD_SQL = f"""
    SELECT date_trunc('hour', timestamp) AS hour_start, {RISK_LEVEL} AS risk_level, count(*) AS txn_count,
           {TOTAL_AMOUNT} AS total_amount, {FRAUD_COUNT} AS fraud_count
    FROM {DEDUPED_VALID_FILE_ROWS} GROUP BY ALL
"""


def stream_account_7d_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each account's volume over sliding windows of seven calendar days as transactions arrive."""
    workspace = QueryWorkspace(spark, data_dir, "account-volume")
    output_path = workspace.path("account_volume")
    workspace.replay(
        "raw_transactions",
        lambda df: totals.start_account_volume(df, output_path, workspace.progress),
    )
    return totals.read_account_volume(spark, output_path)


STREAM_ACCOUNT_7D_VOLUME_SQL = f"""
    SELECT account_number, end_date, count(*) AS txn_count_7d, {TOTAL_AMOUNT} AS amount_sum_7d
    FROM (SELECT *, timestamp::DATE + unnest([0, 1, 2, 3, 4, 5, 6]) AS end_date FROM {PAYMENTS})
    WHERE account_number IS NOT NULL AND end_date IS NOT NULL GROUP BY ALL
"""


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for bursts of four or more payments on an account, with gaps of at most ten minutes."""
    workspace = QueryWorkspace(spark, data_dir, "bursts")
    output_path = workspace.path("alerts")
    workspace.replay(
        "raw_transactions",
        lambda df: bursts.start_burst_alerts(df, output_path, workspace.progress),
    )
    return bursts.read_burst_alerts(spark, output_path)


STREAM_VELOCITY_ALERTS_SQL = f"""
    WITH paused AS (
        SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY account_number ORDER BY timestamp) + INTERVAL 10 MINUTE
                  AS after_pause
        FROM {PAYMENTS} WHERE account_number IS NOT NULL AND timestamp IS NOT NULL
    ), numbered AS (
        SELECT *, sum(if(after_pause, 1, 0)) OVER (PARTITION BY account_number ORDER BY timestamp) AS burst
        FROM paused
    )
    SELECT account_number, min(timestamp) AS first_at, max(timestamp) AS last_at, count(*) AS txn_count,
           {TOTAL_AMOUNT} AS total_amount
    FROM numbered GROUP BY account_number, burst HAVING txn_count >= 4
"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topic's data quality metrics per arrival hour."""
    workspace = QueryWorkspace(spark, data_dir, "topic-health")
    output_path = workspace.path("topic_health")
    workspace.replay(
        "topic_messages",
        lambda df: totals.start_quality_monitor(df, output_path, workspace.progress),
    )
    return totals.read_topic_health(spark, output_path)


STREAM_QUALITY_MONITOR_SQL = f"""
    WITH valid AS (
        SELECT partition_id, msg_offset, amount, is_fraud, {ARRIVAL_NUMBER} AS arrival
        FROM {DECODED_MESSAGES} WHERE reject_reason IS NULL
    )
    SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS message_count,
           count(*) - count(arrival) AS invalid_count, count(*) FILTER (arrival > 1) AS repeat_count,
           count(*) FILTER (amount <= 0) AS bad_amount_count, avg(is_fraud) AS fraud_rate,
           {IS_REASONABLE_FRAUD_RATE} AS fraud_rate_reasonable
    FROM topic_messages LEFT JOIN valid USING (partition_id, msg_offset) GROUP BY arrival_hour
"""


def stream_risky_merchant_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for incoming payments at merchants whose staged fraud rate is at least twice the overall rate."""
    workspace = QueryWorkspace(spark, data_dir, "merchant-alerts")
    watchlist_df = materialize(
        risky_merchants(load(spark, data_dir, "raw_transactions"))
    )
    output_path = workspace.path("alerts")
    workspace.replay(
        "topic_messages",
        lambda df: feeds.start_merchant_alerts(
            df, watchlist_df, output_path, workspace.progress
        ),
    )
    return feeds.read_feed(spark, output_path)


STREAM_RISKY_MERCHANT_ALERTS_SQL = f"""
    WITH risky AS (
        SELECT merchant, count(*) AS history_count, avg(is_fraud) AS merchant_rate, sum(is_fraud) AS frauds
        FROM {PAYMENTS} WHERE is_fraud IN (0, 1) GROUP BY merchant
        QUALIFY frauds > 0 AND frauds * sum(history_count) OVER () >= 2 * history_count * sum(frauds) OVER ()
    )
    SELECT transaction_id, merchant, amount, history_count, merchant_rate
    FROM {DEDUPED_MESSAGES} JOIN risky USING (merchant) WHERE amount > 0
"""


def stream_score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the file rows, save and reload it, then score topic messages as they arrive."""
    workspace = QueryWorkspace(spark, data_dir, "scoring")
    FraudModel.fit(load(spark, data_dir, "file_transactions")).save(
        spark, workspace.path("model")
    )
    model = FraudModel.load(spark, workspace.path("model"))
    output_path = workspace.path("scores")
    workspace.replay(
        "topic_messages",
        lambda df: feeds.start_scoring(df, model, output_path, workspace.progress),
    )
    return feeds.read_feed(spark, output_path)


def stream_dedup_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried messages by transaction ID, retaining state for only one hour."""
    workspace = QueryWorkspace(spark, data_dir, "retry-filter")
    output_path = workspace.path("admitted")
    workspace.replay(
        "topic_messages",
        lambda df: feeds.start_retry_filter(df, output_path, workspace.progress),
    )
    return feeds.read_feed(spark, output_path).drop("payload")


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by transaction ID across the topic's full history."""
    workspace = QueryWorkspace(spark, data_dir, "dedup")
    output_path = workspace.path("admitted")
    workspace.replay(
        "topic_messages",
        lambda df: feeds.start_exact_dedup(df, output_path, workspace.progress),
    )
    return feeds.read_feed(spark, output_path).drop("payload")


STREAM_DEDUP_SQL = f"""
    SELECT partition_id, msg_offset, transaction_id, arrived_at FROM ({MESSAGE_FIELDS})
    WHERE transaction_id IS NOT NULL QUALIFY {ARRIVAL_NUMBER} = 1
"""
