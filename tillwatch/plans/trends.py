"""Queries that compute exact or sketch-based aggregates of volume and fraud."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import sketches, trends
from tillwatch.plans.shared_sql import (
    FRAUD_RATE,
    FRAUD_COUNT,
    LABELLED_COUNT,
    PAYMENTS,
    TIERS,
    TOTAL_AMOUNT,
    build_rounded_mean_sql,
)
from tillwatch.sources.dataset import load


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, fraud count, fraud percentage, and total and mean amount across all file rows."""
    return trends.summary(load(spark, data_dir, "file_transactions"))


DATASET_SUMMARY_SQL = f"""
    SELECT count(*) AS row_count, coalesce(sum(is_fraud), 0)::BIGINT AS fraud_count,
           {build_rounded_mean_sql("is_fraud::BIGINT * 100", 1)}::DOUBLE AS fraud_pct, coalesce({TOTAL_AMOUNT}, 0) AS total_amount,
           {build_rounded_mean_sql("amount", 2)}::DECIMAL(13,2) AS avg_amount
    FROM file_transactions
"""


def risk_tier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume and fraud metrics by risk level, amount bucket and transaction type, with subtotals."""
    return trends.tier_totals(load(spark, data_dir, "raw_transactions"))


RISK_TIER_TOTALS_SQL = f"""
    SELECT (3 - bit_count(grouping(risk_level, amount_bucket, transaction_type)))::INTEGER AS depth,
           risk_level, amount_bucket, transaction_type, count(*) AS txn_count, {TOTAL_AMOUNT} AS total_amount,
           {FRAUD_COUNT} AS fraud_count, coalesce(sum(amount) FILTER (is_fraud = 1), 0)::DECIMAL(22,2) AS fraud_amount,
           {FRAUD_RATE} AS fraud_rate
    FROM (SELECT *, {TIERS} FROM {PAYMENTS})
    GROUP BY ROLLUP (risk_level, amount_bucket, transaction_type) HAVING txn_count > 0
"""


def location_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily volume, daily fraud rate and trailing seven-day fraud rate."""
    return trends.location_trend(load(spark, data_dir, "raw_transactions"))


LOCATION_FRAUD_TREND_SQL = f"""
    SELECT *, sum(fraud_count) OVER w / nullif(sum(labelled_count) OVER w, 0) AS fraud_rate_7d
    FROM (
        SELECT location, timestamp::DATE AS event_date, count(*) AS txn_count, {TOTAL_AMOUNT} AS total_amount,
               {LABELLED_COUNT} AS labelled_count, {FRAUD_COUNT} AS fraud_count, {FRAUD_RATE} AS fraud_rate
        FROM {PAYMENTS} WHERE timestamp IS NOT NULL GROUP BY ALL
    )
    WINDOW w AS (PARTITION BY location ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING)
"""


def ingest_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics on the lag between event time and ingestion into staging."""
    return trends.ingest_lag(load(spark, data_dir, "raw_transactions"))


INGEST_LAG_BY_HOUR_SQL = """
    SELECT date_trunc('hour', ingested_at) AS ingest_hour, count(*) AS row_count,
           count(*) FILTER (lag > 3600000000) AS late_rows, count(*) FILTER (lag < 0) AS future_rows,
           list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag_us,
           list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag_us, max(lag) AS max_lag_us
    FROM (SELECT ingested_at, epoch_us(ingested_at) - epoch_us(timestamp) AS lag FROM raw_transactions)
    WHERE lag IS NOT NULL GROUP BY ingest_hour
"""


def approx_merchant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts and distinct defrauded accounts per merchant."""
    return sketches.approx_accounts_per_merchant(
        load(spark, data_dir, "raw_transactions")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per transaction type and fraud label."""
    return sketches.amount_quantiles(load(spark, data_dir, "raw_transactions"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts and merchants with at least 0.5% of all traffic."""
    return sketches.heavy_hitters(load(spark, data_dir, "raw_transactions"))


def approx_active_accounts_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active accounts per day and over the trailing seven days."""
    return sketches.approx_active_accounts(load(spark, data_dir, "raw_transactions"))
