"""Queries about merchants."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import merchant_names, merchants
from tillwatch.plans.shared_sql import (
    FRAUD_RATE,
    FRAUD_COUNT,
    PAYMENTS,
    TOTAL_AMOUNT,
    build_merchant_risk_sql,
)
from tillwatch.sources.dataset import load


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten merchants with the highest fraud rate."""
    return merchants.top_merchants(
        merchants.merchant_risk(load(spark, data_dir, "raw_transactions"))
    )


TOP_MERCHANTS_SQL = f"""
    SELECT row_number() OVER (ORDER BY fraud_rate_pct DESC NULLS LAST, merchant NULLS LAST)::INTEGER AS position, *
    FROM ({build_merchant_risk_sql("raw_transactions")}) QUALIFY position <= 10
"""


def merchant_risk_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95% Wilson confidence interval for each merchant's fraud rate."""
    return merchants.risk_intervals(load(spark, data_dir, "raw_transactions"))


MERCHANT_RISK_INTERVALS_SQL = f"""
    WITH counted AS (
        SELECT merchant, count(*) AS n, {FRAUD_COUNT} AS k, k / n AS p, 1.96::DOUBLE AS z
        FROM {PAYMENTS} WHERE is_fraud IN (0, 1) GROUP BY merchant
    ), parts AS (
        SELECT *, p + z * z / (2 * n) AS centre, z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS margin FROM counted
    )
    SELECT merchant, n AS txn_count, k AS fraud_count,
           if(k = 0, 0, (centre - margin) / (1 + z * z / n)) AS rate_low,
           if(k = n, 1, (centre + margin) / (1 + z * z / n)) AS rate_high,
           rate_low > (SELECT sum(k) / sum(n) FROM counted) AS elevated
    FROM parts
"""


def merchant_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in each merchant's fraud rate."""
    return merchants.weekly_fraud_rate_change(load(spark, data_dir, "raw_transactions"))


MERCHANT_WEEKLY_CHANGE_SQL = f"""
    WITH weekly AS (
        SELECT merchant, date_trunc('week', timestamp)::DATE AS week_start, count(*) AS txn_count,
               {FRAUD_COUNT} AS fraud_count, {FRAUD_RATE} AS fraud_rate
        FROM {PAYMENTS} WHERE is_fraud IN (0, 1) AND timestamp IS NOT NULL GROUP BY ALL
    )
    SELECT w.*, p.fraud_rate AS previous_rate, w.fraud_rate - p.fraud_rate AS rate_change
    FROM weekly w LEFT JOIN weekly p ON p.merchant IS NOT DISTINCT FROM w.merchant AND p.week_start = w.week_start - 7
"""


def top_loss_merchants_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten merchants with the highest fraud losses in each city."""
    return merchants.top_losses_per_location(load(spark, data_dir, "raw_transactions"))


TOP_LOSS_MERCHANTS_PER_LOCATION_SQL = f"""
    SELECT location, row_number() OVER (PARTITION BY location ORDER BY sum(amount) DESC, merchant)::INTEGER AS position,
           merchant, count(*) AS fraud_count, {TOTAL_AMOUNT} AS fraud_amount,
           sum(amount)::DOUBLE / sum(sum(amount)) OVER (PARTITION BY location) AS loss_share
    FROM {PAYMENTS} WHERE is_fraud = 1 AND location IS NOT NULL AND merchant IS NOT NULL
    GROUP BY location, merchant QUALIFY position <= 10
"""


def merchant_rate_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its merchant's point-in-time fraud rate as of the start of the payment's hour."""
    return merchants.fraud_rate_as_of(load(spark, data_dir, "raw_transactions"))


MERCHANT_RATE_AS_OF_SQL = f"""
    SELECT t.transaction_id, date_trunc('hour', t.timestamp) AS as_of, count(k.is_fraud) AS known_count,
           count(*) FILTER (k.is_fraud = 1) AS known_frauds, avg(k.is_fraud) AS known_rate
    FROM {PAYMENTS} t LEFT JOIN (SELECT * FROM {PAYMENTS} WHERE is_fraud IN (0, 1)) k
      ON k.merchant = t.merchant AND k.transaction_id <> t.transaction_id
     AND k.ingested_at < date_trunc('hour', t.timestamp)
    GROUP BY ALL
"""


def compromise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants that victims used in the week before their first fraudulent transaction."""
    return merchants.compromise_points(load(spark, data_dir, "raw_transactions"))


COMPROMISE_POINTS_SQL = f"""
    SELECT merchant,
           count(DISTINCT account_number)
               FILTER (timestamp >= first_fraud - INTERVAL 168 HOUR AND timestamp < first_fraud) AS exposed_victims,
           count(DISTINCT account_number) AS account_count, exposed_victims / account_count AS victim_share
    FROM (
        SELECT *, min(timestamp) FILTER (is_fraud = 1) OVER (PARTITION BY account_number) AS first_fraud
        FROM {PAYMENTS} WHERE account_number IS NOT NULL AND merchant IS NOT NULL AND timestamp IS NOT NULL
    )
    GROUP BY merchant HAVING exposed_victims > 0
"""


def merchant_risk_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud metrics by merchant name after normalizing case, whitespace and Unicode form."""
    return merchant_names.risk_by_normalized_name(
        load(spark, data_dir, "raw_transactions")
    )


MERCHANT_RISK_NORMALIZED_SQL = rf"""
    SELECT nullif(trim(regexp_replace(lower(nfc_normalize(merchant)), '[ \t\n\r]+', ' ', 'g'), ' '), '')
               AS merchant_key,
           first(merchant ORDER BY uses DESC, merchant) FILTER (merchant IS NOT NULL) AS display_name,
           count(DISTINCT merchant) AS spellings, count(*) AS txn_count, {TOTAL_AMOUNT} AS total_amount,
           {FRAUD_COUNT} AS fraud_count, {FRAUD_RATE} AS fraud_rate
    FROM (SELECT *, count(*) OVER (PARTITION BY merchant) AS uses FROM {PAYMENTS})
    GROUP BY merchant_key
"""


def merchant_fuzzy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud metrics by business, fuzzy matching names with typos, branch numbers or appended text."""
    return merchant_names.risk_by_business(load(spark, data_dir, "raw_transactions"))
