"""Queries about accounts and their payment sequences."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import accounts, patterns
from tillwatch.plans.shared_sql import (
    ACCOUNT_TOKEN,
    FRAUD_COUNT,
    PAYMENTS,
    TOTAL_AMOUNT,
)
from tillwatch.sources.dataset import load

_TIMESTAMPED_PAYMENTS = f"(SELECT * FROM {PAYMENTS} WHERE account_number IS NOT NULL AND timestamp IS NOT NULL)"


def rolling_7d_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its account's payment count and total amount over the trailing seven days."""
    return accounts.rolling_volume(load(spark, data_dir, "raw_transactions"))


ROLLING_7D_VOLUME_SQL = f"""
    SELECT t.transaction_id, t.account_number, t.timestamp, t.amount,
           nullif(count(w.amount), 0) AS txn_count_7d, sum(w.amount)::DECIMAL(22,2) AS amount_sum_7d
    FROM {PAYMENTS} t LEFT JOIN {PAYMENTS} w
      ON w.account_number = t.account_number AND w.timestamp BETWEEN t.timestamp - INTERVAL 168 HOUR AND t.timestamp
    GROUP BY ALL
"""


def account_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for each payment from its account's earlier payments."""
    return accounts.history_features(load(spark, data_dir, "raw_transactions"))


ACCOUNT_HISTORY_FEATURES_SQL = f"""
    SELECT t.transaction_id, count(h.amount) AS prior_count,
           count(*) FILTER (h.timestamp >= t.timestamp - INTERVAL 1 HOUR) AS count_1h,
           count(*) FILTER (h.timestamp >= t.timestamp - INTERVAL 24 HOUR) AS count_24h,
           min(epoch_us(t.timestamp) - epoch_us(h.timestamp)) AS gap_us,
           t.amount::DOUBLE / avg(h.amount) AS amount_ratio,
           if(t.merchant IS NULL, NULL, count(*) FILTER (h.merchant = t.merchant) = 0) AS new_merchant,
           if(t.location IS NULL, NULL, count(*) FILTER (h.location = t.location) = 0) AS new_location
    FROM {_TIMESTAMPED_PAYMENTS} t LEFT JOIN {_TIMESTAMPED_PAYMENTS} h ON h.account_number = t.account_number AND h.timestamp < t.timestamp
    GROUP BY t.transaction_id, t.amount, t.merchant, t.location
"""


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one masked profile per account."""
    return accounts.profiles(load(spark, data_dir, "raw_transactions"))


ACCOUNT_PROFILES_SQL = f"""
    SELECT {ACCOUNT_TOKEN} AS account_token, count(*) AS txn_count, {TOTAL_AMOUNT} AS total_amount,
           list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount,
           count(DISTINCT merchant) AS merchant_count,
           first(location ORDER BY visits DESC, location) FILTER (location IS NOT NULL) AS home_location,
           min(timestamp) AS first_seen, max(timestamp) AS last_seen, {FRAUD_COUNT} AS fraud_count
    FROM (SELECT *, count(*) OVER (PARTITION BY {ACCOUNT_TOKEN}, location) AS visits FROM {PAYMENTS})
    WHERE account_number IS NOT NULL GROUP BY account_token
"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose amount is an outlier for their account."""
    return accounts.amount_outliers(load(spark, data_dir, "raw_transactions"))


AMOUNT_OUTLIERS_SQL = f"""
    WITH quartiles AS (
        SELECT account_number, list(amount ORDER BY amount)[(count(*) + 3) // 4] AS lower_quartile,
               list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS upper_quartile
        FROM {PAYMENTS} GROUP BY account_number
    )
    SELECT transaction_id, account_number, amount, lower_quartile, upper_quartile
    FROM {PAYMENTS} JOIN quartiles USING (account_number)
    WHERE amount > upper_quartile + 3 * (upper_quartile - lower_quartile)
"""


def location_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments made in a different city within an hour of the account's previous payment."""
    return patterns.location_jumps(load(spark, data_dir, "raw_transactions"))


LOCATION_JUMPS_SQL = f"""
    SELECT transaction_id, account_number, location, lag(transaction_id) OVER w AS previous_id,
           lag(location) OVER w AS previous_location, epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER w AS gap_us
    FROM {_TIMESTAMPED_PAYMENTS} WHERE location <> ''
    WINDOW w AS (PARTITION BY account_number ORDER BY timestamp, transaction_id)
    QUALIFY previous_location <> location AND gap_us <= 3600000000
"""


def repeat_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges: the same account, merchant and amount within five minutes."""
    return patterns.repeat_charges(load(spark, data_dir, "raw_transactions"))


REPEAT_CHARGES_SQL = f"""
    SELECT transaction_id, lag(transaction_id) OVER w AS previous_id, account_number, merchant, amount,
           epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER w AS gap_us
    FROM {_TIMESTAMPED_PAYMENTS} WHERE merchant IS NOT NULL
    WINDOW w AS (PARTITION BY account_number, merchant, amount ORDER BY timestamp, transaction_id)
    QUALIFY gap_us <= 300000000
"""


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring: an account's same-day payments to a merchant that exceed the high-risk threshold only in total."""
    return patterns.split_payments(load(spark, data_dir, "raw_transactions"))


SPLIT_PAYMENTS_SQL = f"""
    SELECT account_number, merchant, timestamp::DATE AS event_date, count(*) AS piece_count, {TOTAL_AMOUNT} AS total_amount,
           max(amount) AS largest_amount, min(timestamp) AS first_at, max(timestamp) AS last_at, {FRAUD_COUNT} AS fraud_count
    FROM {_TIMESTAMPED_PAYMENTS} WHERE amount <= 5000 AND merchant IS NOT NULL GROUP BY ALL HAVING total_amount > 5000
"""


def card_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect card testing: a payment of 500 or more that directly follows one of 5 or less within an hour."""
    return patterns.card_tests(load(spark, data_dir, "raw_transactions"))


CARD_TESTS_SQL = f"""
    SELECT transaction_id, account_number, amount, lag(transaction_id) OVER w AS probe_id,
           lag(amount) OVER w AS probe_amount, epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER w AS gap_us
    FROM {_TIMESTAMPED_PAYMENTS} WINDOW w AS (PARTITION BY account_number ORDER BY timestamp, transaction_id)
    QUALIFY probe_amount <= 5 AND amount >= 500 AND gap_us <= 3600000000
"""


def standing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekly recurring payments with the same account, merchant and amount."""
    return patterns.standing_orders(load(spark, data_dir, "raw_transactions"))


STANDING_ORDERS_SQL = f"""
    WITH like_payments AS (
        SELECT *, list(timestamp) OVER (PARTITION BY account_number, merchant, amount) AS times
        FROM {_TIMESTAMPED_PAYMENTS} WHERE merchant IS NOT NULL
    ), linked AS (
        SELECT *, [(epoch_us(timestamp) - epoch_us(other)) / 3.6e9 FOR other IN times] AS hours,
               len([h FOR h IN hours IF h BETWEEN 167 AND 169]) > 0 AS renews,
               len([h FOR h IN hours IF -h BETWEEN 167 AND 169]) > 0 AS is_renewed
        FROM like_payments
    )
    SELECT account_number, merchant, amount, count(*) FILTER (renews) AS renewals, min(timestamp) AS first_at,
           max(timestamp) AS last_at
    FROM linked WHERE renews OR is_renewed GROUP BY ALL HAVING bool_or(renews AND is_renewed)
"""
