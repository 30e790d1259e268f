"""Account activity over time. Skewed keys, such as high-volume pooled accounts, are distributed across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tillwatch.analytics import measures
from tillwatch.functions.masks import account_token
from tillwatch.functions.numbers import most_frequent, ratio
from tillwatch.functions.predicates import all_not_null, is_payment
from tillwatch.functions.times import DAY_US, HOUR_US, epoch_micros
from tillwatch.operators.ordered import (
    Delta,
    percentile,
    with_positions,
    with_totals_as_of,
)
from tillwatch.operators.skew import find_hot_keys, salted_join
from tillwatch.schema import TOTAL_AMOUNT_TYPE


def rolling_volume(transactions: DataFrame, days: int = 7) -> DataFrame:
    """Return each payment with its account's rolling payment count and total amount over the last ``days`` days.

    Both window bounds are inclusive, so the current payment and any with the same timestamp are counted.
    Payments with a null account or timestamp get null totals.
    """
    payments = transactions.filter(is_payment()).select(
        "transaction_id", "account_number", "timestamp", "amount"
    )
    ts = epoch_micros("timestamp")
    amount = col("amount")
    count_name = f"txn_count_{days}d"
    sum_name = f"amount_sum_{days}d"
    entry_delta = Delta(ts, {count_name: 1, sum_name: amount})
    expiry_delta = Delta(ts + days * DAY_US + 1, {count_name: -1, sum_name: -amount})
    totals = with_totals_as_of(
        payments, ["account_number"], ts, [entry_delta, expiry_delta]
    )
    return totals.withColumn(sum_name, col(sum_name).cast(TOTAL_AMOUNT_TYPE))


def history_features(transactions: DataFrame) -> DataFrame:
    """Compute features for each payment from its account's strictly earlier payments, avoiding data leakage.

    Features include all-time, one-hour and 24-hour payment counts, the time since the previous payment, the ratio
    of the amount to the historical mean, and whether the merchant and the city are new to the account.
    """
    payments = transactions.filter(
        is_payment() & all_not_null("account_number", "timestamp")
    ).select(
        "transaction_id",
        "account_number",
        "merchant",
        "location",
        "amount",
        epoch_micros("timestamp").alias("at"),
    )
    ts, amount = col("at"), col("amount")
    deltas = [
        Delta(
            ts + 1,
            {
                "prior_count": 1,
                "count_1h": 1,
                "count_24h": 1,
                "prior_amount": amount,
                "latest_at": ts,
            },
        ),
        Delta(ts + HOUR_US + 1, {"count_1h": -1}),
        Delta(ts + DAY_US + 1, {"count_24h": -1}),
    ]
    history = with_totals_as_of(
        payments, ["account_number"], ts, deltas, maxima=["latest_at"]
    )
    for hot_keys in find_hot_keys(
        payments, ["account_number", "merchant"], ["account_number", "location"]
    ):
        dimension = hot_keys.keys[-1]
        first_seen = payments.groupBy(*hot_keys.keys).agg(
            F.min(ts).alias(f"first_at_{dimension}")
        )
        history = hot_keys.join(history, first_seen, "left", salt_by="transaction_id")
    return history.select(
        "transaction_id",
        "prior_count",
        "count_1h",
        "count_24h",
        (ts - col("latest_at")).alias("gap_us"),
        ratio(amount * col("prior_count"), "prior_amount").alias("amount_ratio"),
        (ts == col("first_at_merchant")).alias("new_merchant"),
        (ts == col("first_at_location")).alias("new_location"),
    )


def profiles(transactions: DataFrame) -> DataFrame:
    """Return volume, exact median amount, merchant count, most frequent city and fraud count per account token."""
    payments = transactions.filter(
        is_payment() & all_not_null("account_number")
    ).withColumn("account_token", account_token("account_number"))
    account_stats = (
        _rank_by_amount(payments, "account_token")
        .groupBy("account_token")
        .agg(
            measures.txn_count(),
            measures.total_amount(),
            percentile("amount", 50).alias("median_amount"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            measures.fraud_count(),
        )
    )
    merchant_counts = payments.groupBy("account_token").agg(
        count_distinct("merchant").alias("merchant_count")
    )
    home_locations = (
        payments.groupBy("account_token", "location")
        .count()
        .groupBy("account_token")
        .agg(most_frequent("location", "count").alias("home_location"))
    )
    account_profiles = account_stats.join(merchant_counts, "account_token").join(
        home_locations, "account_token"
    )
    return account_profiles.select(
        "account_token",
        "txn_count",
        "total_amount",
        "median_amount",
        "merchant_count",
        "home_location",
        "first_seen",
        "last_seen",
        "fraud_count",
    )


def amount_outliers(transactions: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return payments with an amount above ``Q3 + iqr_multiplier * IQR``, using exact per-account quartiles."""
    payments = transactions.filter(
        is_payment() & all_not_null("account_number")
    ).select("transaction_id", "account_number", "amount")
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")

    def is_outlier(amount_col: str) -> Column:
        return col(amount_col) > q3 + iqr_multiplier * (q3 - q1)

    accounts_with_outliers = (
        _rank_by_amount(payments, "account_number")
        .groupBy("account_number")
        .agg(
            percentile("amount", 25).alias("lower_quartile"),
            percentile("amount", 75).alias("upper_quartile"),
            F.max("amount").alias("largest"),
        )
        .filter(is_outlier("largest"))
    )
    return (
        salted_join(
            payments,
            accounts_with_outliers,
            ["account_number"],
            salt_by="transaction_id",
        )
        .filter(is_outlier("amount"))
        .select(*payments.columns, q1, q3)
    )


def _rank_by_amount(payments: DataFrame, key: str) -> DataFrame:
    return with_positions(
        payments.withColumn("tie", F.hash("transaction_id")), [key], ["amount", "tie"]
    )
