"""Detect suspicious payment sequences within an account."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, pmod, xxhash64

from tillwatch.analytics import measures
from tillwatch.functions.predicates import all_not_null, is_payment
from tillwatch.functions.tiers import HIGH_RISK_AMOUNT
from tillwatch.functions.times import DAY_US, HOUR_US, MINUTE_US, date_of, epoch_micros
from tillwatch.operators.ordered import (
    TrailingTotalsSpec,
    with_previous,
    with_trailing_totals,
)
from tillwatch.operators.skew import filter_by_keys
from tillwatch.schema import TOTAL_AMOUNT_TYPE
from tillwatch.scratch import materialize

# Burst alert thresholds: the minimum payment count and the maximum gap between consecutive payments.
BURST_PAYMENTS, BURST_GAP_US = 4, 10 * MINUTE_US


def location_jumps(transactions: DataFrame, max_gap_us: int = HOUR_US) -> DataFrame:
    """Find payments made in a different city shortly after the account's previous payment with a known city."""
    payments = transactions.filter(
        is_payment()
        & all_not_null("account_number", "timestamp")
        & (col("location") != "")
    )
    return (
        _find_consecutive_payments(
            payments, ["account_number"], max_gap_us, also=["location"]
        )
        .withColumn("previous_location", col("previous.location"))
        .filter(col("location") != col("previous_location"))
        .select(
            "transaction_id",
            "account_number",
            "location",
            "previous_id",
            "previous_location",
            "gap_us",
        )
    )


def recurring_payments(transactions: DataFrame) -> DataFrame:
    """Materialize the candidate rows for ``repeat_charges`` and ``standing_orders``, for jobs that run both.

    Candidates are payments whose hash of account, merchant and amount occurs more than once.
    """
    keys = ["account_number", "merchant", "amount"]
    payments = transactions.filter(
        is_payment() & all_not_null("account_number", "merchant", "timestamp")
    )
    hashed = payments.select(
        *keys, "transaction_id", "timestamp", xxhash64(*keys).alias("likeness")
    )
    duplicate_hashes = materialize(
        hashed.groupBy("likeness").count().filter(col("count") > 1).select("likeness")
    )
    return materialize(
        filter_by_keys(hashed, duplicate_hashes, salt_by="transaction_id").drop(
            "likeness"
        )
    )


def repeat_charges(
    transactions: DataFrame, max_gap_us: int = 5 * MINUTE_US
) -> DataFrame:
    """Find likely duplicate charges: same account, merchant and amount within ``max_gap_us``, but a different id."""
    keys = ["account_number", "merchant", "amount"]
    payments = transactions.filter(
        is_payment() & all_not_null("account_number", "merchant", "timestamp")
    )
    return _find_consecutive_payments(payments, keys, max_gap_us).select(
        "transaction_id", "previous_id", *keys, "gap_us"
    )


def card_tests(
    transactions: DataFrame,
    max_probe_amount: int = 5,
    min_large_amount: int = 500,
    max_gap_us: int = HOUR_US,
) -> DataFrame:
    """Detect card testing: large payments that directly follow a small probe payment on the same account."""
    payments = transactions.filter(
        is_payment() & all_not_null("account_number", "timestamp")
    )
    probe_amount = col("probe_amount")
    return (
        _find_consecutive_payments(
            payments, ["account_number"], max_gap_us, also=["amount"]
        )
        .withColumns(
            {"probe_id": col("previous_id"), "probe_amount": col("previous.amount")}
        )
        .filter(
            (probe_amount <= max_probe_amount) & (col("amount") >= min_large_amount)
        )
        .select(
            "transaction_id",
            "account_number",
            "amount",
            "probe_id",
            probe_amount,
            "gap_us",
        )
    )


def standing_orders(
    transactions: DataFrame, period_us: int = 7 * DAY_US, slack_us: int = HOUR_US
) -> DataFrame:
    """Find periodic payments, which repeat-charge and volume alerts should discount.

    A renewal is a payment made ``period_us`` (+/- ``slack_us``) after any payment with the same account, merchant
    and amount. A standing order has at least two consecutive renewals; ``renewals`` counts all of its renewals.
    """
    keys = ["account_number", "merchant", "amount"]
    payments = transactions.filter(
        is_payment() & all_not_null("account_number", "merchant", "timestamp")
    )
    projected = payments.select(*keys, "transaction_id", "timestamp")
    steps = defaultdict(dict)
    for name, offset_us in (("predecessors", period_us), ("successors", -period_us)):
        steps[offset_us - slack_us][name], steps[offset_us + slack_us + 1][name] = 1, -1
    has_predecessor = col("predecessors") > 0
    has_successor = col("successors") > 0
    return (
        with_trailing_totals(
            projected, epoch_micros("timestamp"), TrailingTotalsSpec(keys, steps)
        )
        .filter(has_predecessor | has_successor)
        .groupBy(*keys)
        .agg(
            count_if(has_predecessor).alias("renewals"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            bool_or(has_predecessor & has_successor).alias("twice_in_a_row"),
        )
        .filter("twice_in_a_row")
        .drop("twice_in_a_row")
    )


def split_payments(transactions: DataFrame, limit: int = HIGH_RISK_AMOUNT) -> DataFrame:
    """Find days on which an account paid one merchant more than ``limit`` in payments of at most ``limit`` each."""
    is_within_limit = is_payment() & (col("amount") <= limit)
    return (
        transactions.filter(
            is_within_limit & all_not_null("account_number", "merchant", "timestamp")
        )
        .groupBy("account_number", "merchant", date_of("timestamp").alias("event_date"))
        .agg(
            count("*").alias("piece_count"),
            measures.total_amount(),
            F.max("amount").alias("largest_amount"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            measures.fraud_count(),
        )
        .filter(col("total_amount") > limit)
    )


def activity_spans(transactions: DataFrame, max_gap_us: int) -> DataFrame:
    """Pre-aggregate payments into at most one span per account, date and time bucket of ``max_gap_us``.

    Payments in the same bucket are close enough to belong to one burst, so bursts can be detected from the spans.
    The number of spans per account is bounded by the time range, regardless of transaction volume.
    """
    timestamp_us = epoch_micros("timestamp")
    time_bucket = (timestamp_us - pmod(timestamp_us, lit(max_gap_us))).alias("slot")
    return (
        transactions.filter(is_payment() & all_not_null("account_number", "timestamp"))
        .groupBy(
            "account_number", date_of("timestamp").alias("event_date"), time_bucket
        )
        .agg(
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            measures.txn_count(),
            measures.total_amount(),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], max_gap_us: int) -> DataFrame:
    """Merge the spans of each key that overlap or are at most ``max_gap_us`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end_us = F.max(epoch_micros("last_at")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause", epoch_micros("first_at") - max_previous_end_us > max_gap_us
        )
        .withColumn("burst", count_if("after_pause").over(window))
        .groupBy(*keys, "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("total_amount").cast(TOTAL_AMOUNT_TYPE).alias("total_amount"),
        )
        .drop("burst")
    )


def _find_consecutive_payments(
    payments: DataFrame, keys: Sequence[str], max_gap_us: int, also: Sequence[str] = ()
) -> DataFrame:
    """Return payments within ``max_gap_us`` of the previous payment for the same key, by timestamp and then id."""
    order_by = ["at", "transaction_id"]
    projected = payments.select(
        *keys, *also, "transaction_id", epoch_micros("timestamp").alias("at")
    )
    return (
        with_previous(projected, keys, order_by, [*order_by, *also])
        .withColumns(
            {
                "previous_id": col("previous.transaction_id"),
                "gap_us": col("at") - col("previous.at"),
            }
        )
        .filter(col("gap_us") <= max_gap_us)
    )
