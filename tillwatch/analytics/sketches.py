"""Approximate aggregations using mergeable sketches: a single pass with fixed-size state per group."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from tillwatch.analytics import measures
from tillwatch.functions.predicates import all_not_null, is_fraud, is_payment
from tillwatch.functions.times import date_of, explode_window_end_dates

# HyperLogLog with 2^14 buckets has a standard error of 0.8%, and is sparse and nearly exact for small sets.
_HLL_BITS = 14
# The percentile rank error is at most 1/4,000 of the row count.
_PERCENTILE_ACCURACY = 4_000
# All sketches of a group are merged in one task, so their number must not grow with the input size.
_SKETCHING_TASKS = 16_384
_SKETCH_MERGE_TASKS = 256


def approx_accounts_per_merchant(transactions: DataFrame) -> DataFrame:
    """Estimate the number of distinct accounts and distinct defrauded accounts per merchant."""
    return (
        transactions.filter(is_payment())
        .coalesce(_SKETCHING_TASKS)
        .groupBy("merchant")
        .agg(
            measures.txn_count(),
            hll_sketch_estimate(_account_sketch(lit(True))).alias("account_estimate"),
            hll_sketch_estimate(_account_sketch(is_fraud())).alias("victim_estimate"),
        )
    )


def approx_active_accounts(transactions: DataFrame, days: int = 7) -> DataFrame:
    """Estimate the number of distinct accounts per date and over a trailing window by merging daily sketches."""
    daily_sketches = (
        transactions.filter(is_payment() & all_not_null("account_number", "timestamp"))
        .coalesce(_SKETCHING_TASKS)
        .groupBy(date_of("timestamp").alias("day"))
        .agg(measures.txn_count(), _account_sketch(lit(True)).alias("accounts"))
    )
    is_window_end = col("day") == col("event_date")
    return (
        daily_sketches.withColumn("event_date", explode_window_end_dates("day", days))
        .groupBy("event_date")
        .agg(
            F.max(when(is_window_end, col("txn_count"))).alias("txn_count"),
            F.max(when(is_window_end, hll_sketch_estimate("accounts"))).alias(
                "accounts_1d"
            ),
            hll_sketch_estimate(hll_union_agg("accounts")).alias(f"accounts_{days}d"),
        )
        .filter(all_not_null("txn_count"))
    )


def amount_quantiles(
    transactions: DataFrame, percents: Sequence[int] = (25, 50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate amount percentiles per transaction type and fraud label, for tuning thresholds."""
    estimates = percentile_approx(
        "amount", [percent / 100 for percent in percents], _PERCENTILE_ACCURACY
    )
    return (
        transactions.filter(is_payment())
        .coalesce(_SKETCHING_TASKS)
        .groupBy("transaction_type", "is_fraud")
        .agg(measures.txn_count(), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("index", "amount_estimate"))
        .withColumn("percent", get(lit(list(percents)), "index"))
        .select(
            "transaction_type", "is_fraud", "percent", "txn_count", "amount_estimate"
        )
    )


def heavy_hitters(transactions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find accounts and merchants that appear in at least ``min_share`` of all rows, with estimated counts.

    There are no false negatives, but values with a share as low as ``0.8 * min_share`` may also be reported. Tasks
    shuffle only their sketches, which are merged in two stages so that no single task receives them all.
    """
    cutoff = 0.9 * min_share
    # A frequent-items sketch has an error of at most 3.5 / sketch_size of its rows; keep that below min_share / 10.
    sketch_size = math.ceil(35 / min_share)
    entities = (
        transactions.select(col("account_number").alias("account"), "merchant")
        .unpivot([], ["account", "merchant"], "kind", "entity")
        .filter(all_not_null("entity"))
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_TASKS)
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {math.ceil(2 / min_share)})"
    return (
        entities.groupBy("kind", "merger")
        .agg(expr(f"approx_top_k_accumulate(entity, {sketch_size})").alias("sketch"))
        .groupBy("kind")
        .agg(expr(top_k_expr).alias("frequent"))
        .select("kind", inline("frequent").alias("entity", "txn_estimate"))
        .filter(col("txn_estimate") >= cutoff * transactions.agg(count("*")).scalar())
    )


def _account_sketch(condition: Column) -> Column:
    # Hash the account number first: the sketch ignores empty strings, which must still count as an account.
    return hll_sketch_agg(
        when(condition & all_not_null("account_number"), xxhash64("account_number")),
        _HLL_BITS,
    )
