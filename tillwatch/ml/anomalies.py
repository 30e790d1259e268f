"""Rank payments by an unsupervised anomaly score to surface unreported fraud.

A payment's score is the sum of five surprisals, each the negative log-likelihood of one feature given the other
payments. They share a unit, so they are summed without weights, and the largest is reported as the main reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expm1,
    get,
    greatest,
    lit,
    log,
    log1p,
    struct,
    try_divide,
)

from tillwatch.functions.predicates import all_not_null, is_payment
from tillwatch.functions.times import SECOND_US, epoch_micros
from tillwatch.operators.ordered import with_positions, with_previous
from tillwatch.operators.skew import find_hot_keys
from tillwatch.scratch import materialize

# Weight of the prior, in payments, that shrinks account and merchant amount statistics toward the global distribution.
_PRIOR_PAYMENTS = 5
# Degrees of freedom of the Student t distribution of log amounts; its heavy tails keep one feature from dominating.
_TAIL_DEGREES_OF_FREEDOM = 8
_MIN_VARIANCE = 0.01


def compute_anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Return each payment's surprisals, their sum ``anomaly_score``, ``main_reason`` and ``position``.

    ``position`` ranks payments by descending score. A missing feature, such as a null location, contributes 0.
    """
    payments = transactions.filter(is_payment()).select(
        "transaction_id",
        "account_number",
        "merchant",
        "location",
        log("amount").alias("size"),
        F.hour("timestamp").alias("hour"),
        epoch_micros("timestamp").alias("at"),
    )
    global_stats = payments.agg(
        avg("size").alias("mean"),
        avg(col("size") ** 2).alias("mean_square"),
        array(*[count_if(col("hour") == hour) for hour in range(24)]).alias("per_hour"),
    ).first()
    surprisals = {
        "account_amount": _amount_surprisal(
            col("account"), global_stats.mean, global_stats.mean_square
        ),
        "merchant_amount": _amount_surprisal(
            col("shop"), global_stats.mean, global_stats.mean_square
        ),
        "place": -log(col("visits") / col("account.located")),
        "time_of_day": -log(
            try_divide(
                get(lit(global_stats.per_hour), "hour"), lit(max(global_stats.per_hour))
            )
        ),
        "pace": _velocity_surprisal(),
    }
    columns = {
        f"{name}_surprise": coalesce(F.abs(value), lit(0.0))
        for name, value in surprisals.items()
    }
    reasons = [
        struct(col(f"{name}_surprise").alias("surprise"), lit(name).alias("name"))
        for name in surprisals
    ]
    scored = materialize(
        _with_context(payments)
        .withColumns(columns)
        .select(
            "transaction_id",
            sum(map(col, columns)).alias("anomaly_score"),
            greatest(*reasons)["name"].alias("main_reason"),
            *columns,
        )
    )
    ranked = with_positions(
        scored.withColumn("rank", -col("anomaly_score")), [], ["rank", "transaction_id"]
    )
    return ranked.select("position", *scored.columns)


def _with_context(payments: DataFrame) -> DataFrame:
    """Join aggregates per account (``account``), merchant (``shop``) and account-location pair (``visits``).

    Also add ``gap``, the time in microseconds since the account's previous payment.
    """
    amount_aggs = [
        count("*").alias("count"),
        F.sum("size").alias("sum"),
        F.sum(col("size") ** 2).alias("squares"),
    ]
    activity_aggs = [
        count("location").alias("located"),
        try_divide(F.max("at") - F.min("at"), count("at") - 1).alias("mean_gap"),
    ]
    aggs_by_keys = {
        ("account_number",): struct(*amount_aggs, *activity_aggs).alias("account"),
        ("account_number", "location"): count("*").alias("visits"),
        ("merchant",): struct(*amount_aggs).alias("shop"),
    }
    has_account_and_time = all_not_null("account_number", "at")
    lagged = with_previous(
        payments.filter(has_account_and_time),
        ["account_number"],
        ["at", "transaction_id"],
        ["at"],
    )
    with_gaps = lagged.withColumn("gap", col("at") - col("previous.at")).drop(
        "previous"
    )
    enriched = with_gaps.unionByName(
        payments.filter(~has_account_and_time), allowMissingColumns=True
    )
    for hot_keys in find_hot_keys(payments, *aggs_by_keys):
        enriched = hot_keys.join(
            enriched,
            payments.groupBy(*hot_keys.keys).agg(aggs_by_keys[hot_keys.keys]),
            "left",
            salt_by="transaction_id",
        )
    return enriched


def _amount_surprisal(
    group_stats: Column, global_mean: float | None, global_mean_square: float | None
) -> Column:
    """Compute the surprisal of the log amount given the group's smoothed leave-one-out mean and variance."""
    log_amount = col("size")
    smoothed_count = group_stats["count"] - 1 + _PRIOR_PAYMENTS
    mean = (
        group_stats["sum"] - log_amount + _PRIOR_PAYMENTS * lit(global_mean)
    ) / smoothed_count
    mean_square = (
        group_stats["squares"]
        - log_amount**2
        + _PRIOR_PAYMENTS * lit(global_mean_square)
    ) / smoothed_count
    variance = greatest(mean_square - mean**2, lit(_MIN_VARIANCE))
    return (
        (_TAIL_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p((log_amount - mean) ** 2 / variance / _TAIL_DEGREES_OF_FREEDOM)
    )


def _velocity_surprisal() -> Column:
    """Compute the surprisal of a payment gap this short, assuming a Poisson process at the account's average rate."""
    return -log(
        -expm1(-(col("gap") + SECOND_US) / (col("account.mean_gap") + SECOND_US))
    )
