"""Classification metrics for fraud predictions and amount thresholds, and drift of live amounts from training data."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    log,
    struct,
    when,
)

from tillwatch.analytics import measures
from tillwatch.functions.numbers import sum_amount_if, nearest_rank, ratio_or_zero
from tillwatch.functions.predicates import (
    all_not_null,
    is_fraud,
    is_labelled,
    is_payment,
)
from tillwatch.functions.tiers import HIGH_RISK_AMOUNT
from tillwatch.functions.times import truncate_to_week
from tillwatch.ml.model import row_frequency
from tillwatch.operators.ordered import with_running_aggregates
from tillwatch.schema import TOTAL_AMOUNT_TYPE
from tillwatch.scratch import materialize

_DRIFT_BINS = 10
_DRIFT_SMOOTHING = 0.5


def count_where(scored: DataFrame, condition: Column) -> Column:
    """Return an aggregate expression counting the transactions that match, for raw or pre-aggregated rows."""
    return coalesce(F.sum(when(condition, row_frequency(scored))), lit(0))


def classification_report(scored: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support of ``prediction`` against ``is_fraud`` in a single pass.

    The result always has five rows: the classes ``0`` and ``1``, ``accuracy``, ``macro avg`` and ``weighted avg``.
    A metric with a zero denominator is 0.
    """
    actual = col("is_fraud")
    predicted = col("prediction")

    def compute_class_metrics(label: int) -> Column:
        true_positives = count_where(scored, (actual == label) & (predicted == label))
        predicted_count = count_where(scored, predicted == label)
        support = count_where(scored, actual == label)
        return struct(
            ratio_or_zero(true_positives, predicted_count).alias("precision"),
            ratio_or_zero(true_positives, support).alias("recall"),
            ratio_or_zero(2 * true_positives, predicted_count + support).alias("f1"),
            support.alias("support"),
            true_positives.alias("correct"),
        )

    class_metrics = scored.agg(
        compute_class_metrics(0).alias("honest"),
        compute_class_metrics(1).alias("fraud"),
    )
    non_fraud, fraud = col("honest"), col("fraud")
    total = non_fraud["support"] + fraud["support"]
    metric_names = ("precision", "recall", "f1")

    def build_row(label: str, values: list[Column], support: Column) -> Column:
        metric_columns = [
            value.alias(name) for name, value in zip(metric_names, values, strict=True)
        ]
        return struct(
            lit(label).alias("label"), *metric_columns, support.alias("support")
        )

    weighted_sums = [
        non_fraud[name] * non_fraud["support"] + fraud[name] * fraud["support"]
        for name in metric_names
    ]
    report_rows = [
        build_row(
            "0", [non_fraud[name] for name in metric_names], non_fraud["support"]
        ),
        build_row("1", [fraud[name] for name in metric_names], fraud["support"]),
        build_row(
            "accuracy",
            [ratio_or_zero(non_fraud["correct"] + fraud["correct"], total)]
            * len(metric_names),
            total,
        ),
        build_row(
            "macro avg",
            [(non_fraud[name] + fraud[name]) / 2 for name in metric_names],
            total,
        ),
        build_row(
            "weighted avg",
            [ratio_or_zero(value, total) for value in weighted_sums],
            total,
        ),
    ]
    return class_metrics.select(inline(array(*report_rows)))


def amount_rule_report(
    transactions: DataFrame, threshold: int = HIGH_RISK_AMOUNT
) -> DataFrame:
    """Return the classification report for the baseline a model must beat: flag every payment above ``threshold``."""
    labelled = transactions.filter(is_payment() & is_labelled())
    return classification_report(
        labelled.withColumn("prediction", (col("amount") > threshold).cast("int"))
    )


def threshold_curve(transactions: DataFrame) -> DataFrame:
    """Compute detection metrics with each distinct amount as the threshold, flagging all payments at or above it."""
    per_amount = materialize(
        transactions.filter(is_payment() & is_labelled())
        .groupBy(col("amount").alias("threshold"))
        .agg(
            count("*").alias("flagged"),
            count_if(is_fraud()).alias("caught"),
            sum_amount_if(is_fraud()).alias("caught_amount"),
        )
    )
    flagged = col("flagged")
    true_positives = col("caught")
    fraud_count, non_fraud_count = per_amount.agg(
        F.sum(true_positives), F.sum(flagged - true_positives)
    ).first()
    with_sort_key = per_amount.withColumn("rank", -col("threshold"))
    return with_running_aggregates(
        with_sort_key, [], ["rank"], ["flagged", "caught", "caught_amount"]
    ).select(
        "threshold",
        flagged,
        true_positives,
        col("caught_amount").cast(TOTAL_AMOUNT_TYPE),
        ratio_or_zero(true_positives, flagged).alias("precision"),
        ratio_or_zero(true_positives, lit(fraud_count)).alias("recall"),
        ratio_or_zero(flagged - true_positives, lit(non_fraud_count)).alias(
            "false_positive_rate"
        ),
    )


def amount_drift(baseline: DataFrame, live: DataFrame) -> DataFrame:
    """Compute the weekly population stability index (PSI) of live amounts, binned by the baseline's exact deciles.

    By convention, below 0.1 is stable and above 0.25 calls for retraining. The PSI is null if the baseline is empty.
    """
    by_week = live.filter(is_payment() & all_not_null("timestamp")).groupBy(
        truncate_to_week("timestamp").alias("week_start")
    )
    per_amount = materialize(
        baseline.filter(is_payment()).groupBy("amount").agg(count("*").alias("up_to"))
    )
    baseline_count = per_amount.agg(F.sum("up_to")).first()[0]
    if not baseline_count:
        return by_week.agg(
            measures.txn_count(), lit(None).cast("double").alias("drift_index")
        )

    def find_bin_edge(percentile: int) -> Column:
        return F.min(
            when(
                col("up_to") >= nearest_rank(lit(baseline_count), percentile),
                struct("amount", "up_to"),
            )
        )

    deciles = [
        find_bin_edge(100 * step // _DRIFT_BINS) for step in range(1, _DRIFT_BINS)
    ]
    bin_edges = (
        with_running_aggregates(per_amount, [], ["amount"], ["up_to"])
        .agg(*deciles)
        .first()
    )
    expected = _bin_proportions(
        [lit(edge.up_to) for edge in bin_edges], lit(baseline_count)
    )
    observed = _bin_proportions(
        [count_if(col("amount") <= edge.amount) for edge in bin_edges], count("*")
    )
    psi = sum(
        (p_obs - p_exp) * log(p_obs / p_exp)
        for p_obs, p_exp in zip(observed, expected, strict=True)
    )
    return by_week.agg(measures.txn_count(), psi.alias("drift_index"))


def _bin_proportions(cumulative_counts: list[Column], total: Column) -> list[Column]:
    """Convert cumulative counts to bin proportions, with additive smoothing to avoid log(0) for empty bins."""
    smoothed_total = total + _DRIFT_BINS * _DRIFT_SMOOTHING
    bins = pairwise([lit(0), *cumulative_counts, total])
    return [
        (upper - lower + _DRIFT_SMOOTHING) / smoothed_total for lower, upper in bins
    ]
