"""Consolidate alerts from all detectors into one ranked review queue for fraud analysts."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lit,
    sort_array,
    unix_date,
    when,
)

from tillwatch.analytics import measures, patterns
from tillwatch.analytics.accounts import amount_outliers
from tillwatch.functions.masks import account_token
from tillwatch.functions.predicates import all_not_null, is_payment
from tillwatch.functions.times import date_of
from tillwatch.jobs.reporting import Counts, report
from tillwatch.ml.model import FraudModel
from tillwatch.operators.ordered import with_positions
from tillwatch.operators.skew import find_hot_keys
from tillwatch.scratch import materialize
from tillwatch.sources.tables import Table

# Each reason's contribution to case priority. Model alerts use the fraud probability as their weight.
WEIGHTS = {
    "burst": 1.0,
    "card_test": 1.0,
    "location_jump": 0.75,
    "split_payment": 0.5,
    "amount_outlier": 0.25,
    "repeat_charge": 0.25,
}
# Multiplier applied to a reason's weight when its payment belongs to a standing order.
STANDING_ORDER_DISCOUNT = 0.1

_CASE_KEYS = ["account_token", "event_date"]
_RECURRING_PAYMENT_KEYS = ["account_number", "merchant", "amount"]


def publish_review_queue(
    staged: DataFrame, model_path: str, queue_table: Table
) -> Counts:
    """Overwrite ``queue_table`` with one case per masked account and UTC date that has at least one alert.

    Each case has a 1-based ``position``, a ``priority``, the contributing ``reasons`` (each counted once), and the
    account's payment count and total for that date. Payments with a null account or timestamp are excluded.
    """
    payments = staged.filter(is_payment() & all_not_null("account_number", "timestamp"))
    model = FraudModel.load(staged.sparkSession, model_path)
    model_alerts = model.score(model.prepare(staged)).filter(col("prediction") == 1)

    reasons = (
        _payment_level_reasons(payments, model_alerts)
        .unionByName(_day_level_reasons(payments))
        .groupBy(*_CASE_KEYS, "reason")
        .agg(F.max("weight").cast("decimal(7,6)").alias("weight"))
        .groupBy(*_CASE_KEYS)
        .agg(
            F.sum("weight").cast("double").alias("priority"),
            array_join(sort_array(collect_list("reason")), ",").alias("reasons"),
        )
    )
    daily_totals = payments.groupBy(*_case_key_columns("timestamp")).agg(
        measures.txn_count(), measures.total_amount()
    )
    sort_keys = {"urgency": -col("priority"), "day": unix_date("event_date")}
    cases = materialize(reasons.join(daily_totals, _CASE_KEYS))
    ranked = with_positions(
        cases.withColumns(sort_keys), [], [*sort_keys, "account_token"]
    )
    return report(
        "review queue",
        cases=queue_table.replace(ranked.select("position", *cases.columns)),
    )


def _payment_level_reasons(payments: DataFrame, model_alerts: DataFrame) -> DataFrame:
    recurring = patterns.recurring_payments(payments)
    detections = {
        "card_test": patterns.card_tests(payments),
        "location_jump": patterns.location_jumps(payments),
        "amount_outlier": amount_outliers(payments),
        "repeat_charge": patterns.repeat_charges(recurring),
    }
    alerts = [
        df.select("transaction_id", *_reason_columns(reason))
        for reason, df in detections.items()
    ]
    alerts.append(
        model_alerts.select("transaction_id", lit("model"), "fraud_probability")
    )
    flagged_payments = payments.join(reduce(DataFrame.union, alerts), "transaction_id")

    (hot_keys,) = find_hot_keys(payments, _RECURRING_PAYMENT_KEYS)
    joined = hot_keys.join(
        flagged_payments,
        patterns.standing_orders(recurring),
        "left",
        salt_by="transaction_id",
    )
    discount = when(
        col("timestamp").between(col("first_at"), col("last_at")),
        STANDING_ORDER_DISCOUNT,
    )
    return joined.select(
        *_case_key_columns("timestamp"),
        "reason",
        (col("weight") * discount.otherwise(1)).alias("weight")
    )


def _day_level_reasons(payments: DataFrame) -> DataFrame:
    spans = patterns.activity_spans(payments, patterns.BURST_GAP_US)
    bursts = patterns.merge_spans(spans, ["account_number"], patterns.BURST_GAP_US)
    burst_alerts = bursts.filter(col("txn_count") >= patterns.BURST_PAYMENTS).select(
        *_case_key_columns("first_at"), *_reason_columns("burst")
    )
    return burst_alerts.union(
        patterns.split_payments(payments).select(
            *_case_key_columns("first_at"), *_reason_columns("split_payment")
        )
    )


def _case_key_columns(timestamp_col: str) -> list[Column]:
    return [
        account_token("account_number").alias("account_token"),
        date_of(timestamp_col).alias("event_date"),
    ]


def _reason_columns(reason: str) -> list[Column]:
    return [lit(reason).alias("reason"), lit(WEIGHTS[reason]).alias("weight")]
