"""Fraud metrics by exact merchant name. See ``merchant_names`` for reports that merge spelling variants."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    desc_nulls_last,
    lag,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from tillwatch.analytics import measures
from tillwatch.functions.numbers import ratio, rounded_divide, wilson_bounds
from tillwatch.functions.predicates import (
    all_not_null,
    is_fraud,
    is_labelled,
    is_payment,
)
from tillwatch.functions.times import (
    DAY_US,
    epoch_micros,
    truncate_to_hour,
    truncate_to_week,
)
from tillwatch.operators.ordered import Delta, with_totals_as_of
from tillwatch.operators.skew import salted_join

MERCHANT_RISK_COLUMNS = (
    "merchant",
    "total_transactions",
    "fraud_count",
    "fraud_rate_pct",
    "avg_amount",
)


def merchant_totals(transactions: DataFrame) -> DataFrame:
    """Compute the counts and sums used by ``merchant_risk``. The totals are additive across batches."""
    return (
        transactions.filter(is_payment())
        .groupBy("merchant")
        .agg(
            count("*").alias("total_transactions"),
            F.sum("is_fraud").alias("fraud_count"),
            count("is_fraud").alias("label_count"),
            measures.total_amount(),
        )
    )


def with_merchant_rates(totals: DataFrame) -> DataFrame:
    """Add ``fraud_rate_pct`` and ``avg_amount`` to ``merchant_totals``, both rounded half up to two decimal places."""
    return totals.withColumns(
        {
            "fraud_rate_pct": rounded_divide(
                100 * col("fraud_count"), col("label_count"), 2
            ).cast("double"),
            "avg_amount": rounded_divide(
                col("total_amount"), col("total_transactions"), 2
            ).cast("decimal(13,2)"),
        }
    )


def merchant_risk(transactions: DataFrame) -> DataFrame:
    """Return payment count, fraud count, fraud percentage and mean amount per merchant, with no minimum volume.

    Label values are summed as is. Fraud metrics ignore null labels and are null if every label is null.
    """
    return with_merchant_rates(merchant_totals(transactions)).select(
        *MERCHANT_RISK_COLUMNS
    )


def risk_sort_order() -> list[Column]:
    """Sort order of the merchant risk table: highest rounded rate first, then by name, nulls last."""
    return [desc_nulls_last("fraud_rate_pct"), asc_nulls_last("merchant")]


def top_merchants(risk_df: DataFrame, top_n: int = 10) -> DataFrame:
    """The first ``count`` rows of the merchant risk table by fraud rate, with their ``position`` from 1."""
    top_rows = risk_df.orderBy(*risk_sort_order()).limit(top_n)
    rate = col("fraud_rate_pct")
    name = col("merchant")
    sortable_row = struct(
        rate.isNull(), -rate, name.isNull(), name, struct(*risk_df.columns).alias("row")
    )
    ranked = top_rows.agg(
        sort_array(collect_list(sortable_row)).alias("entries")
    ).select(posexplode("entries"))
    return ranked.select((col("pos") + 1).alias("position"), "col.row.*")


def risk_intervals(transactions: DataFrame, z: float = 1.96) -> DataFrame:
    """Compute a Wilson confidence interval for each merchant's fraud rate to account for small samples.

    ``elevated`` flags merchants whose lower bound exceeds the overall fraud rate.
    """
    labelled = transactions.filter(is_payment() & is_labelled())
    overall_rate = labelled.agg(measures.fraud_rate()).scalar()
    lower_bound, upper_bound = wilson_bounds(col("fraud_count"), col("txn_count"), z)
    return (
        labelled.groupBy("merchant")
        .agg(measures.txn_count(), measures.fraud_count())
        .withColumns({"rate_low": lower_bound, "rate_high": upper_bound})
        .withColumn("elevated", col("rate_low") > overall_rate)
    )


def risky_merchants(transactions: DataFrame, factor: int = 2) -> DataFrame:
    """Return non-null merchants whose fraud rate is positive and at least ``factor`` times the overall rate."""
    labelled = transactions.filter(is_payment() & is_labelled())
    overall = labelled.agg(measures.txn_count(), measures.fraud_count()).first()
    # Cross-multiply so that floating-point error can't exclude a rate exactly at the threshold.
    fraud_count = col("fraud_count").cast("decimal(18,0)")
    txn_count = col("txn_count").cast("decimal(18,0)")
    return (
        labelled.filter(all_not_null("merchant"))
        .groupBy("merchant")
        .agg(measures.txn_count(), measures.fraud_count())
        .filter(
            (fraud_count > 0)
            & (
                fraud_count * overall.txn_count
                >= txn_count * (factor * overall.fraud_count)
            )
        )
        .select(
            "merchant",
            col("txn_count").alias("history_count"),
            ratio(fraud_count, txn_count).alias("merchant_rate"),
        )
    )


def weekly_fraud_rate_change(transactions: DataFrame) -> DataFrame:
    """Return each merchant's weekly fraud rate and week-over-week change (null if the previous week has no rows)."""
    weekly_rates = (
        transactions.filter(is_payment() & is_labelled() & all_not_null("timestamp"))
        .groupBy("merchant", truncate_to_week("timestamp").alias("week_start"))
        .agg(measures.txn_count(), measures.fraud_count(), measures.fraud_rate())
    )
    window = Window.partitionBy("merchant").orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(window)) == 7
    lagged_rates = weekly_rates.withColumn(
        "previous_rate", when(is_consecutive, lag("fraud_rate").over(window))
    )
    return lagged_rates.withColumn(
        "rate_change", col("fraud_rate") - col("previous_rate")
    )


def top_losses_per_location(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` merchants by fraud amount in each city, with their share of the city's losses."""
    frauds = transactions.filter(
        is_payment() & is_fraud() & all_not_null("location", "merchant")
    )
    losses = frauds.groupBy("location", "merchant").agg(
        measures.fraud_count(), F.sum("amount").alias("fraud_amount")
    )
    city_losses = frauds.groupBy("location").agg(measures.total_amount())
    # Spark pushes the rank limit down to each task, so only the local top N rows of a large city are shuffled.
    window = Window.partitionBy("location").orderBy(desc("fraud_amount"), "merchant")
    top_losses = losses.withColumn("position", row_number().over(window)).filter(
        col("position") <= top_n
    )
    loss_share = ratio("fraud_amount", "total_amount").alias("loss_share")
    return top_losses.join(city_losses, "location").select(
        "location", "position", "merchant", "fraud_count", "fraud_amount", loss_share
    )


def fraud_rate_as_of(transactions: DataFrame) -> DataFrame:
    """Return each payment's point-in-time merchant fraud rate, as of the preceding hourly refresh.

    The rate covers the merchant's other labelled payments ingested before the start of the payment's hour.
    """
    payments = transactions.filter(is_payment()).select(
        "transaction_id",
        "merchant",
        truncate_to_hour("timestamp").alias("as_of"),
        when(is_labelled(), epoch_micros("ingested_at") + 1).alias("known_from"),
        "is_fraud",
    )
    as_of = epoch_micros("as_of")
    ingestion_delta = Delta(col("known_from"), {"labels": 1, "frauds": col("is_fraud")})
    totals = with_totals_as_of(payments, ["merchant"], as_of, [ingestion_delta])
    # With clock skew, a payment can be ingested before its event hour and must be excluded from its own totals.
    includes_self = col("known_from") <= as_of
    known_count = coalesce(col("labels") - when(includes_self, 1).otherwise(0), lit(0))
    known_frauds = coalesce(
        col("frauds") - when(includes_self, col("is_fraud")).otherwise(0), lit(0)
    )
    return totals.select(
        "transaction_id",
        "as_of",
        known_count.alias("known_count"),
        known_frauds.alias("known_frauds"),
        ratio(known_frauds, known_count).alias("known_rate"),
    )


def compromise_points(transactions: DataFrame, days: int = 7) -> DataFrame:
    """Find possible points of compromise: merchants that victims paid within ``days`` days before their first fraud."""
    payments = transactions.filter(
        is_payment() & all_not_null("account_number", "merchant", "timestamp")
    )
    first_frauds = (
        payments.filter(is_fraud())
        .groupBy("account_number")
        .agg(F.min("timestamp").alias("first_fraud"))
    )
    lead_time = epoch_micros("first_fraud") - epoch_micros("timestamp")
    return (
        salted_join(
            payments, first_frauds, ["account_number"], "left", salt_by="transaction_id"
        )
        .groupBy("merchant", "account_number")
        .agg(bool_or(lead_time.between(1, days * DAY_US)).alias("exposed"))
        .groupBy("merchant")
        .agg(
            count_if("exposed").alias("exposed_victims"),
            count("*").alias("account_count"),
        )
        .filter(col("exposed_victims") > 0)
        .withColumn("victim_share", ratio("exposed_victims", "account_count"))
    )
