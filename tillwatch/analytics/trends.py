"""Volume and fraud metrics: overall, by tier, by city and over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    unix_date,
)

from tillwatch.analytics import measures
from tillwatch.functions.numbers import sum_amount_if, ratio, rounded_divide
from tillwatch.functions.predicates import all_not_null, is_fraud, is_payment
from tillwatch.functions.times import HOUR_US, date_of, epoch_micros, truncate_to_hour
from tillwatch.operators.cleaning import classify
from tillwatch.operators.ordered import percentile, with_positions


def summary(transactions: DataFrame) -> DataFrame:
    """Return a one-row summary of a raw batch: row count, fraud count and percentage, total and mean amount."""
    fraud_count = F.sum("is_fraud")
    return transactions.agg(
        count("*").alias("row_count"),
        coalesce(fraud_count, lit(0)).alias("fraud_count"),
        rounded_divide(100 * fraud_count, count("is_fraud"), 1)
        .cast("double")
        .alias("fraud_pct"),
        sum_amount_if(all_not_null("amount")).alias("total_amount"),
        rounded_divide(F.sum("amount"), count("amount"), 2)
        .cast("decimal(13,2)")
        .alias("avg_amount"),
    )


def tier_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate volume and fraud by risk level, amount bucket and transaction type, with subtotals.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal from a group with a null type.
    """
    dimensions = ["risk_level", "amount_bucket", "transaction_type"]
    metrics = ["txn_count", "total_amount", "fraud_count", "fraud_amount"]
    # A rollup duplicates each input row once per grouping set, so pre-aggregate to the finest grain first.
    base_totals = (
        classify(transactions.filter(is_payment()))
        .groupBy(*dimensions)
        .agg(
            measures.txn_count(),
            measures.total_amount(),
            measures.fraud_count(),
            sum_amount_if(is_fraud()).alias("fraud_amount"),
            measures.labelled_count(),
        )
    )
    rolled_up = base_totals.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("depth"),
        *[
            F.sum(name).cast(base_totals.schema[name].dataType).alias(name)
            for name in [*metrics, "labelled_count"]
        ],
    )
    return rolled_up.select(
        "depth",
        *dimensions,
        *metrics,
        ratio("fraud_count", "labelled_count").alias("fraud_rate"),
    )


def location_trend(transactions: DataFrame, days: int = 7) -> DataFrame:
    """Compute daily volume and fraud rate per city, plus the fraud rate over the trailing ``days`` calendar days."""
    daily_totals = (
        transactions.filter(is_payment() & all_not_null("timestamp"))
        .groupBy("location", date_of("timestamp").alias("event_date"))
        .agg(
            measures.txn_count(),
            measures.total_amount(),
            measures.labelled_count(),
            measures.fraud_count(),
            measures.fraud_rate(),
        )
    )
    trailing_window = (
        Window.partitionBy("location")
        .orderBy(unix_date("event_date"))
        .rangeBetween(1 - days, 0)
    )
    trailing_rate = ratio(
        F.sum("fraud_count").over(trailing_window),
        F.sum("labelled_count").over(trailing_window),
    )
    return daily_totals.withColumn(f"fraud_rate_{days}d", trailing_rate)


def ingest_lag(staged: DataFrame, late_threshold_us: int = HOUR_US) -> DataFrame:
    """Compute exact ingestion lag percentiles and counts of late and future-dated rows per ingestion hour."""
    lags = staged.filter(all_not_null("timestamp", "ingested_at")).select(
        truncate_to_hour("ingested_at").alias("ingest_hour"),
        (epoch_micros("ingested_at") - epoch_micros("timestamp")).alias("lag"),
        F.hash("transaction_id").alias("tie"),
    )
    return (
        with_positions(lags, ["ingest_hour"], ["lag", "tie"])
        .groupBy("ingest_hour")
        .agg(
            count("*").alias("row_count"),
            count_if(col("lag") > late_threshold_us).alias("late_rows"),
            count_if(col("lag") < 0).alias("future_rows"),
            percentile("lag", 50).alias("median_lag_us"),
            percentile("lag", 95).alias("p95_lag_us"),
            F.max("lag").alias("max_lag_us"),
        )
    )
