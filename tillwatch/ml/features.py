"""Feature engineering. No feature contains PII or the row's own label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    greatest,
    hour,
    lit,
    lpad,
    rpad,
    when,
)
from pyspark.sql.types import NumericType

from tillwatch.functions.numbers import ratio
from tillwatch.functions.predicates import all_not_null, is_labelled, is_payment
from tillwatch.functions.times import DAY_US, HOUR_US, epoch_micros
from tillwatch.operators.ordered import (
    Delta,
    TrailingTotalsSpec,
    with_totals_as_of,
    with_trailing_totals,
)
from tillwatch.operators.skew import find_hot_keys, salt_by_value_and_partition
from tillwatch.scratch import materialize

NON_FEATURE_COLUMNS = frozenset(
    {"row_id", "file_id", "transaction_id", "user_name", "account_number", "is_fraud"}
)
TYPE_COLUMN = "transaction_type"
INDICATOR_PREFIX = f"{TYPE_COLUMN}_"

# Sentinel for missing history features; all valid values are greater.
UNKNOWN = -1.0
HISTORY_FEATURES = (
    "amount",
    "txn_count_7d",
    "amount_sum_7d",
    "txn_count_1h",
    "gap_us",
    "amount_ratio",
    "location_share",
    "hour_of_day",
    "merchant_labels",
    "merchant_fraud_rate",
)
CONTEXT_FEATURES = ("amount", "hour_of_day", "location_share")


def get_numeric_features(transactions: DataFrame) -> list[str]:
    """Return the numeric column names, excluding identifiers and the label."""
    numeric_columns = [
        field.name
        for field in transactions.schema
        if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_columns if name not in NON_FEATURE_COLUMNS]


def get_type_indicator_names(transactions: DataFrame) -> list[str]:
    """Return one-hot indicator names for the transaction types in code point order, dropping the first."""
    types_df = (
        transactions.filter(all_not_null(TYPE_COLUMN)).select(TYPE_COLUMN).distinct()
    )
    types = sorted(name for (name,) in types_df.collect())
    return [INDICATOR_PREFIX + name for name in types[1:]]


def source_column(feature: str) -> str:
    """Return the name of the input column that a feature is read from."""
    return TYPE_COLUMN if feature.startswith(INDICATOR_PREFIX) else feature


def feature_value(feature: str) -> Column:
    """Return a feature as a double. All indicators are 0 for a null or unseen transaction type."""
    if feature.startswith(INDICATOR_PREFIX):
        return (
            col(TYPE_COLUMN)
            .eqNullSafe(feature.removeprefix(INDICATOR_PREFIX))
            .cast("double")
        )
    return col(feature).cast("double")


def with_indicators(transactions: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Replace the transaction type with one boolean column per indicator.

    Column names are case-insensitive, so underscores are appended to resolve case-insensitive name collisions.
    """
    columns = []
    used_names = {name.casefold() for name in transactions.columns}
    for indicator in indicators:
        name = indicator
        while name.casefold() in used_names:
            name += "_"
        used_names.add(name.casefold())
        columns.append((feature_value(indicator) == 1).alias(name))
    return transactions.select("*", *columns).drop(TYPE_COLUMN)


def encode(file_rows: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Return each row's model input in readable form: amount, one-hot bit string, active indicator and label."""
    name = concat(lit(INDICATOR_PREFIX), TYPE_COLUMN)
    position = coalesce(
        array_position(lit(list(indicators)).cast("array<string>"), name), lit(0)
    ).cast("int")
    bit_prefix = when(position > 0, lpad(lit("1"), position, "0")).otherwise("")
    return file_rows.select(
        "row_id",
        feature_value("amount").alias("amount"),
        rpad(bit_prefix, len(indicators), "0").alias("indicators"),
        when(position > 0, name).alias("active_indicator"),
        col("is_fraud").alias("label"),
    )


def save_feature_names(
    spark: SparkSession, features: Sequence[str], path: str, **metadata: str | bool
) -> None:
    """Overwrite ``<path>/feature_names`` with one JSON record of the ordered feature names and any metadata."""
    fields = [
        lit(value).alias(name)
        for name, value in {"features": list(features), **metadata}.items()
    ]
    spark.range(1, numPartitions=1).select(*fields).write.json(
        f"{path}/feature_names", "overwrite"
    )


def with_history_features(payments: DataFrame, usable_label: Column) -> DataFrame:
    """Return each payment's id, label and ``HISTORY_FEATURES``. The features are non-null and point-in-time correct.

    ``usable_label`` selects the rows whose labels count towards a merchant's fraud rate; in training, it excludes
    held-out rows. A label is available only after both its event time and ingestion time, so it never leaks into its
    own payment's features.
    """
    event_time, amount = col("at"), col("amount")
    known_from = when(
        usable_label & all_not_null("at"),
        greatest(event_time, epoch_micros("ingested_at")) + 1,
    )
    passthrough_columns = [
        "transaction_id",
        "is_fraud",
        "merchant",
        "at",
        "known_from",
        "amount",
        "hour_of_day",
    ]
    events_df = (
        payments.withColumn("at", epoch_micros("timestamp"))
        .withColumns({"known_from": known_from, "hour_of_day": hour("timestamp")})
        .select(*passthrough_columns, "account_number", "location")
    )
    deltas_by_offset = {
        0: {"txn_count_7d": 1, "amount_sum_7d": amount, "txn_count_1h": 1},
        1: {"prior_count": 1, "prior_amount": amount, "latest_at": event_time},
        HOUR_US + 1: {"txn_count_1h": -1},
        7 * DAY_US + 1: {"txn_count_7d": -1, "amount_sum_7d": -amount},
    }
    account_spec = TrailingTotalsSpec(
        ["account_number"], deltas_by_offset, maxima=["latest_at"]
    )
    location_spec = TrailingTotalsSpec(
        ["account_number", "location"], {1: {"prior_visits": 1}}
    )
    history_df = with_trailing_totals(
        events_df, event_time, account_spec, location_spec
    ).select(
        *passthrough_columns,
        "txn_count_7d",
        "txn_count_1h",
        feature_value("amount_sum_7d").alias("amount_sum_7d"),
        (event_time - col("latest_at")).alias("gap_us"),
        ratio(amount * col("prior_count"), "prior_amount").alias("amount_ratio"),
        ratio("prior_visits", "prior_count").alias("location_share"),
    )

    label_delta = Delta(
        col("known_from"), {"merchant_labels": 1, "merchant_frauds": col("is_fraud")}
    )
    totals_df = with_totals_as_of(
        materialize(history_df), ["merchant"], event_time, [label_delta]
    )
    features_df = totals_df.withColumn(
        "merchant_fraud_rate", ratio("merchant_frauds", "merchant_labels")
    )
    feature_columns = [
        coalesce(feature_value(name), lit(UNKNOWN)).alias(name)
        for name in HISTORY_FEATURES
    ]
    return features_df.filter(all_not_null("transaction_id")).select(
        "transaction_id", "is_fraud", *feature_columns
    )


def with_context(transactions: DataFrame) -> DataFrame:
    """Return each row's id, label, type and ``CONTEXT_FEATURES``.

    ``location_share`` is the fraction of the account's rows in the same city, so it is low for unusual locations.
    """
    located_df = transactions.filter(all_not_null("account_number", "location"))
    hot_accounts, hot_locations = find_hot_keys(
        transactions, ["account_number"], ["account_number", "location"]
    )
    location_counts_df = materialize(
        located_df.groupBy(*hot_locations.keys).agg(count("*").alias("rows_here"))
    )
    account_totals_df = location_counts_df.groupBy("account_number").agg(
        F.sum("rows_here").alias("located_rows")
    )
    counts_df = hot_accounts.join(
        location_counts_df, account_totals_df, salt_by="location"
    )
    joined_df = hot_locations.join(
        transactions,
        counts_df,
        "left",
        salt_by=salt_by_value_and_partition("transaction_id"),
    )
    return joined_df.select(
        "transaction_id",
        "is_fraud",
        "transaction_type",
        "amount",
        coalesce(hour("timestamp"), lit(int(UNKNOWN))).alias("hour_of_day"),
        coalesce(
            F.round(col("rows_here") / col("located_rows"), 3), lit(UNKNOWN)
        ).alias("location_share"),
    )


# Map each recipe to the function that builds its features for scoring. History features exist for payments only.
OWN_COLUMNS = "own_columns"
CONTEXT = "context"
HISTORY = "history"
FEATURE_BUILDERS = {
    OWN_COLUMNS: lambda transactions: transactions,
    CONTEXT: with_context,
    HISTORY: lambda staged: with_history_features(
        staged.filter(is_payment()), usable_label=is_labelled()
    ),
}
