"""Data quality audits for ingestion: dropped rows, conflicting duplicates and token integrity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    min_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StringType

from tillwatch.functions.masks import account_token, name_token
from tillwatch.functions.numbers import most_frequent
from tillwatch.functions.predicates import all_not_null, is_payment
from tillwatch.functions.times import date_of
from tillwatch.operators.cleaning import drop_invalid
from tillwatch.operators.dedup import deduplicate_by_key
from tillwatch.operators.masking import join_with_source
from tillwatch.schema import TRANSACTION_COLUMNS, VALUE_COLUMNS


def cleaning_funnel(file_rows: DataFrame) -> DataFrame:
    """Count each file's rows by cleaning outcome: invalid amount, null ID, duplicate or retained."""
    input_counts = file_rows.groupBy("file_id").agg(
        F.count("*").alias("rows_read"),
        count_if(is_payment()).alias("payments"),
        count_if(is_payment() & all_not_null("transaction_id")).alias("valid"),
    )
    deduplicated = (
        drop_invalid(file_rows)
        .groupBy("transaction_id")
        .agg(min_by("file_id", "row_id").alias("file_id"))
    )
    retained_count = coalesce("count", lit(0))
    return input_counts.join(
        deduplicated.groupBy("file_id").count(), "file_id", "left"
    ).select(
        "file_id",
        "rows_read",
        (F.col("rows_read") - F.col("payments")).alias("bad_amount_rows"),
        (F.col("payments") - F.col("valid")).alias("null_id_rows"),
        (F.col("valid") - retained_count).alias("repeated_rows"),
        retained_count.alias("kept_rows"),
    )


def duplicate_conflicts(file_rows: DataFrame) -> DataFrame:
    """Return duplicated transaction IDs with a summary of the conflicts between their records."""
    rows_with_id = file_rows.filter(all_not_null("transaction_id"))
    # Two distinct counts in one aggregation would shuffle every row three times, with all of its columns.
    delivery_stats = rows_with_id.groupBy("transaction_id").agg(
        F.count("*").alias("copies"),
        count_distinct("file_id").alias("file_count"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )
    version_stats = (
        rows_with_id.select(*TRANSACTION_COLUMNS)
        .distinct()
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("versions"),
            (F.max("amount") - F.min("amount")).alias("amount_spread"),
            (~F.max("is_fraud").eqNullSafe(F.min("is_fraud"))).alias("label_conflict"),
        )
    )
    duplicates = delivery_stats.filter(F.col("copies") > 1).join(
        version_stats, "transaction_id"
    )
    count_columns = ["copies", "file_count", "versions"]
    row_id_columns = ["first_row_id", "last_row_id"]
    return duplicates.select(
        "transaction_id",
        *count_columns,
        *row_id_columns,
        "amount_spread",
        "label_conflict"
    )


def reconcile(file_rows: DataFrame, staged: DataFrame) -> DataFrame:
    """Reconcile each transaction's first file row against staging, reporting missing rows and mismatched columns."""
    deduplicated = deduplicate_by_key(
        file_rows.filter(all_not_null("transaction_id")).drop("file_id"), ["row_id"]
    )

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select("transaction_id", struct(*VALUE_COLUMNS).alias(alias))

    file_values = F.col("in_file")
    staged_values = F.col("in_staging")
    diff_columns = concat_ws(
        ",",
        *[when(~file_values[c].eqNullSafe(staged_values[c]), c) for c in VALUE_COLUMNS]
    )
    status = (
        when(staged_values.isNull(), "only_files")
        .when(file_values.isNull(), "only_staging")
        .when(diff_columns == "", "equal")
        .otherwise("different")
    )
    return (
        pack_values(deduplicated, "in_file")
        .join(pack_values(staged, "in_staging"), "transaction_id", "full")
        .select(
            "transaction_id",
            status.alias("status"),
            when(status == "different", diff_columns).alias("differing_columns"),
            (file_values["amount"] - staged_values["amount"]).alias("amount_gap"),
        )
    )


def column_profile(
    df: DataFrame, columns: Sequence[str] = TRANSACTION_COLUMNS
) -> DataFrame:
    """Profile columns in a single scan: null count, exact distinct count and frequency of the most common value.
    String columns also get an empty string count and a maximum length.
    """
    string_columns = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
    string_df = df.select(*[F.col(name).cast("string").alias(name) for name in columns])
    value_counts = (
        string_df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero count per column so that every column is reported even when the input is empty.
    zero_counts = (
        df.sparkSession.tvf.explode(lit(list(columns)))
        .toDF("column_name")
        .withColumn("count", lit(0))
    )
    value = F.col("value")
    count = F.col("count")
    is_string = F.col("column_name").isin(string_columns)
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
            when(is_string, F.sum(when(value == "", count).otherwise(0))).alias(
                "empty_count"
            ),
            when(is_string, F.max(length(value))).alias("max_length"),
        )
    )


def token_collisions(staged: DataFrame) -> DataFrame:
    """Return tokens shared by multiple accounts or transactions, which would be merged in masked analytics."""
    accounts = (
        staged.filter(all_not_null("account_number")).groupBy("account_number").count()
    )
    account_tokens = accounts.select(
        lit("account"), account_token("account_number"), "count"
    )
    # Transaction IDs are unique in staging, so each row is a distinct source value.
    name_tokens = staged.select(lit("name"), name_token("transaction_id"), lit(1))
    return (
        account_tokens.union(name_tokens)
        .toDF("kind", "token", "count")
        .groupBy("kind", "token")
        .agg(F.count("*").alias("source_count"), F.sum("count").alias("row_count"))
        .filter(F.col("source_count") > 1)
    )


def token_consistency(masked: DataFrame, source: DataFrame) -> DataFrame:
    """Return source accounts that map to multiple masked values, which fragments their history."""
    return (
        join_with_source(masked.select("row_id", "account_number"), source)
        .select(F.col("account_number").alias("masked_value"), "source.account_number")
        .filter(all_not_null("masked_value", "account_number"))
        .groupBy("account_number", "masked_value")
        .count()
        .groupBy("account_number")
        .agg(
            F.count("*").alias("masked_values"),
            F.sum("count").alias("paired_rows"),
            most_frequent("masked_value", "count").alias("main_value"),
            (F.sum("count") - F.max("count")).alias("other_rows"),
        )
        .filter(F.col("masked_values") > 1)
    )


def reidentification_risk(transactions: DataFrame) -> DataFrame:
    """Measure how often unmasked columns uniquely identify an account in each city (k-anonymity).

    Each ``level`` adds a quasi-identifier: city (1), date (2), merchant (3) and amount (4). A payment's anonymity set
    holds the accounts with a payment matching on all of them. The payment is exposed if the set size (``crowd``) is 1.
    """
    level = F.col("level")
    quasi_ids = [date_of("timestamp"), F.col("merchant"), F.col("amount")]
    quasi_id_key = struct(
        *[when(level >= min_level, col) for min_level, col in enumerate(quasi_ids, 2)]
    ).alias("known")
    is_exposed = F.col("crowd") == 1
    level_stats = (
        transactions.filter(is_payment() & all_not_null("account_number"))
        .withColumn("level", explode(sequence(lit(1), lit(len(quasi_ids) + 1))))
        .groupBy("location", "level", quasi_id_key, "account_number")
        .count()
        .groupBy("location", "level", "known")
        .agg(
            F.count("*").alias("crowd"),
            F.sum("count").alias("rows"),
            F.min("account_number").alias("account"),
        )
        .groupBy("location", "level")
        .agg(
            F.sum("rows").alias("txn_count"),
            F.min("crowd").alias("smallest_crowd"),
            F.sum(when(is_exposed, F.col("rows")).otherwise(0)).alias("exposed_rows"),
            count_distinct(when(is_exposed, F.col("account"))).alias(
                "exposed_accounts"
            ),
        )
    )
    # At level 1, all accounts in a city form a single anonymity set.
    account_count = (
        F.max("smallest_crowd")
        .over(Window.partitionBy("location"))
        .alias("account_count")
    )
    return level_stats.select(
        *level_stats.columns[:3], account_count, *level_stats.columns[3:]
    )
