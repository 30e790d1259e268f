"""Mask PII and check the masked output for leaks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from tillwatch.errors import MaskingLeakError
from tillwatch.functions.masks import account_token, name_token
from tillwatch.operators.skew import salted_join, salt_by_value_and_partition

ACCOUNTS_NOT_MASKED = "accounts_not_masked"
NAMES_NOT_MASKED = "names_not_masked"
PASSED = "passed"


def mask(transactions: DataFrame) -> DataFrame:
    """Tokenize names and account numbers in a batch or streaming DataFrame. Other columns are unchanged."""
    return transactions.withColumns(
        {
            "user_name": name_token("transaction_id"),
            "account_number": account_token("account_number"),
        }
    )


def preview(transactions: DataFrame, num_rows: int = 3) -> DataFrame:
    """Return the first rows by ``row_id`` with their PII before and after masking, as a spot check."""
    sample_df = (
        transactions.select("row_id", "transaction_id", "user_name", "account_number")
        .orderBy("row_id")
        .limit(num_rows)
    )
    return sample_df.withColumns(
        {
            "masked_name": name_token("transaction_id"),
            "masked_account": account_token("account_number"),
        }
    )


def mask_with_source(transactions: DataFrame) -> DataFrame:
    """Mask rows and keep their raw name and account in ``source``, so that leaks can be checked without a join."""
    return mask(
        transactions.withColumn("source", struct("account_number", "user_name"))
    )


def join_with_source(masked_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Add a ``source`` struct with the matching source row's name and account, or null if there is no match.

    The join keys are ``file_id`` and ``record_no`` if both sides were loaded from CSV, and ``row_id`` otherwise.
    """
    join_keys = (
        ["file_id", "record_no"]
        if "record_no" in {*masked_df.columns} & {*source_df.columns}
        else ["row_id"]
    )
    source_pii_df = source_df.select(
        *join_keys, struct("account_number", "user_name").alias("source")
    )
    return salted_join(
        masked_df,
        source_pii_df,
        join_keys,
        "left",
        salt_by=salt_by_value_and_partition("account_number"),
    )


def leak_check_status() -> Column:
    """Return an aggregate leak status for masked rows with a ``source``. Account leaks take precedence over names."""
    return (
        when(_count_unchanged("account_number") > 0, ACCOUNTS_NOT_MASKED)
        .when(_count_unchanged("user_name") > 0, NAMES_NOT_MASKED)
        .otherwise(PASSED)
    )


def leak_report(masked_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Count the accounts and names that still match their source rows, per masked file, and add a ``verdict``.

    Nulls never match. Duplicate masked rows are counted individually.
    """
    return (
        join_with_source(masked_df, source_df)
        .groupBy("file_id")
        .agg(
            count("*").alias("masked_rows"),
            count_if(col("source").isNull()).alias("unpaired_rows"),
            _count_unchanged("account_number").alias("account_leaks"),
            _count_unchanged("user_name").alias("name_leaks"),
            leak_check_status().alias("verdict"),
        )
    )


def enforce_no_leaks(report_df: DataFrame) -> None:
    """Raise ``MaskingLeakError`` unless every file has passed. Account leaks are reported before name leaks.

    Files with unmatched rows also fail, because they could not be fully checked against the source.
    """
    status_counts_df = report_df.groupBy("verdict").agg(
        count("*").alias("files"), F.min("file_id").alias("first_file")
    )
    if (
        failure := status_counts_df.filter(col("verdict") != PASSED)
        .orderBy("verdict")
        .first()
    ):
        raise MaskingLeakError(
            f"{failure.verdict} in {failure.files} file(s), first in file {failure.first_file}"
        )
    if "unpaired_rows" in report_df.columns and (
        unmatched_count := report_df.agg(F.sum("unpaired_rows")).first()[0]
    ):
        raise MaskingLeakError(
            f"{unmatched_count} masked row(s) have no source row to be compared with"
        )


def _count_unchanged(column: str) -> Column:
    return count_if(col(column) == col("source")[column])
