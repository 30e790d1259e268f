"""Queries that run a single pipeline step on a full table to inspect its effect in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.analytics.merchants import merchant_risk, risk_sort_order
from tillwatch.functions.predicates import all_not_null, is_payment
from tillwatch.ml import features
from tillwatch.operators import cleaning, dedup, masking
from tillwatch.operators.quality import FRAUD_RATE_CHECK, quality_report
from tillwatch.plans.shared_sql import (
    ACCOUNT_TOKEN,
    AMOUNT_BUCKET,
    VIOLATION_CONDITIONS,
    COLUMNS,
    DECODED_MESSAGES,
    DEDUPED_FILE_ROWS,
    DEDUPED_VALID_FILE_ROWS,
    MASKED_COLUMNS,
    MESSAGE_FIELDS,
    NAME_TOKEN,
    IS_REASONABLE_FRAUD_RATE,
    RISK_LEVEL,
    build_merchant_risk_sql,
)
from tillwatch.schema import MESSAGE_POSITION_COLUMNS, TRANSACTION_COLUMNS
from tillwatch.sources import messages
from tillwatch.sources.dataset import load


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each file row as a JSON message."""
    return messages.encode(load(spark, data_dir, "file_transactions"))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into nine unvalidated string fields and flag whether it is a JSON object."""
    parsed_df = messages.parse_payload_fields(load(spark, data_dir, "topic_messages"))
    return parsed_df.select(
        *MESSAGE_POSITION_COLUMNS, all_not_null("fields").alias("is_object"), "fields.*"
    )


def project_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nine required fields, as strings, from messages that contain all nine keys."""
    parsed_df = messages.parse_payload_fields(load(spark, data_dir, "topic_messages"))
    return parsed_df.filter(
        all_not_null("fields") & ~messages.has_missing_field()
    ).select(*MESSAGE_POSITION_COLUMNS, "fields.*")


# Exclude the amount string because engines format the same number differently.
COMPLETE_MESSAGES_SQL = f"""
    SELECT * EXCLUDE (arrived_at, payload, amount, fault) FROM ({MESSAGE_FIELDS})
    WHERE fault IS NULL OR fault = 'null_key'
"""


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed columns of every valid message, including duplicates."""
    valid_df = cleaning.filter_accepted(
        messages.decode(load(spark, data_dir, "topic_messages"))
    )
    return valid_df.select(*MESSAGE_POSITION_COLUMNS, *TRANSACTION_COLUMNS)


CONFORM_TYPES_SQL = f"SELECT partition_id, msg_offset, {COLUMNS} FROM {DECODED_MESSAGES} WHERE reject_reason IS NULL"


def stamp_ingested_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the same ingestion timestamp to every file row."""
    return cleaning.with_ingested_at(load(spark, data_dir, "file_transactions"))


def filter_positive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file rows with a positive amount."""
    return load(spark, data_dir, "file_transactions").filter(is_payment())


FILTER_POSITIVE_AMOUNT_SQL = "SELECT * FROM file_transactions WHERE amount > 0"


def filter_id_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file rows with a non-null transaction ID."""
    return load(spark, data_dir, "file_transactions").filter(
        all_not_null("transaction_id")
    )


FILTER_ID_NOT_NULL_SQL = (
    "SELECT * FROM file_transactions WHERE transaction_id IS NOT NULL"
)


def dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate file rows by non-null transaction ID, keeping the first row even if it is invalid."""
    return dedup.deduplicate_by_key(filter_id_not_null(spark, data_dir), ["row_id"])


DEDUP_BY_ID_SQL = f"SELECT * FROM {DEDUPED_FILE_ROWS}"


def anti_join_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated file rows that a backfill would insert into staging."""
    staged_df = load(spark, data_dir, "raw_transactions")
    return dedup.get_new_records(
        filter_id_not_null(spark, data_dir), staged_df, ["row_id"]
    )


ANTI_JOIN_NEW_KEYS_SQL = f"SELECT * FROM {DEDUPED_FILE_ROWS} ANTI JOIN raw_transactions USING (transaction_id)"


def risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a risk level to every staged transaction, without cleaning first."""
    return cleaning.classify(load(spark, data_dir, "raw_transactions")).select(
        "transaction_id", "amount", "risk_level"
    )


RISK_LEVEL_SQL = (
    f"SELECT transaction_id, amount, {RISK_LEVEL} AS risk_level FROM raw_transactions"
)


def amount_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an amount bucket to every staged transaction, without cleaning first."""
    classified_df = cleaning.classify(load(spark, data_dir, "raw_transactions"))
    return classified_df.select("transaction_id", "amount", "amount_bucket")


AMOUNT_BUCKET_SQL = f"SELECT transaction_id, amount, {AMOUNT_BUCKET} AS amount_bucket FROM raw_transactions"


def apply_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the names and account numbers in the file rows with tokens."""
    return masking.mask(load(spark, data_dir, "file_transactions"))


APPLY_MASKING_SQL = f"SELECT * REPLACE ({MASKED_COLUMNS}) FROM file_transactions"


def mask_account_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account token for each staged transaction."""
    return masking.mask(load(spark, data_dir, "raw_transactions")).select(
        "transaction_id", "account_number"
    )


MASK_ACCOUNT_NUMBER_SQL = (
    f"SELECT transaction_id, {ACCOUNT_TOKEN} AS account_number FROM raw_transactions"
)


def mask_user_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name token for each staged transaction."""
    return masking.mask(load(spark, data_dir, "raw_transactions")).select(
        "transaction_id", "user_name"
    )


MASK_USER_NAME_SQL = (
    f"SELECT transaction_id, {NAME_TOKEN} AS user_name FROM raw_transactions"
)


def validate_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether masking would change every account number and name in each file."""
    comparison_df = masking.mask_with_source(load(spark, data_dir, "file_transactions"))
    return comparison_df.groupBy("file_id").agg(
        masking.leak_check_status().alias("verdict")
    )


VALIDATE_MASKING_SQL = f"""
    SELECT file_id, CASE WHEN bool_or(account_number = {ACCOUNT_TOKEN}) THEN 'accounts_not_masked'
                         WHEN bool_or(user_name = {NAME_TOKEN}) THEN 'names_not_masked' ELSE 'passed' END AS verdict
    FROM file_transactions GROUP BY file_id
"""


def _run_check(spark: SparkSession, data_dir: str, check_name: str) -> DataFrame:
    report_df = quality_report(load(spark, data_dir, "masked_extracts"), by=())
    return report_df.filter(col("check_name") == check_name).drop("file_passed")


def _build_row_check_sql(check_name: str) -> str:
    violation_count = f"count(*) FILTER ({VIOLATION_CONDITIONS[check_name]})"
    return f"""
        SELECT '{check_name}' AS check_name, {violation_count} = 0 AS passed, {violation_count}::DOUBLE AS observed FROM masked_extracts
    """


def no_null_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every masked row has a transaction ID, and count violations."""
    return _run_check(spark, data_dir, "no_null_transaction_ids")


NO_NULL_TRANSACTION_IDS_SQL = _build_row_check_sql("no_null_transaction_ids")


def no_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no masked row has a zero or negative amount, and count violations."""
    return _run_check(spark, data_dir, "no_negative_amounts")


NO_NEGATIVE_AMOUNTS_SQL = _build_row_check_sql("no_negative_amounts")


def pii_masked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every account number in the masked rows is a token, and count violations."""
    return _run_check(spark, data_dir, "pii_masked_accounts")


PII_MASKED_ACCOUNTS_SQL = _build_row_check_sql("pii_masked_accounts")


def pii_masked_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every name in the masked rows is a token, and count violations."""
    return _run_check(spark, data_dir, "pii_masked_names")


PII_MASKED_NAMES_SQL = _build_row_check_sql("pii_masked_names")


def fraud_rate_reasonable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate across all masked rows and check that it is strictly between 0 and 0.5."""
    return _run_check(spark, data_dir, FRAUD_RATE_CHECK)


FRAUD_RATE_REASONABLE_SQL = f"""
    SELECT 'fraud_rate_reasonable' AS check_name, {IS_REASONABLE_FRAUD_RATE} AS passed, avg(is_fraud) AS observed FROM masked_extracts
"""


def merchant_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant risk figures of the cleaned file rows, to compare with those of staging."""
    return merchant_risk(cleaning.clean(load(spark, data_dir, "file_transactions")))


MERCHANT_FRAUD_RATES_SQL = build_merchant_risk_sql(DEDUPED_VALID_FILE_ROWS)


def merchants_by_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged merchants sorted by descending fraud rate."""
    return merchant_risk(load(spark, data_dir, "raw_transactions")).orderBy(
        *risk_sort_order()
    )


MERCHANTS_BY_FRAUD_RATE_SQL = f"""
    {build_merchant_risk_sql("raw_transactions")} ORDER BY fraud_rate_pct DESC NULLS LAST, merchant NULLS LAST
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five file rows in arrival order."""
    return load(spark, data_dir, "file_transactions").orderBy("row_id").limit(5)


PREVIEW_ROWS_SQL = "SELECT * FROM file_transactions ORDER BY row_id LIMIT 5"


def one_hot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the transaction type of the file rows, dropping the first category."""
    transactions_df = load(spark, data_dir, "file_transactions")
    return features.with_indicators(
        transactions_df, features.get_type_indicator_names(transactions_df)
    )


def select_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric feature columns and the label from the file rows."""
    transactions_df = load(spark, data_dir, "file_transactions")
    return transactions_df.select(
        *features.get_numeric_features(transactions_df), "is_fraud"
    )


SELECT_NUMERIC_FEATURES_SQL = "SELECT amount, is_fraud FROM file_transactions"
