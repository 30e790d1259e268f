"""Queries that check and audit the quality of incoming data."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import audits
from tillwatch.jobs.governed import quarantine_rows
from tillwatch.operators.quality import quality_report
from tillwatch.plans.shared_sql import (
    VIOLATION_CONDITIONS,
    DEDUPED_FILE_ROWS,
    IS_REASONABLE_FRAUD_RATE,
)
from tillwatch.plans.workspace import QueryWorkspace
from tillwatch.schema import TRANSACTION_COLUMN_TYPES, VALUE_COLUMNS
from tillwatch.sources.dataset import load


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the five data quality checks for each masked file."""
    return quality_report(load(spark, data_dir, "masked_extracts"))


_ROW_CHECKS = " UNION ALL ".join(
    f"""SELECT file_id, '{name}' AS check_name, count(*) FILTER ({condition}) = 0 AS passed,
               count(*) FILTER ({condition})::DOUBLE AS observed FROM masked_extracts GROUP BY file_id"""
    for name, condition in VIOLATION_CONDITIONS.items()
)
QUALITY_GATE_SQL = f"""
    SELECT *, bool_and(passed) OVER (PARTITION BY file_id) AS file_passed
    FROM (
        {_ROW_CHECKS}
        UNION ALL
        SELECT file_id, 'fraud_rate_reasonable', {IS_REASONABLE_FRAUD_RATE}, avg(is_fraud) FROM masked_extracts GROUP BY file_id
    )
"""


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid masked rows and return them with the checks they failed."""
    workspace = QueryWorkspace(spark, data_dir, "quarantine")
    quarantine_table = workspace.table("quarantine")
    quarantine_rows(
        load(spark, data_dir, "masked_extracts"),
        workspace.table("passing"),
        quarantine_table,
    )
    return quarantine_table.read(
        "row_id bigint, file_id bigint, transaction_id string, failed_checks string"
    )


_FAILED_CHECK_NAMES = ", ".join(
    f"if({condition}, '{name}', NULL)"
    for name, condition in VIOLATION_CONDITIONS.items()
)
QUALITY_QUARANTINE_SQL = f"""
    SELECT row_id, file_id, transaction_id, concat_ws(',', {_FAILED_CHECK_NAMES}) AS failed_checks
    FROM masked_extracts WHERE failed_checks <> ''
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each transaction column in the files, including null, empty and distinct counts and maximum length."""
    return audits.column_profile(load(spark, data_dir, "file_transactions"))


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count,
           count(*) FILTER ({name} = (SELECT mode({name}) FROM file_transactions)) AS top_count,
           if({data_type == "string"}, count(*) FILTER ({name}::VARCHAR = ''), NULL) AS empty_count,
           if({data_type == "string"}, max(length({name}::VARCHAR)), NULL)::INTEGER AS max_length
    FROM file_transactions
    """ for name, data_type in TRANSACTION_COLUMN_TYPES.items())


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per file that cleaning retains and those it drops, by reason."""
    return audits.cleaning_funnel(load(spark, data_dir, "file_transactions"))


CLEANING_FUNNEL_SQL = """
    SELECT file_id, count(*) AS rows_read, count(*) FILTER (fate = 'amount') AS bad_amount_rows,
           count(*) FILTER (fate = 'id') AS null_id_rows, count(*) FILTER (fate = 'repeat') AS repeated_rows,
           count(*) FILTER (fate = 'kept') AS kept_rows
    FROM (
        SELECT file_id,
               CASE WHEN amount IS NULL OR amount <= 0 THEN 'amount'
                    WHEN transaction_id IS NULL THEN 'id'
                    WHEN row_id > min(row_id) FILTER (amount > 0) OVER (PARTITION BY transaction_id) THEN 'repeat'
                    ELSE 'kept' END AS fate
        FROM file_transactions
    )
    GROUP BY file_id
"""


def conflicting_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions in the files and report conflicts between their values."""
    return audits.duplicate_conflicts(load(spark, data_dir, "file_transactions"))


CONFLICTING_RETRIES_SQL = f"""
    SELECT transaction_id, count(*) AS copies, count(DISTINCT file_id) AS file_count,
           count(DISTINCT row({", ".join(VALUE_COLUMNS)})) AS versions,
           min(row_id) AS first_row_id, max(row_id) AS last_row_id,
           (max(amount) - min(amount))::DECIMAL(13,2) AS amount_spread, count(DISTINCT is_fraud) > 1 AS label_conflict
    FROM file_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING copies > 1
"""


def reconcile_files_with_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the files with staging, reporting each transaction's match status and differing columns."""
    return audits.reconcile(
        load(spark, data_dir, "file_transactions"),
        load(spark, data_dir, "raw_transactions"),
    )


_DIFFERING_COLUMN_NAMES = ", ".join(
    f"if(f.{name} IS DISTINCT FROM s.{name}, '{name}', NULL)" for name in VALUE_COLUMNS
)
RECONCILE_FILES_WITH_STAGING_SQL = f"""
    SELECT coalesce(f.transaction_id, s.transaction_id) AS transaction_id,
           CASE WHEN s.transaction_id IS NULL THEN 'only_files' WHEN f.transaction_id IS NULL THEN 'only_staging'
                WHEN concat_ws(',', {_DIFFERING_COLUMN_NAMES}) = '' THEN 'equal' ELSE 'different' END AS status,
           if(status = 'different', concat_ws(',', {_DIFFERING_COLUMN_NAMES}), NULL) AS differing_columns,
           (f.amount - s.amount)::DECIMAL(13,2) AS amount_gap
    FROM {DEDUPED_FILE_ROWS} f FULL JOIN raw_transactions s ON f.transaction_id = s.transaction_id
"""
