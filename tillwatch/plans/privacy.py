"""Queries that mask PII and audit the results for leaks."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import audits
from tillwatch.jobs.file_masking import MaskingOutput, mask_files
from tillwatch.operators import masking, text_masking
from tillwatch.plans.shared_sql import (
    ACCOUNT_TOKEN,
    CSV_RECORDS,
    LEAK_COUNT,
    MASKED_COLUMNS,
    NAME_TOKEN,
    PAYMENTS,
)
from tillwatch.scratch import new_scratch_path
from tillwatch.sources.csv_files import CsvFiles
from tillwatch.sources.dataset import load


def mask_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the raw CSV files and return the records written for those that pass the leak check."""
    output = MaskingOutput(spark, new_scratch_path(spark, "masking"))
    mask_files(CsvFiles.from_lines(load(spark, data_dir, "csv_lines")), output)
    return output.read()


MASK_CSV_FILES_SQL = f"""
    WITH records AS {CSV_RECORDS}
    SELECT * REPLACE ({MASKED_COLUMNS}) FROM records
    WHERE file_id IN (SELECT file_id FROM records GROUP BY file_id HAVING {LEAK_COUNT} = 0)
"""


def masking_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three file rows before and after masking."""
    return masking.preview(load(spark, data_dir, "file_transactions"))


MASKING_PREVIEW_SQL = f"""
    SELECT row_id, transaction_id, user_name, account_number,
           {NAME_TOKEN} AS masked_name, {ACCOUNT_TOKEN} AS masked_account
    FROM file_transactions ORDER BY row_id LIMIT 3
"""


def masking_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the names and account numbers left unchanged in each externally masked file."""
    return masking.leak_report(
        load(spark, data_dir, "masked_extracts"),
        load(spark, data_dir, "file_transactions"),
    )


MASKING_LEAK_CHECK_SQL = """
    SELECT m.file_id, count(*) AS masked_rows, count(*) - count(s.row_id) AS unpaired_rows,
           count(*) FILTER (m.account_number = s.account_number) AS account_leaks,
           count(*) FILTER (m.user_name = s.user_name) AS name_leaks,
           CASE WHEN account_leaks > 0 THEN 'accounts_not_masked' WHEN name_leaks > 0 THEN 'names_not_masked'
                ELSE 'passed' END AS verdict
    FROM masked_extracts m LEFT JOIN file_transactions s ON m.row_id = s.row_id GROUP BY m.file_id
"""


def token_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens that map to more than one account or transaction."""
    return audits.token_collisions(load(spark, data_dir, "raw_transactions"))


TOKEN_COLLISIONS_SQL = f"""
    SELECT kind, token, count(DISTINCT source) AS source_count, count(*) AS row_count
    FROM (
        SELECT 'account' AS kind, {ACCOUNT_TOKEN} AS token, account_number AS source FROM raw_transactions
        UNION ALL
        SELECT 'name', {NAME_TOKEN}, transaction_id FROM raw_transactions
    )
    GROUP BY ALL HAVING source_count > 1
"""


def token_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that map to more than one masked value."""
    masked_df = load(spark, data_dir, "masked_extracts")
    source_df = load(spark, data_dir, "file_transactions")
    return audits.token_consistency(masked_df, source_df)


TOKEN_CONSISTENCY_SQL = """
    SELECT account_number, count(*) AS masked_values, sum(pairs)::BIGINT AS paired_rows,
           first(value ORDER BY pairs DESC, value) AS main_value, (sum(pairs) - max(pairs))::BIGINT AS other_rows
    FROM (
        SELECT s.account_number, m.account_number AS value, count(*) AS pairs
        FROM masked_extracts m JOIN file_transactions s USING (row_id) GROUP BY ALL
    )
    WHERE account_number IS NOT NULL AND value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def mask_accounts_in_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose merchant text contains an account number, with the number masked."""
    return text_masking.mask_accounts_in_text(load(spark, data_dir, "raw_transactions"))


MASK_ACCOUNTS_IN_TEXT_SQL = f"""
    WITH texts AS (
        SELECT transaction_id, regexp_extract_all(merchant, '[A-Za-z0-9]+|[^A-Za-z0-9]+') AS parts FROM raw_transactions
    ), pieces AS (
        SELECT transaction_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place FROM texts
    )
    SELECT transaction_id, count(account_number)::INTEGER AS leak_count,
           string_agg(coalesce({ACCOUNT_TOKEN}, piece), '' ORDER BY place) AS masked_merchant
    FROM pieces LEFT JOIN (SELECT DISTINCT account_number FROM raw_transactions)
      ON piece = account_number AND regexp_full_match(piece, '[A-Za-z0-9]+')
    GROUP BY transaction_id HAVING leak_count > 0
"""


def mask_names_in_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose merchant text contains an account holder's name, with the name masked."""
    return text_masking.mask_names_in_text(load(spark, data_dir, "raw_transactions"))


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments and accounts per city that can be re-identified from city, date, merchant and amount."""
    return audits.reidentification_risk(load(spark, data_dir, "raw_transactions"))


REIDENTIFICATION_RISK_SQL = f"""
    WITH crowds AS (
        SELECT *, count(DISTINCT account_number) OVER (
                      PARTITION BY level, location, if(level >= 2, timestamp::DATE, NULL),
                                   if(level >= 3, merchant, NULL), if(level >= 4, amount, NULL)
                  ) AS crowd
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS level FROM {PAYMENTS} WHERE account_number IS NOT NULL)
    )
    SELECT location, level, count(*) AS txn_count, count(DISTINCT account_number) AS account_count,
           min(crowd) AS smallest_crowd, count(*) FILTER (crowd = 1) AS exposed_rows,
           count(DISTINCT account_number) FILTER (crowd = 1) AS exposed_accounts
    FROM crowds GROUP BY ALL
"""
