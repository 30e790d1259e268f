"""Jobs that enforce PII masking and data quality checks before rows are published to analysts."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, nullif

from tillwatch.functions.predicates import all_not_null
from tillwatch.jobs.rebuild import AnalyticsTables
from tillwatch.jobs.reporting import Counts, report
from tillwatch.operators.cleaning import clean
from tillwatch.operators.masking import (
    PASSED,
    leak_check_status,
    mask,
    mask_with_source,
)
from tillwatch.operators.quality import Rules, failed_checks, with_failed_checks
from tillwatch.operators.skew import filter_by_keys
from tillwatch.schema import TRANSACTION_COLUMNS
from tillwatch.sources.csv_files import write_csv_per_file
from tillwatch.sources.tables import Table

log = logging.getLogger(__name__)


def publish_valid_files(
    file_rows: DataFrame,
    tables: AnalyticsTables,
    masked_path: str,
    verdicts_table: Table,
    rules: Rules | None = None,
) -> Counts:
    """Mask, validate, clean and classify files in one job. Nothing is published from a file that fails any check.

    All files are validated before any row is written, and before cleaning, which would hide data quality issues.
    ``verdicts_table`` gets one row per file; ``failed_checks`` says why a file was withheld and is null otherwise.
    """
    masked_with_source = mask_with_source(file_rows)
    failures = nullif(
        concat_ws(",", nullif(leak_check_status(), lit(PASSED)), failed_checks(rules)),
        lit(""),
    )
    verdicts = masked_with_source.groupBy("file_id").agg(
        count("*").alias("row_count"), failures.alias("failed_checks")
    )
    verdicts_table.replace(verdicts)
    verdicts = verdicts_table.read(verdicts.schema)
    rows_read, withheld_count = verdicts.agg(
        F.sum("row_count"), count("failed_checks")
    ).first()
    if withheld_count:
        log.warning(
            "%d file(s) were withheld; the verdicts table names their failed checks",
            withheld_count,
        )

    passed_files = verdicts.filter(~all_not_null("failed_checks")).select("file_id")
    masked = mask(filter_by_keys(file_rows, passed_files, salt_by="row_id"))
    rows_masked = write_csv_per_file(masked, masked_path)
    write_counts = tables.publish(clean(masked).select(*TRANSACTION_COLUMNS))
    return report(
        "governed",
        rows_read=rows_read or 0,
        files_withheld=withheld_count,
        rows_masked=rows_masked,
        **write_counts
    )


def quarantine_rows(
    masked: DataFrame,
    valid_table: Table,
    quarantine_table: Table,
    rules: Rules | None = None,
) -> Counts:
    """Write each masked row to either the valid or the quarantine table. Quarantined rows list their failed checks."""
    checked = with_failed_checks(masked, rules)
    return report(
        "quarantine",
        rows_passed=valid_table.replace(
            checked.filter(~all_not_null("failed_checks")).drop("failed_checks")
        ),
        rows_quarantined=quarantine_table.replace(
            checked.filter(all_not_null("failed_checks"))
        ),
    )
