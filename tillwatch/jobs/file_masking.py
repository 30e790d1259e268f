"""Mask PII in raw CSV files, withholding any file that could leak a name or account number."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, count, lit, when

from tillwatch.functions.predicates import all_not_null
from tillwatch.jobs.reporting import report
from tillwatch.operators.cleaning import filter_accepted
from tillwatch.operators.masking import PASSED, leak_check_status, mask_with_source
from tillwatch.operators.skew import (
    salted_join,
    filter_by_keys,
    salt_by_value_and_partition,
)
from tillwatch.schema import TRANSACTION_COLUMNS
from tillwatch.scratch import cached, materialize
from tillwatch.sources.csv_files import (
    CsvFiles,
    read_csv_per_file,
    write_csv_per_file,
    write_headers_only,
)
from tillwatch.sources.tables import ParquetTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MaskingOutput:
    """Masking job output: CSV files under ``masked``, and the ``verdicts`` and ``rejected_lines`` tables.

    Rejected lines can't be masked, so that table contains PII and needs the same protection as the raw files.
    """

    spark: SparkSession
    path: str

    @property
    def csv_path(self) -> str:
        """The output directory, with one ``file_id=N`` partition per masked file."""
        return f"{self.path}/masked"

    @property
    def verdicts(self) -> ParquetTable:
        """Per-file results of the latest run: ``records`` and a ``verdict`` (passed, leak found or missing columns)."""
        return ParquetTable(self.spark, f"{self.path}/verdicts")

    @property
    def rejected_lines(self) -> ParquetTable:
        """Lines that failed to parse, with their reject reason."""
        return ParquetTable(self.spark, f"{self.path}/rejected_lines")

    def read(self) -> DataFrame:
        """Read the records of all masked files, with their ``file_id``."""
        return read_csv_per_file(self.spark, self.csv_path)


def mask_files(
    source: CsvFiles,
    output: MaskingOutput,
    *,
    keep_other_files: bool = False,
    withhold_unchanged: bool = True,
) -> DataFrame:
    """Check every file for PII leaks, write masked copies of those that pass, and return the verdicts.

    Overwrites existing output; with ``keep_other_files``, only the output for the input files. Records aren't cleaned.
    Masking leaves a value unchanged only if it already equals its token. Disable ``withhold_unchanged`` if the input
    may already be masked.
    """
    is_rejected = all_not_null("reject_reason")
    with cached(
        source.parsed().withColumn("line_text", when(is_rejected, col("line_text")))
    ) as lines:
        records = mask_with_source(filter_accepted(lines))
        leak_status = leak_check_status() if withhold_unchanged else lit(PASSED)
        check_results = records.groupBy("file_id").agg(
            count("*").alias("records"), leak_status.alias("verdict")
        )
        verdict = coalesce(
            concat(lit("lacks "), "lacking"), "verdict", lit(PASSED)
        ).alias("verdict")
        all_files = (
            source.files.join(check_results, "file_id", "left")
            .fillna(0)
            .select("file_id", "records", verdict)
        )
        file_count = output.verdicts.replace(all_files)
        verdicts = output.verdicts.read(all_files.schema)

        passed_files = verdicts.filter(col("verdict") == PASSED).select("file_id")
        masked = filter_by_keys(
            records, passed_files, salt_by=salt_by_value_and_partition("transaction_id")
        )
        masked_count = write_csv_per_file(
            masked, output.csv_path, "line_no", keep_other_files=keep_other_files
        )
        write_headers_only(
            verdicts.filter((col("verdict") == PASSED) & (col("records") == 0)),
            output.csv_path,
        )
        _write_rejected_lines(
            lines.filter(is_rejected).drop(*TRANSACTION_COLUMNS),
            output,
            verdicts if keep_other_files else None,
        )

    withheld_count = file_count - passed_files.count()
    if withheld_count:
        log.warning(
            "%d file(s) were not written; %s says why",
            withheld_count,
            output.verdicts.path,
        )
    report(
        "masking",
        files=file_count,
        files_withheld=withheld_count,
        records_masked=masked_count,
    )
    return verdicts


def _write_rejected_lines(
    lines: DataFrame, output: MaskingOutput, target_files: DataFrame | None
) -> None:
    """Overwrite the rejected lines for ``target_files``, or the whole table if it is None."""
    if target_files is not None and output.rejected_lines.exists():
        existing = output.rejected_lines.read(lines.schema)
        retained = salted_join(
            existing,
            target_files,
            ["file_id"],
            "left_anti",
            salt_by=salt_by_value_and_partition("line_text"),
        )
        lines = lines.unionByName(materialize(retained))
    output.rejected_lines.replace(lines)
