"""Hourly pipeline: mask each new file, rebuild the analytics tables, validate the masked file, and report.

Each file is tracked as one run. Each stage processes all runs in one Spark job, and the runs share one rebuild.
Hourly triggering and retries are left to the scheduler.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from tillwatch.functions.times import utc_minute
from tillwatch.jobs.file_masking import MaskingOutput, mask_files
from tillwatch.jobs.rebuild import AnalyticsTables, rebuild_analytics
from tillwatch.jobs.reporting import report
from tillwatch.operators.masking import PASSED
from tillwatch.operators.quality import FRAUD_RATE_CHECK, failed_checks
from tillwatch.operators.skew import filter_by_keys, salt_by_value_and_partition
from tillwatch.sources.csv_files import CsvFiles
from tillwatch.sources.tables import ParquetTable, Table, cast_to_schema

MASK_FAILED = "mask_failed"
MASKED = "masked"
REBUILT = "rebuilt"
GATE_FAILED = "gate_failed"
COMPLETE = "complete"

_JOURNAL_ENTRY_SCHEMA = (
    "file_id bigint, status string, failed_checks string, records_processed bigint, finished_at timestamp_ntz, "
    "step bigint"
)


@dataclass(frozen=True)
class RunJournal:
    """A log of each run's status after every stage. It is append-only, so an interruption loses no entries."""

    table: ParquetTable

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "RunJournal":
        """Open the journal at ``path``, creating it if it doesn't exist."""
        table = ParquetTable(spark, path)
        table.create_if_absent(_JOURNAL_ENTRY_SCHEMA)
        return cls(table)

    def runs(self, *statuses: str) -> DataFrame:
        """Return the latest entry for each run, optionally filtered by status."""
        state = struct("status", "failed_checks", "records_processed", "finished_at")
        latest = (
            self.table.read(_JOURNAL_ENTRY_SCHEMA)
            .groupBy("file_id")
            .agg(max_by(state, "step").alias("state"))
        )
        runs = latest.select("file_id", "state.*")
        return runs.filter(col("status").isin(*statuses)) if statuses else runs

    def record(self, runs: DataFrame, **values: Column) -> None:
        """Append an entry per run with the given values. ``failed_checks`` and ``finished_at`` default to null."""
        step = coalesce(
            self.table.read(_JOURNAL_ENTRY_SCHEMA).agg(F.max("step")).scalar() + 1,
            lit(0),
        )
        defaults = {"failed_checks": lit(None), "finished_at": lit(None)}
        self.table.append(
            cast_to_schema(
                runs.withColumns({**defaults, **values, "step": step}),
                _JOURNAL_ENTRY_SCHEMA,
            )
        )


def run_hourly_pipeline(
    source: CsvFiles, staging: Table, tables: AnalyticsTables, output: MaskingOutput
) -> DataFrame:
    """Run every file through the pipeline and return one summary row per run.

    A failure skips downstream stages for that run only. Use a separate output for each hour: rerunning with the
    same output resumes each unfinished run at the stage where it stopped, and skips completed runs.
    """
    journal = RunJournal.open(output.spark, f"{output.path}/journal")
    _run_mask_stage(source, output, journal)
    _run_rebuild_stage(staging, tables, journal)
    _run_quality_gate_stage(output, journal)
    summary = journal.runs()
    report("hourly chain", **dict(summary.groupBy("status").count().collect()))
    return summary


def _run_mask_stage(
    source: CsvFiles, output: MaskingOutput, journal: RunJournal
) -> None:
    already_masked = journal.runs(MASKED, REBUILT, GATE_FAILED, COMPLETE)
    if not already_masked.isEmpty():
        source = source.only(
            source.file_ids.join(already_masked, "file_id", "left_anti")
        )
    has_passed = col("verdict") == PASSED
    journal.record(
        mask_files(source, output, keep_other_files=True),
        status=when(has_passed, MASKED).otherwise(MASK_FAILED),
        records_processed=when(has_passed, col("records")),
    )


def _run_rebuild_stage(
    staging: Table, tables: AnalyticsTables, journal: RunJournal
) -> None:
    pending_runs = journal.runs(MASKED)
    if not pending_runs.isEmpty():
        rebuild_analytics(staging, tables)
        journal.record(pending_runs, status=lit(REBUILT))


def _run_quality_gate_stage(output: MaskingOutput, journal: RunJournal) -> None:
    pending_runs = journal.runs(REBUILT, GATE_FAILED)
    masked = filter_by_keys(
        output.read(),
        pending_runs.select("file_id"),
        salt_by=salt_by_value_and_partition("transaction_id"),
    )
    check_results = masked.groupBy("file_id").agg(
        count("*").alias("checked_rows"), failed_checks().alias("failures")
    )
    # An empty file violates no row-level rule, but fails the fraud rate check because its rate is undefined.
    failures = when(col("checked_rows").isNull(), FRAUD_RATE_CHECK).otherwise(
        col("failures")
    )
    journal.record(
        pending_runs.join(check_results, "file_id", "left"),
        status=when(failures.isNull(), COMPLETE).otherwise(GATE_FAILED),
        failed_checks=failures,
        finished_at=when(failures.isNull(), utc_minute()),
    )
