"""Load CSV files into the ordered file rows consumed by the backfill, merge, publishing and leak-check jobs."""

from pyspark.sql.functions import col, count_if, when

from tillwatch.functions.predicates import all_not_null
from tillwatch.jobs.reporting import Counts, report
from tillwatch.schema import TRANSACTION_COLUMNS
from tillwatch.scratch import materialize
from tillwatch.sources.csv_files import CsvFiles, to_file_rows
from tillwatch.sources.tables import Table


def load_csv_files(
    source: CsvFiles, records_table: Table, rejects_table: Table, summary_table: Table
) -> Counts:
    """Overwrite three tables: parsed records, rejected lines with their reason, and per-file counts of both."""
    is_rejected = all_not_null("reject_reason")
    lines = materialize(
        source.parsed().withColumn("line_text", when(is_rejected, col("line_text")))
    )
    counts = lines.groupBy("file_id").agg(
        count_if(~is_rejected).alias("records_loaded"),
        count_if(is_rejected).alias("lines_set_aside"),
    )
    return report(
        "CSV load",
        files=summary_table.replace(
            source.files.join(counts, "file_id", "left").fillna(0)
        ),
        records_loaded=records_table.replace(to_file_rows(lines)),
        lines_set_aside=rejects_table.replace(
            lines.filter(is_rejected).drop(*TRANSACTION_COLUMNS)
        ),
    )
