"""Job completion logging and summary metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.functions.times import utc_minute

log = logging.getLogger("tillwatch.jobs")

Counts = dict[str, int]


def report(job_name: str, **counts: int) -> Counts:
    """Log a job's row counts on one line and return them."""
    log.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={count}" for name, count in counts.items()),
    )
    return counts


def summary_row(spark: SparkSession, counts: Counts) -> DataFrame:
    """Return a job's counts and the current UTC minute as one row, for appending to a run history table."""
    columns = [lit(count).cast("bigint").alias(name) for name, count in counts.items()]
    return spark.range(1, numPartitions=1).select(
        *columns, utc_minute().alias("finished_at")
    )
