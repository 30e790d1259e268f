"""Deterministic partitioning. MLlib samples rows by position, so a seed alone doesn't make training reproducible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 2_000_000


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Repartition a materialized DataFrame evenly across cores, in an order determined only by its unique ``keys``."""
    row_count = row_count or df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(parallelism, row_count // _MIN_ROWS_PER_TASK),
        row_count // _MAX_ROWS_PER_TASK + 1,
    )
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
