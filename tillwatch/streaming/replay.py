"""Backfill a streaming job's output by replaying an archived table in arrival order."""

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tillwatch.sources.topics import read_parquet_stream

DEFAULT_REPLAY_BATCHES = 3
_SPLIT_QUANTILE_ACCURACY = 100


def replay_in_batches(
    archive: DataFrame,
    order_by: str,
    landing_path: str,
    num_batches: int = DEFAULT_REPLAY_BATCHES,
) -> Iterator[DataFrame]:
    """Copy the archive to ``landing_path`` in consecutive ``order_by`` ranges, nulls last, yielding a stream after each.

    Ranges are roughly equal in size, and tied rows stay in the same range. No sort or shuffle is needed because jobs
    order the rows within each batch themselves.
    """
    for predicate in _build_range_predicates(archive, order_by, num_batches):
        archive.filter(predicate).write.parquet(landing_path, "append")
        yield read_parquet_stream(archive.sparkSession, landing_path, archive.schema)


def replay(
    archive: DataFrame,
    order_by: str,
    landing_path: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = DEFAULT_REPLAY_BATCHES,
) -> None:
    """Run a job after each batch is written. It must stop once caught up, so its checkpoint must have no ``interval``."""
    for stream in replay_in_batches(archive, order_by, landing_path, num_batches):
        start_job(stream).awaitTermination()


def _build_range_predicates(
    archive: DataFrame, order_by: str, num_ranges: int
) -> list[Column]:
    column = col(order_by)
    data_type = archive.schema[order_by].dataType
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    if not probabilities:
        return [lit(True)]
    # Collect the bounds as strings so they round-trip through Python unchanged, then use literals for predicate pushdown.
    quantiles = archive.agg(
        percentile_approx(column, probabilities, _SPLIT_QUANTILE_ACCURACY).cast(
            "array<string>"
        )
    ).first()[0]
    bounds = [
        lit(quantile).cast(data_type) for quantile in dict.fromkeys(quantiles or ())
    ]
    if not bounds:
        return [lit(True)]
    inner_predicates = [
        (column >= low) & (column < high) for low, high in pairwise(bounds)
    ]
    return [
        column < bounds[0],
        *inner_predicates,
        (column >= bounds[-1]) | column.isNull(),
    ]
