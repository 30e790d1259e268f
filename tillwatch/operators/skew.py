"""Mitigate data skew by spreading the rows of hot keys across tasks.

A pooled account or a chain merchant can make up a third of all rows. Plain aggregations handle that through partial
aggregation before the shuffle; joins and windows don't. These helpers detect hot keys in a bounded sample and then
salt them (for joins) or range-partition them into ordered slices (for windows). The sample only affects
partitioning: every row is processed, and results don't depend on it.
"""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillwatch.functions.barrier import optimization_barrier
from tillwatch.session import get_parallelism

SLICE_COLUMN = "_slice"
_SALT_COLUMN = "_salt"
_KEY_HASH_COLUMN = "_key_hash"

# The input is modelled as equal splits, a few per task, with SAMPLES_PER_SPLIT rows sampled from each. A key larger
# than one split is hot. Above the minimum split count, each split has at least _MIN_ROWS_PER_SPLIT rows.
SAMPLES_PER_SPLIT = 24
_SPLITS_PER_TASK = 4
_MIN_SPLITS = 32
_MAX_SPLITS = 16_384
_MIN_ROWS_PER_SPLIT = 20_000

# Maximum number of 8-byte keys or key hashes to broadcast.
BROADCAST_KEYS = 4_000_000


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the ``keys`` values that are too frequent for one task, and the number of salt buckets (``ways``)."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    ways: int

    @property
    def matches(self) -> Column:
        """Whether a row has a hot key; never null."""
        return _key_hash(self.keys).isin(*self.hashes)

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        *,
        salt_by: Column | str,
    ) -> DataFrame:
        """Join ``df`` to ``lookup_df``, which has one row per key. Right and full outer joins are not supported.

        Rows with a hot key are salted by ``salt_by``, and the key's lookup row is replicated to every salt bucket.
        """
        if not self.hashes:
            return df.join(lookup_df, list(self.keys), how)
        is_hot = self.matches
        salt = when(
            is_hot, pmod(xxhash64(salt_by), lit(self.ways)).cast("int")
        ).otherwise(0)
        all_salts = explode(sequence(lit(0), when(is_hot, self.ways - 1).otherwise(0)))
        joined_df = df.withColumn(_SALT_COLUMN, salt).join(
            lookup_df.withColumn(_SALT_COLUMN, all_salts),
            [*self.keys, _SALT_COLUMN],
            how,
        )
        return joined_df.drop(_SALT_COLUMN)


def salt_by_value_and_partition(column: str) -> Column:
    """Build a salt for rows without an id. The partition id spreads duplicate values and is stable across retries."""
    return struct(column, spark_partition_id())


def fits_broadcast(keys: DataFrame) -> bool:
    """Check that broadcast joins are enabled and that a DataFrame of 8-byte keys is small enough to broadcast."""
    broadcast_enabled = not keys.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return broadcast_enabled and keys.count() <= BROADCAST_KEYS


def bounded_sample(
    df: DataFrame, fan_out: int = 1, row_count: int | None = None
) -> DataFrame:
    """Return a sample bounded by cluster parallelism, scaled down if each row will expand to ``fan_out`` rows.

    Triggers a count of ``df`` unless ``row_count`` is provided.
    """
    row_count = df.count() if row_count is None else row_count
    expanded_count = max(row_count * fan_out, 1)
    num_tasks = get_parallelism(df.sparkSession)
    num_splits = max(
        _MIN_SPLITS,
        min(
            _MAX_SPLITS,
            _SPLITS_PER_TASK * num_tasks,
            expanded_count // _MIN_ROWS_PER_SPLIT,
        ),
    )
    return df.sample(min(1.0, num_splits * SAMPLES_PER_SPLIT / expanded_count), seed=0)


def find_hot_keys(
    df: DataFrame, *key_sets: Sequence[str], row_count: int | None = None
) -> list[HotKeys]:
    """Find the hot keys for each set of key columns, using a single sample."""
    sample = (
        bounded_sample(df, row_count=row_count)
        .select(*[_key_hash(keys) for keys in key_sets])
        .collect()
    )
    hot_keys = []
    for index, keys in enumerate(key_sets):
        counts = Counter(row[index] for row in sample)
        hashes = sorted(
            key_hash for key_hash, count in counts.items() if count >= SAMPLES_PER_SPLIT
        )
        hot_keys.append(
            HotKeys(
                tuple(keys),
                tuple(hashes),
                max(counts.values(), default=0) // SAMPLES_PER_SPLIT + 1,
            )
        )
    return hot_keys


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt_by: Column | str,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, salting hot keys.

    Detecting hot keys reads ``df`` two extra times. If that is expensive, call ``find_hot_keys`` on its source instead.
    """
    (hot_keys,) = find_hot_keys(df, keys)
    return hot_keys.join(df, lookup_df, how, salt_by=salt_by)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, *, salt_by: Column | str
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, a cheap-to-compute DataFrame with one column of distinct integers.

    Broadcasts ``keys_df`` if it is small enough, to avoid shuffling ``df``.
    """
    if fits_broadcast(keys_df):
        matched_df = df.join(broadcast(keys_df), keys_df.columns, "left_semi")
    else:
        matched_df = salted_join(
            df, keys_df, keys_df.columns, "left_semi", salt_by=salt_by
        )
    return matched_df.select(*df.columns)


class SlicedRows(NamedTuple):
    """All rows and the subset with hot keys, both with ``SLICE_COLUMN`` added."""

    rows: DataFrame
    hot_rows: DataFrame


def slice_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sample: DataFrame | None = None,
) -> SlicedRows:
    """Range-partition each hot key by ``order`` into task-sized slices. Every other key stays in a single slice.

    Within a key, lower-numbered slices hold earlier rows. The ``order`` columns must be non-null numbers or strings,
    and rows that tie on all of them share a slice. The number of slices is bounded by the size of ``sample``,
    which defaults to a ``bounded_sample`` of ``df``; pass one in if it can be drawn more cheaply.
    """
    sort_keys_df = (bounded_sample(df) if sample is None else sample).select(
        _key_hash(keys).alias(_KEY_HASH_COLUMN), *order
    )
    bounds = []
    for _, key_samples in groupby(sorted(sort_keys_df.collect()), key=itemgetter(0)):
        bounds += list(key_samples)[SAMPLES_PER_SPLIT - 1 :: SAMPLES_PER_SPLIT]
    bounds_array = from_json(
        lit(json.dumps([bound.asDict() for bound in bounds], default=str)),
        ArrayType(sort_keys_df.schema),
    )

    # Binary search for the number of range bounds before the row, with one projection per step to stay in codegen.
    sliced_df = df.withColumns(
        {_KEY_HASH_COLUMN: _key_hash(keys), SLICE_COLUMN: lit(0)}
    )
    for bit in reversed(range(len(bounds).bit_length())):
        candidate = col(SLICE_COLUMN) + (1 << bit)
        exceeds_bound = try_element_at(bounds_array, candidate) < struct(
            *sort_keys_df.columns
        )
        sliced_df = sliced_df.withColumn(
            SLICE_COLUMN, when(exceeds_bound, candidate).otherwise(col(SLICE_COLUMN))
        )
    # The optimizer traces join keys back through projections; without a barrier, each step would triple its work.
    sliced_df = sliced_df.withColumn(
        SLICE_COLUMN, optimization_barrier(col(SLICE_COLUMN))
    )
    is_hot = col(_KEY_HASH_COLUMN).isin(sorted({bound[0] for bound in bounds}))
    return SlicedRows(
        sliced_df.drop(_KEY_HASH_COLUMN),
        sliced_df.filter(is_hot).drop(_KEY_HASH_COLUMN),
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0)
