"""Deduplicate by key, within a batch and against existing records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, min_by, struct, xxhash64

from tillwatch.operators.skew import fits_broadcast
from tillwatch.scratch import materialize

ID_COLUMNS = ("transaction_id",)
_KEY_HASH_COLUMN = "_key_hash"


def deduplicate_by_key(
    df: DataFrame, order_by: Sequence[str], keys: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return the first row per key according to ``order_by``.

    Partial aggregation removes duplicates before the shuffle, so even a hot key shuffles only one row per task.
    """
    value_columns = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        min_by(struct(*value_columns), struct(*order_by)).alias("_first")
    )
    return deduplicated_df.select(*keys, "_first.*").select(*df.columns)


def drop_rare_duplicates(
    df: DataFrame, order_by: Sequence[str], keys: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return the same result as ``deduplicate_by_key``, optimized for tables with few or no duplicate keys.

    Only 8-byte hashes are shuffled to find candidate duplicates, and only those rows are compared. Falls back to full
    deduplication if there are too many duplicate hashes to broadcast.
    """
    hash_counts_df = df.groupBy(xxhash64(*keys).alias(_KEY_HASH_COLUMN)).count()
    duplicate_hashes_df = materialize(
        hash_counts_df.filter(col("count") > 1).select(_KEY_HASH_COLUMN)
    )
    if duplicate_hashes_df.isEmpty():
        return df
    if not fits_broadcast(duplicate_hashes_df):
        return deduplicate_by_key(df, order_by, keys)
    join_condition = xxhash64(*keys) == col(_KEY_HASH_COLUMN)
    unique_df, candidates_df = (
        df.join(broadcast(duplicate_hashes_df), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(deduplicate_by_key(candidates_df, order_by, keys))


def get_new_records(
    batch_df: DataFrame,
    existing_df: DataFrame,
    order_by: Sequence[str],
    keys: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Return the first row for each key in ``batch_df`` that isn't in ``existing_df``. Batch keys must be non-null.

    Only the key columns of ``existing_df`` are read. If the batch is small enough, its key hashes are broadcast to
    pre-filter them, which avoids shuffling the full history for every small batch. The batch is read more than once.
    """
    existing_keys_df = existing_df.select(*keys)
    hashes_df = batch_df.select(xxhash64(*keys).alias(_KEY_HASH_COLUMN))
    if fits_broadcast(hashes_df):
        existing_keys_df = existing_keys_df.join(
            broadcast(hashes_df), xxhash64(*keys) == col(_KEY_HASH_COLUMN), "left_semi"
        )
    return (
        deduplicate_by_key(batch_df, order_by, keys)
        .join(existing_keys_df, list(keys), "left_anti")
        .select(*batch_df.columns)
    )
