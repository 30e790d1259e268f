"""Deterministic data splits based on a hash of the transaction id.

Duplicates of a transaction always share a split, and assignments don't change when rows are reordered or added.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, conv, lit, md5, substring, when

from tillwatch.functions.predicates import all_not_null

SEED = 42
_HEX_DIGITS = 4


def is_held_out(test_fraction: float = 0.2, seed: int = SEED) -> Column:
    """Return whether a row is in the test set: about ``test_fraction`` of the ids, not stratified by label."""
    return _hash_bucket(seed) < int(test_fraction * 16**_HEX_DIGITS)


def assign_fold(num_folds: int, seed: int = SEED) -> Column:
    """Return a row's zero-based cross-validation fold."""
    return _hash_bucket(seed) % num_folds


def with_split(transactions: DataFrame) -> DataFrame:
    """Drop rows with a null id and add a ``split`` column set to ``train`` or ``test``."""
    split = when(is_held_out(), "test").otherwise("train")
    return transactions.filter(all_not_null("transaction_id")).withColumn(
        "split", split
    )


def _hash_bucket(seed: int) -> Column:
    digest = md5(concat(lit(f"{seed}:"), "transaction_id"))
    return conv(substring(digest, 1, _HEX_DIGITS), 16, 10).cast("int")
