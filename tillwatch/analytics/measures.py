"""Aliased aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from tillwatch.functions.numbers import ratio
from tillwatch.functions.predicates import is_fraud, is_labelled


def txn_count() -> Column:
    """Return the row count."""
    return count("*").alias("txn_count")


def total_amount() -> Column:
    """Return the exact sum of ``amount``."""
    return F.sum("amount").alias("total_amount")


def labelled_count() -> Column:
    """Return the number of rows labelled 0 or 1."""
    return count_if(is_labelled()).alias("labelled_count")


def fraud_count() -> Column:
    """Return the number of rows labelled 1 (fraud)."""
    return count_if(is_fraud()).alias("fraud_count")


def fraud_rate() -> Column:
    """Return the fraud rate among rows labelled 0 or 1, or null if there are no such rows."""
    return ratio(count_if(is_fraud()), count_if(is_labelled())).alias("fraud_rate")
