"""Row-level predicates for filtering transactions."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def is_payment() -> Column:
    """Match rows with a positive amount; null, zero and negative amounts are not payments."""
    return col("amount") > 0


def is_labelled() -> Column:
    """Match rows whose fraud label is 0 or 1, excluding null and invalid values."""
    return col("is_fraud").isin(0, 1)


def is_fraud() -> Column:
    """Match rows labelled as fraud."""
    return col("is_fraud") == 1


def all_not_null(*columns: str) -> Column:
    """Match rows where all given columns are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns), lit(True))
