"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, coalesce, get, lit, size, transform


def let(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate every reference."""
    return transform(array(value), fn)[0]


def prefix_sums(array_col: Column) -> Column:
    """Compute prefix sums of an integer array with a Hillis-Steele scan. A fold that appends would be quadratic."""

    def scan_step(acc: Column, offset: Column) -> Column:
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - offset), lit(0)))

    def scan(values: Column) -> Column:
        offsets = F.filter(
            lit([1 << bit for bit in range(31)]), lambda offset: offset < size(values)
        )
        return aggregate(offsets, values, scan_step)

    return let(array_col, scan)
