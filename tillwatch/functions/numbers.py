"""Exact arithmetic for money and rates."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    min_by,
    nullif,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillwatch.schema import TOTAL_AMOUNT_TYPE


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and discard the remainder, without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def rounded_divide(total: Column, count: Column, scale: int) -> Column:
    """Return ``total / count`` rounded half away from zero in one step, or null when ``count`` is 0.

    This avoids double rounding: ``avg`` is already rounded, so rounding it again would turn 0.0049999 into 0.01.
    """
    scaled_total = total.cast("decimal(28,2)") * (2 * 10**scale)
    rounding_offset = when(total < 0, -count).otherwise(count)
    return integer_divide(
        scaled_total + rounding_offset, nullif(2 * count, lit(0))
    ) * lit(Decimal(1).scaleb(-scale))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null when the denominator is 0."""
    dividend, divisor = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or 0 when the denominator is 0."""
    return coalesce(ratio(numerator, denominator), lit(0.0))


def sum_amount_if(condition: Column) -> Column:
    """Sum ``amount`` over the rows that match the condition, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, col("amount"))), lit(0)).cast(
        TOTAL_AMOUNT_TYPE
    )


def nearest_rank(size: Column, percent: int) -> Column:
    """Return the 1-based rank of a percentile among ``size`` sorted values: ``ceil(size * percent / 100)``."""
    return integer_divide(size.cast("bigint") * percent + 99, 100)


def wilson_bounds(successes: Column, trials: Column, z: float) -> tuple[Column, Column]:
    """Return the Wilson (1927) score bounds: lower is exactly 0 with no successes, upper exactly 1 with no failures."""
    proportion = successes / trials
    centre = successes + z * z / 2
    margin = z * sqrt(trials * proportion * (1 - proportion) + z * z / 4)
    denominator = trials + z * z
    return (
        when(successes == 0, 0.0).otherwise((centre - margin) / denominator),
        when(successes == trials, 1.0).otherwise((centre + margin) / denominator),
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null mode of pre-counted rows, breaking ties by the smallest value."""
    return min_by(
        value_col, when(col(value_col).isNotNull(), struct(-col(count_col), value_col))
    )
