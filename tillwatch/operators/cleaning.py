"""Parse, validate, deduplicate and classify raw transactions for downstream analytics."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from tillwatch.functions.barrier import optimization_barrier
from tillwatch.functions.parsing import PARSERS
from tillwatch.functions.predicates import all_not_null, is_payment
from tillwatch.functions.tiers import amount_bucket, risk_level
from tillwatch.functions.times import utc_now
from tillwatch.operators.dedup import deduplicate_by_key
from tillwatch.schema import TRANSACTION_COLUMNS

BAD_VALUE = "bad_value"


def conform_types(
    df: DataFrame, struct_column: str, upstream_reason: Column
) -> DataFrame:
    """Replace ``struct_column``, the nine transaction fields as strings, with typed columns and a ``reject_reason``.

    The reason is ``upstream_reason`` if that is non-null, ``bad_value`` if any field fails to parse, and null
    otherwise. All nine columns are null in rejected rows.
    """
    passthrough_columns = [name for name in df.columns if name != struct_column]
    raw = col(struct_column)
    parsed_fields = [parse(raw[name]).alias(name) for name, parse in PARSERS.items()]
    parsed_df = df.withColumn(
        "_typed",
        optimization_barrier(struct(upstream_reason.alias("reason"), *parsed_fields)),
    )
    typed = col("_typed")
    parse_failed = reduce(
        operator.or_, (raw[name].isNotNull() & typed[name].isNull() for name in PARSERS)
    )
    validated_df = parsed_df.withColumn(
        "reject_reason", coalesce(typed["reason"], when(parse_failed, BAD_VALUE))
    )
    is_valid = col("reject_reason").isNull()
    typed_columns = [
        when(is_valid, (typed if name in PARSERS else raw)[name]).alias(name)
        for name in TRANSACTION_COLUMNS
    ]
    return validated_df.select(*passthrough_columns, *typed_columns, "reject_reason")


def filter_accepted(df: DataFrame) -> DataFrame:
    """Keep rows with a null ``reject_reason`` and drop that column."""
    return df.filter(col("reject_reason").isNull()).drop("reject_reason")


def with_ingested_at(df: DataFrame) -> DataFrame:
    """Add ``ingested_at``: the current UTC timestamp, identical for all rows."""
    return df.withColumn("ingested_at", utc_now())


def drop_invalid(transactions: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a positive amount. Empty ids and nulls in other columns are allowed."""
    return transactions.filter(is_payment() & all_not_null("transaction_id"))


def clean(
    transactions: DataFrame, arrival_order: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Keep the first valid record per transaction.

    Invalid rows are dropped before deduplication, so a valid retry is kept when the original is invalid.
    """
    return deduplicate_by_key(drop_invalid(transactions), arrival_order)


def classify(transactions: DataFrame) -> DataFrame:
    """Add ``risk_level`` and ``amount_bucket``."""
    amount = col("amount")
    return transactions.withColumns(
        {"risk_level": risk_level(amount), "amount_bucket": amount_bucket(amount)}
    )
