"""Encode and decode transaction topic messages, each a JSON object with the nine transaction keys."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillwatch.functions.barrier import optimization_barrier
from tillwatch.functions.predicates import all_not_null
from tillwatch.functions.times import ISO_MICROSECONDS
from tillwatch.operators.cleaning import conform_types
from tillwatch.schema import TRANSACTION_STRING_SCHEMA, TRANSACTION_COLUMNS

MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_field"
NULL_KEY = "null_key"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode(transactions: DataFrame) -> DataFrame:
    """Serialize each batch or streaming row to a JSON ``payload``. Nulls are explicit, as missing keys are rejected."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": ISO_MICROSECONDS}
    return transactions.select(
        to_json(struct(*TRANSACTION_COLUMNS), options).alias("payload")
    )


def parse_payload_fields(messages: DataFrame) -> DataFrame:
    """Add ``fields``, a struct of the nine values as strings; null unless the payload is exactly one JSON object."""
    payload = col("payload")
    # from_json ignores trailing content after the first value. To detect it, wrap the payload in an array that ends
    # with a sentinel element the payload can't forge.
    sentinel = xxhash64(payload).cast("string")
    wrapped_payload = concat(
        lit("["), payload, lit(',{"transaction_id":"'), sentinel, lit('"}]')
    )
    elements = from_json(
        wrapped_payload,
        f"array<struct<{TRANSACTION_STRING_SCHEMA}>>",
        _STRICT_JSON_OPTIONS,
    )
    parsed_df = messages.withColumn("fields", optimization_barrier(elements))
    fields = get("fields", 0)
    is_single_value = (size("fields") == 2) & (
        get("fields", 1)["transaction_id"] == sentinel
    )
    # from_json also parses strings with invalid escapes as null, so revalidate any payload with a null field.
    has_no_nulls = reduce(
        operator.and_, (fields[name].isNotNull() for name in TRANSACTION_COLUMNS)
    )
    is_well_formed = is_single_value & (
        has_no_nulls | json_object_keys(payload).isNotNull()
    )
    corrected_fields = fields.withField(
        "amount", _extract_exact_amount(payload, fields["amount"])
    )
    return parsed_df.withColumn(
        "fields", optimization_barrier(when(is_well_formed, corrected_fields))
    )


def has_missing_field() -> Column:
    """Return a missing-key predicate for ``parse_payload_fields`` output. Keys are listed only if a field is null."""
    missing_keys = array_except(
        lit(list(TRANSACTION_COLUMNS)), json_object_keys("payload")
    )
    return ~all_not_null(*[f"fields.{name}" for name in TRANSACTION_COLUMNS]) & (
        size(missing_keys) > 0
    )


def decode(messages: DataFrame, *, require_id: bool = True) -> DataFrame:
    """Add the nine typed columns and ``reject_reason`` to a batch or streaming DataFrame of messages.

    The reason is the first of ``malformed_json``, ``missing_field`` (an explicit null is not missing), ``null_key``
    (if ``require_id``) and ``bad_value`` that applies, or null. Extra keys are ignored, and numbers may be quoted.
    """
    fields = col("fields")
    reject_reason = (
        when(fields.isNull(), MALFORMED_JSON)
        .when(has_missing_field(), MISSING_FIELD)
        .when(fields["transaction_id"].isNull() & require_id, NULL_KEY)
    )
    return conform_types(parse_payload_fields(messages), "fields", reject_reason)


def _extract_exact_amount(payload: Column, amount_str: Column) -> Column:
    """Reparse possible half-cent amounts as decimals, as unquoted numbers reach ``amount_str`` via a lossy double."""
    maybe_half_cent = amount_str.rlike(r"\.\d{2,}5(E\d+)?\z")
    exact_amount = from_json(payload, "amount decimal(38,2)")["amount"].cast("string")
    return coalesce(
        when(maybe_half_cent & amount_str.try_cast("double").isNotNull(), exact_amount),
        amount_str,
    )
