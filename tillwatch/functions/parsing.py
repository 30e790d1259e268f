"""Strict parsing of strings into the transaction column types. Invalid input yields null.

Spark's casts alone are too lenient for validation: they accept ``2024`` and ``10:15`` as timestamps, and ignore the
UTC offset when casting to ``timestamp_ntz``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    lit,
    make_date,
    regexp_replace,
    replace,
    substring,
    trunc,
    weekofyear,
    when,
    year,
)

from tillwatch.functions.times import to_utc_ntz
from tillwatch.schema import TRANSACTION_COLUMN_TYPES

_NUMBER_PATTERN = r"\A\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d{1,4})?\s*\z"
_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
_COMMON_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d\d\d\d-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?\z"
)
# A calendar, week or ordinal date, with or without separators, and a time of any precision. Rejects digit-only input.
_ISO_DATE_PATTERN = (
    r"(?!0000|\d+\z)\d{4}(?:-\d\d-\d\d|\d{4}|-W\d\d-[1-7]|W\d\d[1-7]|-?\d{3})"
)
_ISO_TIMESTAMP_PATTERN = rf"\A{_ISO_DATE_PATTERN}(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d(?:[.,]\d+)?))?)?{_UTC_OFFSET_PATTERN}?)?\z"
_OMITTED_DIGITS_PATTERN = r"(?<=[T:])(?!\d)"
_MISSING_OFFSET_PATTERN = r"([T ][\d:.]+)\z"


def parse_amount(text: Column) -> Column:
    """Parse a decimal amount, rounding half up to cents."""
    return when(
        text.rlike(_NUMBER_PATTERN), text.try_cast(TRANSACTION_COLUMN_TYPES["amount"])
    )


def parse_label(text: Column) -> Column:
    """Parse an integer label that fits in a smallint."""
    return when(
        text.rlike(_INTEGER_PATTERN),
        text.try_cast(TRANSACTION_COLUMN_TYPES["is_fraud"]),
    )


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 date or timestamp and convert it to UTC. Values without an offset are assumed to be UTC."""
    time_part = regexp_replace(
        regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "T$1:$2:$3$4"),
        _OMITTED_DIGITS_PATTERN,
        "00",
    )
    extended_iso = concat(
        _parse_iso_date(regexp_replace(text, r"-|[T ].*", "")).cast("string"), time_part
    )
    direct_cast = text.try_cast("timestamp_ntz")
    return when(text.rlike(_COMMON_TIMESTAMP_PATTERN), direct_cast).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), _parse_as_utc(extended_iso)
    )


PARSERS = {"amount": parse_amount, "timestamp": parse_time, "is_fraud": parse_label}


def _parse_iso_date(date_text: Column) -> Column:
    """Parse a ``YYYYMMDD``, ``YYYYWwwD`` or ``YYYYDDD`` date, returning null if the date doesn't exist."""

    def extract_int(start: int, length: int) -> Column:
        return substring(date_text, start, length).try_cast("int")

    iso_year_start = trunc(make_date(extract_int(1, 4), lit(1), lit(4)), "week")
    week_date = date_add(iso_year_start, 7 * extract_int(6, 2) + extract_int(8, 1) - 8)
    ordinal_date = date_add(
        make_date(extract_int(1, 4), lit(1), lit(1)), extract_int(5, 3) - 1
    )
    return (
        when(
            date_text.contains("W"),
            when(weekofyear(week_date) == extract_int(6, 2), week_date),
        )
        .when(
            F.length(date_text) == 7,
            when(year(ordinal_date) == extract_int(1, 4), ordinal_date),
        )
        .otherwise(regexp_replace(date_text, r"(....)(..)", "$1-$2-").try_cast("date"))
    )


def _parse_as_utc(extended_iso: Column) -> Column:
    text = regexp_replace(
        replace(extended_iso, lit(","), lit(".")), _MISSING_OFFSET_PATTERN, "$1Z"
    )
    return to_utc_ntz(text.try_cast("timestamp"))
