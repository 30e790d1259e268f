"""Case conversion and normalization for text columns, such as merchant names."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_replace,
    trim,
)

# Matches a trailing branch number, such as "Branch 34", "Till 2" or "#12".
_BRANCH_SUFFIX_PATTERN = r"(?<=\S)\s+((branch|till|store|shop|unit|terminal|no\.?)\s*#?|#)\s*\d+[^\p{L}\p{N}]*\z"


def change_case_invariant(case_fn: Callable[[Column], Column], text: Column) -> Column:
    """Apply ``upper`` or ``lower`` using Unicode case rules. Without a collation, they depend on the JVM locale."""
    return case_fn(collate(text, "UNICODE")).cast("binary").cast("string")


def normalize_unicode(text: Column | str, form: str) -> Column:
    """Convert text to a Unicode normal form. Uses a UDF as Spark has no built-in, so apply it to distinct values."""

    @pandas_udf("string")
    def normalize(values: pd.Series) -> pd.Series:
        return values.str.normalize(form)

    return normalize(text)


def spelling_key(name: Column | str) -> Column:
    """Normalize a name's case, whitespace and Unicode form. Return null if the result is empty."""
    single_spaced = regexp_replace(
        change_case_invariant(lower, normalize_unicode(name, "NFC")), r"[ \t\n\r]+", " "
    )
    return nullif(trim(single_spaced), lit(""))


def plain_words(name: Column | str) -> Column:
    """Lowercase a name and strip accents, punctuation, symbols and any branch suffix. Return null if empty."""
    decomposed = change_case_invariant(lower, normalize_unicode(name, "NFKD"))
    unaccented = regexp_replace(decomposed, r"\p{InCombiningDiacriticalMarks}", "")
    words = regexp_replace(
        regexp_replace(unaccented, _BRANCH_SUFFIX_PATTERN, ""),
        r"[^\p{L}\p{M}\p{N}]+",
        " ",
    )
    return nullif(trim(words), lit(""))
