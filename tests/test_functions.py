import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, struct

from tillwatch.functions import masks, numbers, parsing, text, times


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to values and maps each input to its result."""

    def apply_function(column_fn, values, dtype="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
        return dict(df.select("value", column_fn(col("value"))).collect())

    return apply_function


def test_account_token_uses_sha256_prefix_of_untrimmed_value(evaluate):
    accounts = ["abc", "", "00123", "123", "123 ", "é", "😀"]
    expected = {
        account: "ACC_" + hashlib.sha256(account.encode()).digest()[:6].hex().upper()
        for account in accounts
    }
    assert expected["abc"] == "ACC_BA7816BF8F01"
    assert evaluate(masks.account_token, [*accounts, None]) == {**expected, None: None}


def test_name_token_uses_id_prefix(evaluate):
    expected = {
        "1a2b3c4d-0000": "USER_1A2B3C4D",
        "ab": "USER_AB",
        "": "USER_",
        "😀" * 9: "USER_" + "😀" * 8,
        None: None,
    }
    assert evaluate(masks.name_token, expected) == expected


def test_parse_amount_rounds_half_up_and_returns_null_if_invalid(evaluate):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.0049": "1.00",
        ".5": "0.50",
        "1e3": "1000",
        " 7 ": "7",
    }
    invalid = [
        "",
        "12,50",
        "1 EUR",
        "NaN",
        "Infinity",
        "1e10",
        "9999999999.995",
        "١٢",
        "1d",
        "1e-999999999",
        None,
    ]
    expected = {
        **{raw: Decimal(value) for raw, value in valid.items()},
        **dict.fromkeys(invalid),
    }
    assert evaluate(parsing.parse_amount, expected) == expected


def test_parse_label_accepts_only_smallint_values(evaluate):
    expected = {
        "1": 1,
        "-1": -1,
        "32767": 32767,
        **dict.fromkeys(["32768", "1.0", "true", "yes", "", None]),
    }
    assert evaluate(parsing.parse_label, expected) == expected


def test_parse_time_validates_iso_8601_and_converts_to_utc(evaluate):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    suffixes = [
        "T02:30:00",
        " 02:30",
        "T02:30Z",
        "T02:30:00.000Z",
        "T08:00:00+05:30",
        "T08:00+0530",
        "T01:30:00-01",
    ]
    invalid = [
        "2024",
        "10:15",
        "now",
        "2024-1-1",
        "2023-02-29T00:00:00",
        "2024-01-01T25:00:00",
        "2024-01-01T10:00 UTC",
    ]
    expected = {
        **{f"2024-03-10{suffix}": dst_gap_time for suffix in suffixes},
        **dict.fromkeys(
            ["20240310T080000+0530", "2024W107T0230", "2024-070T03:30+01"], dst_gap_time
        ),
        "2024-03-01T10": datetime(2024, 3, 1, 10),
        "2024-03-01T10-02": datetime(2024, 3, 1, 12),
        **dict.fromkeys(
            ["20240301T1015", "2024-W09-5T10:15:00"], datetime(2024, 3, 1, 10, 15)
        ),
        "2020-W53-7": datetime(2021, 1, 3),
        **dict.fromkeys(
            [
                "2024-W53-1",
                "2024-W00-1",
                "2023-366",
                "2024-000",
                "20230229T10",
                "2024-03-01T24",
            ]
        ),
        "2024-03-10T02:30:00,5": datetime(2024, 3, 10, 2, 30, 0, 500_000),
        "2024-03-10": datetime(2024, 3, 10),
        "1969-12-31T23:59:59.999999": datetime(1969, 12, 31, 23, 59, 59, 999999),
        **dict.fromkeys([*invalid, "2024-01-01T10:00:00+25:00", None]),
    }
    assert evaluate(parsing.parse_time, expected) == expected


def test_time_functions_ignore_session_time_zone(evaluate):
    expected = {
        datetime(2024, 3, 10, 2, 30): (
            datetime(2024, 3, 10, 2),
            date(2024, 3, 4),
            1_710_037_800_000_000,
        ),
        datetime(1969, 12, 31, 23, 59, 59, 999999): (
            datetime(1969, 12, 31, 23),
            date(1969, 12, 29),
            -1,
        ),
    }

    def extract_time_parts(ts):
        return struct(
            times.truncate_to_hour(ts),
            times.truncate_to_week(ts),
            times.epoch_micros(ts),
        )

    assert evaluate(extract_time_parts, expected, "timestamp_ntz") == expected


@pytest.mark.parametrize(
    ("total", "count", "expected"),
    [
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
        ("49999.99", 10_000_000, "0"),
        ("70", 3, "23.33"),
        ("1", 0, None),
    ],
)
def test_rounded_divide_avoids_double_rounding(spark, total, count, expected):
    quotient = numbers.rounded_divide(lit(Decimal(total)), lit(count).cast("bigint"), 2)
    assert spark.range(1).select(quotient).first()[0] == (
        expected and Decimal(expected)
    )


def test_spelling_key_preserves_accents_and_punctuation(evaluate):
    expected = {
        " CAFÉ \t\n Co. ": "café co.",
        "Cafe Co": "cafe co",
        " \r": None,
        None: None,
    }
    assert evaluate(text.spelling_key, expected) == expected


def test_case_conversion_is_locale_independent(spark, evaluate):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr", "TR"))
    try:
        assert evaluate(text.spelling_key, ["CAFÉ IRIS"]) == {"CAFÉ IRIS": "café iris"}
        assert evaluate(masks.name_token, ["éi"]) == {"éi": "USER_ÉI"}
    finally:
        locale.setDefault(original_locale)


def test_plain_words_strips_accents_symbols_and_branch_numbers(evaluate):
    expected = {
        'Café "Nord" 🛒': "cafe nord",
        "Cafe Nord\nBranch 34": "cafe nord",
        "Cafe Nord \\ Till 2": "cafe nord",
        "Cafe Nord #7": "cafe nord",
        "Studio 54": "studio 54",
        "...": None,
    }
    assert evaluate(text.plain_words, expected) == expected
