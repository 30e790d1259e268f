"""Tests for PII masking and data quality checks. All names and account numbers are synthetic."""

import re

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import collect_sorted_rows
from tests.made_up import create_file_rows_df, create_df, txn
from tillwatch.errors import MaskingLeakError, QualityError
from tillwatch.operators.masking import enforce_no_leaks, leak_report, mask
from tillwatch.operators.quality import enforce_quality, quality_report, row_rules
from tillwatch.operators.text_masking import mask_names_in_text
from tillwatch.plans import privacy
from tillwatch.sources.dataset import load


@pytest.fixture
def source(spark):
    return create_file_rows_df(
        spark, [txn("a"), txn("b", account_number=None), txn("c", is_fraud=1)]
    )


def test_masked_rows_pass_leak_and_quality_checks(source):
    enforce_no_leaks(leak_report(mask(source), source))
    enforce_quality(quality_report(mask(source)))


def test_account_leaks_take_precedence_over_name_leaks(source):
    with pytest.raises(MaskingLeakError, match="accounts_not_masked"):
        enforce_no_leaks(leak_report(source, source))
    with pytest.raises(MaskingLeakError, match="names_not_masked"):
        enforce_no_leaks(
            leak_report(source.withColumn("account_number", lit("ACC_1")), source)
        )


def test_enforce_quality_reports_all_failures_in_rule_order(spark):
    expected = "no_null_transaction_ids.*no_negative_amounts.*pii_masked_accounts.*pii_masked_names.*fraud_rate"
    with pytest.raises(QualityError, match=expected):
        enforce_quality(quality_report(create_file_rows_df(spark, [txn(None, 0)])))


@pytest.mark.parametrize(
    ("labels", "passes"),
    [
        ([0, 0], False),
        ([0, 1], False),
        ([0, 0, 1, None], True),
        ([None], False),
        ([], False),
    ],
)
def test_fraud_rate_must_be_strictly_between_0_and_50_percent(spark, labels, passes):
    masked_df = mask(
        create_file_rows_df(spark, [txn("a", None, is_fraud=label) for label in labels])
    )
    failed_checks = [
        row.check_name
        for row in quality_report(masked_df, by=()).collect()
        if not row.passed
    ]
    assert failed_checks == ([] if passes else ["fraud_rate_reasonable"])


def test_custom_quality_rules_are_enforced(source):
    rules = {**row_rules(), "not_in_northwick": col("location") == "Northwick"}
    with pytest.raises(QualityError, match="failed: not_in_northwick"):
        enforce_quality(quality_report(mask(source), rules=rules), rules)


def test_full_names_of_all_account_holders_are_masked_in_text(spark):
    holders = [
        txn(name, user_name=name)
        for name in ["Ada Example", "Example Zoë", "Doe, Jo", "", " "]
    ]
    texts = {
        "twice": "Ada Example pays Doe, Jo!",
        "overlap": "To Ada Example Zoë",
        "far": "word " * 900 + "Ada Example",
        "inside": "Ada Examples, ada example, Ada",
    }
    df = create_df(
        spark,
        holders
        + [
            txn(txn_id, user_name=None, merchant=text) for txn_id, text in texts.items()
        ],
    )
    assert collect_sorted_rows(mask_names_in_text(df)) == [
        ("far", 1, "word " * 900 + "USER_FAR"),
        ("overlap", 1, "To USER_OVERLAP"),
        ("twice", 2, "USER_TWICE pays USER_TWICE!"),
    ]


def test_name_masking_matches_reference_regex(spark, awkward_data, empty_data):
    staged_rows = load(spark, awkward_data, "raw_transactions").collect()
    name_pattern = re.compile(
        "|".join(
            rf"\b{re.escape(row.user_name)}\b" for row in staged_rows if row.user_name
        )
    )
    expected = []
    for row in staged_rows:
        masked_text, match_count = name_pattern.subn(
            f"USER_{row.transaction_id[:8].upper()}", row.merchant or ""
        )
        if match_count:
            expected.append((row.transaction_id, match_count, masked_text))
    assert expected and collect_sorted_rows(
        privacy.mask_names_in_text(spark, awkward_data)
    ) == sorted(expected)
    assert privacy.mask_names_in_text(spark, empty_data).isEmpty()
