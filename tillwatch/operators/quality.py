"""Data quality checks on masked transactions: four row-level rules and one file-level fraud rate check."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    forall,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from tillwatch.errors import QualityError
from tillwatch.functions.masks import ACCOUNT_PREFIX, NAME_PREFIX

FRAUD_RATE_CHECK = "fraud_rate_reasonable"
MAX_FRAUD_RATE = 0.5

Rules = Mapping[str, Column]


def row_rules() -> dict[str, Column]:
    """Return the default rules in reporting order, mapped to their violation conditions. A null condition passes.

    To add rules, extend this mapping and pass it to the functions below.
    """
    return {
        "no_null_transaction_ids": col("transaction_id").isNull(),
        "no_negative_amounts": col("amount") <= 0,
        "pii_masked_accounts": ~col("account_number").startswith(ACCOUNT_PREFIX),
        "pii_masked_names": ~col("user_name").startswith(NAME_PREFIX),
    }


def is_reasonable_fraud_rate(fraud_rate: Column) -> Column:
    """Check that the rate is non-null and strictly between 0 and 0.5. A rate of 0 suggests missing labels."""
    return coalesce((fraud_rate > 0) & (fraud_rate < MAX_FRAUD_RATE), lit(False))


def check_results(rules: Rules | None = None) -> Column:
    """Aggregate all checks in one scan into an array of ``check_name``, ``passed`` and ``observed`` structs."""

    def build_result(name: str, passed: Column, observed: Column) -> Column:
        return struct(
            lit(name).alias("check_name"),
            passed.alias("passed"),
            observed.cast("double").alias("observed"),
        )

    violation_counts = {
        name: count_if(is_violated)
        for name, is_violated in (rules or row_rules()).items()
    }
    fraud_rate = avg("is_fraud")
    return array(
        *[
            build_result(name, count == 0, count)
            for name, count in violation_counts.items()
        ],
        build_result(
            FRAUD_RATE_CHECK, is_reasonable_fraud_rate(fraud_rate), fraud_rate
        ),
    )


def failed_checks(rules: Rules | None = None) -> Column:
    """Aggregate the names of the failed checks into a comma-separated string, or null if all pass."""
    failures = F.filter(check_results(rules), lambda result: ~result["passed"])
    return nullif(array_join(failures["check_name"], ","), lit(""))


def quality_report(
    masked_df: DataFrame, by: Sequence[str] = ("file_id",), rules: Rules | None = None
) -> DataFrame:
    """Return one row per file and check. With ``by=()``, the whole input is checked as one file, even if empty."""
    results_df = masked_df.groupBy(*by).agg(check_results(rules).alias("results"))
    all_passed = forall("results", lambda result: result["passed"])
    return results_df.select(*by, inline("results"), all_passed.alias("file_passed"))


def enforce_quality(report_df: DataFrame, rules: Rules | None = None) -> None:
    """Raise ``QualityError`` if any check in a ``quality_report`` failed, listing all failures in rule order."""
    failure_counts = dict(
        report_df.filter(~col("passed")).groupBy("check_name").count().collect()
    )
    if failure_counts:
        check_order = dict.fromkeys(
            [*(rules or row_rules()), FRAUD_RATE_CHECK, *sorted(failure_counts)]
        )
        summary = ", ".join(
            f"{name} ({failure_counts[name]} file(s))"
            for name in check_order
            if name in failure_counts
        )
        raise QualityError(f"Quality checks failed: {summary}")


def with_failed_checks(masked_df: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Add ``failed_checks``: the comma-separated names of the rules that the row violates, or null if all pass."""
    failed_names = [
        when(is_violated, name) for name, is_violated in (rules or row_rules()).items()
    ]
    return masked_df.withColumn(
        "failed_checks", nullif(concat_ws(",", *failed_names), lit(""))
    )
