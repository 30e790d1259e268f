"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from tillwatch.analytics.sketches import heavy_hitters
from tillwatch.plans import trends


@pytest.fixture(scope="module", params=["awkward_data", "large_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def staged(data_dir):
    return pq.read_table(Path(data_dir, "raw_transactions.parquet")).to_pylist()


def group_payments_by(rows, key_fn):
    groups = defaultdict(list)
    for row in rows:
        if (row["amount"] or 0) > 0:
            groups[key_fn(row)].append(row)
    return groups


def assert_account_estimate_close(estimate, rows):
    exact_count = len({row["account_number"] for row in rows} - {None})
    assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_accounts_per_merchant(spark, data_dir, staged):
    groups = group_payments_by(staged, lambda row: row["merchant"])
    result = trends.approx_merchant_accounts(spark, data_dir).collect()
    assert {row.merchant: row.txn_count for row in result} == {
        key: len(rows) for key, rows in groups.items()
    }
    for row in result:
        assert_account_estimate_close(row.account_estimate, groups[row.merchant])
        assert_account_estimate_close(
            row.victim_estimate,
            [payment for payment in groups[row.merchant] if payment["is_fraud"] == 1],
        )


def test_active_accounts(spark, data_dir, staged):
    valid_rows = [
        row for row in staged if row["timestamp"] and row["account_number"] is not None
    ]
    payments_by_day = group_payments_by(valid_rows, lambda row: row["timestamp"].date())
    result = trends.approx_active_accounts_7d(spark, data_dir).collect()
    assert {row.event_date: row.txn_count for row in result} == {
        day: len(rows) for day, rows in payments_by_day.items()
    }
    for day, _, estimate_1d, estimate_7d in result:
        assert_account_estimate_close(estimate_1d, payments_by_day[day])
        assert_account_estimate_close(
            estimate_7d,
            [
                row
                for days_ago in range(7)
                for row in payments_by_day[day - timedelta(days_ago)]
            ],
        )


def test_amount_quantiles(spark, data_dir, staged):
    groups = group_payments_by(
        staged, lambda row: (row["transaction_type"], row["is_fraud"])
    )
    amounts = {
        key: sorted(row["amount"] for row in rows) for key, rows in groups.items()
    }
    result = trends.approx_amount_quantiles(spark, data_dir).collect()
    assert len(result) == 6 * len(groups)
    for txn_type, label, percentile, txn_count, estimate in result:
        lower_rank = bisect_left(amounts[txn_type, label], estimate)
        upper_rank = bisect_right(amounts[txn_type, label], estimate)
        assert txn_count == len(amounts[txn_type, label]) and lower_rank < upper_rank
        assert (
            lower_rank <= (percentile / 100 + 0.001) * txn_count
            and upper_rank >= (percentile / 100 - 0.001) * txn_count
        )


def test_heavy_hitters(spark, data_dir, staged):
    entity_columns = {"account": "account_number", "merchant": "merchant"}
    exact_counts = Counter(
        (entity_type, row[column])
        for row in staged
        for entity_type, column in entity_columns.items()
        if row[column] is not None
    )
    estimates = {
        (entity_type, entity): count
        for entity_type, entity, count in trends.approx_heavy_hitters(
            spark, data_dir
        ).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(staged)
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.004 * len(staged) and abs(
            estimate - exact_counts[key]
        ) <= 0.001 * len(staged)


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    account_col = (
        when(id_col % 200 == 0, "heavy")
        .when(id_col % 260 == 1, "light")
        .otherwise(id_col.cast("string"))
    )
    df = spark.range(400_000).select(
        account_col.alias("account_number"), id_col.cast("string").alias("merchant")
    )
    ((entity_type, entity, estimate),) = heavy_hitters(df).collect()
    assert (entity_type, entity) == ("account", "heavy") and abs(estimate - 2000) <= 400
