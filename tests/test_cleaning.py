from datetime import UTC, datetime

import pytest

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.made_up import create_file_rows_df, txn
from tillwatch.analytics.merchants import merchant_risk
from tillwatch.operators import skew
from tillwatch.operators.cleaning import clean
from tillwatch.operators.dedup import drop_rare_duplicates, get_new_records
from tillwatch.plans.steps import merchants_by_fraud_rate, stamp_ingested_at
from tillwatch.sources.dataset import load


@pytest.fixture(params=["broadcast", "too large to broadcast"])
def either_join(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(skew, "BROADCAST_KEYS", 0)


def test_clean_drops_invalid_rows_before_deduplicating(spark):
    df = create_file_rows_df(
        spark,
        [
            txn("a", -5),
            txn("a", 10),
            txn("a", 20),
            txn("A"),
            txn(""),
            txn(None),
            txn("b", None),
        ],
    )
    cleaned_df = clean(df)
    assert collect_sorted_rows(cleaned_df.select("row_id")) == [(1,), (3,), (4,)]
    assert (
        collect_sorted_rows(clean(cleaned_df))
        == collect_sorted_rows(clean(df.repartition(5)))
        == collect_sorted_rows(cleaned_df)
    )


@pytest.mark.usefixtures("either_join")
def test_drop_rare_duplicates_keeps_first_row_per_id(spark):
    df = create_file_rows_df(
        spark, [txn("a"), txn("b"), txn("a", 2), txn("c"), txn("a")]
    )
    assert collect_sorted_rows(
        drop_rare_duplicates(df, ["row_id"]).select("row_id")
    ) == [(0,), (1,), (3,)]


@pytest.mark.usefixtures("either_join")
def test_get_new_records_returns_first_row_per_new_id(spark):
    batch_df = create_file_rows_df(
        spark, [txn("old"), txn("new", -1), txn("new"), txn("OLD")]
    )
    existing_df = create_file_rows_df(spark, [txn("old"), txn("old"), txn("other")])
    assert collect_sorted_rows(
        get_new_records(batch_df, existing_df, ["row_id"]).select("row_id")
    ) == [(1,), (3,)]


def test_all_rows_share_one_utc_ingestion_timestamp(spark, awkward_data):
    before = datetime.now(UTC)
    ((ingested_at,),) = (
        stamp_ingested_at(spark, awkward_data)
        .select("ingested_at")
        .distinct()
        .collect()
    )
    assert before <= ingested_at.replace(tzinfo=UTC) <= datetime.now(UTC)


def test_merchant_risk_uses_column_pruning_and_predicate_pushdown(spark, small_data):
    plan = get_physical_plan(
        merchant_risk(load(spark, small_data, "raw_transactions")), "formatted"
    )
    assert "GreaterThan(amount,0.00)" in plan
    assert (
        "ReadSchema: struct<amount:decimal(12,2),merchant:string,is_fraud:smallint>"
        in plan
    )


def test_merchants_are_sorted_by_descending_fraud_rate_then_name(spark, awkward_data):
    rows = merchants_by_fraud_rate(spark, awkward_data).collect()
    sort_keys = [
        (
            r.fraud_rate_pct is None,
            -(r.fraud_rate_pct or 0),
            r.merchant is None,
            r.merchant,
        )
        for r in rows
    ]
    assert sort_keys == sorted(sort_keys)
