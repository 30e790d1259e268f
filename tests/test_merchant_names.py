"""Tests for merchant entity resolution. All business names and misspellings are synthetic."""

from collections import defaultdict

from pyspark.sql import functions as F

from tests.made_up import create_df, txn
from tillwatch.analytics import merchant_names
from tillwatch.analytics.merchant_names import resolve_businesses
from tillwatch.plans.merchants import merchant_fuzzy_groups, merchant_risk_normalized
from tillwatch.scratch import materialize


def resolve_business_groups(spark, txn_counts):
    rows = [
        txn("a", merchant=name)
        for name, txn_count in txn_counts.items()
        for _ in range(txn_count)
    ]
    groups = defaultdict(set)
    for row in resolve_businesses(create_df(spark, rows)).collect():
        groups[row.business_key].add(row.merchant)
    return groups


def test_typos_branches_and_suffixes_resolve_to_canonical_name(spark):
    variants = [
        "NORTHWICK  BÄKERY.",
        "Norhwick Bakery",
        "Northwicks Bakery",
        "Northwick Bakary",
        "Nortwhick Bakery",
        "Northwick Baker",
        "orthwick Bakery",
        "Northwick Bakery\nBranch 12",
        "Norhwick Bakery #3",
        "Northwick Bakery " + "thank you " * 400,
    ]
    groups = resolve_business_groups(
        spark, {"Northwick Bakery": 20, **dict.fromkeys(variants, 1)}
    )
    assert groups == {"northwick bakery": {"Northwick Bakery", *variants}}


def test_distinct_businesses_with_similar_names_are_not_merged(spark):
    txn_counts = {
        "Haga Brothers": 30,
        "Hago Brothers": 20,
        "Cafe": 50,
        "Cafe Nord": 1,
        "Cake": 1,
        "Transfer to 1001": 30,
        "Transfer to 1002": 1,
        "Haga Brotherhood Hall": 1,
        None: 1,
    }
    assert sorted(map(len, resolve_business_groups(spark, txn_counts).values())) == [
        1
    ] * len(txn_counts)


def test_ambiguous_typo_resolves_to_higher_volume_business_without_merging_both(spark):
    groups = resolve_business_groups(
        spark, {"Haga Brothers": 30, "Hago Brothers": 20, "Hag Brothers": 1}
    )
    assert groups == {
        "haga brothers": {"Haga Brothers", "Hag Brothers"},
        "hago brothers": {"Hago Brothers"},
    }


def test_variants_resolve_transitively(spark):
    txn_counts = {
        "Northwick Bakery": 125,
        "Norhwick Bakery": 25,
        "Norhwick Bakry": 5,
        "Norhwick Bakry online": 1,
    }
    assert resolve_business_groups(spark, txn_counts) == {
        "northwick bakery": set(txn_counts)
    }


def test_ambiguous_typo_breaks_volume_ties_alphabetically(spark):
    groups = resolve_business_groups(
        spark, {"Hago Brothers": 20, "Haga Brothers": 20, "Hag Brothers": 1}
    )
    assert groups == {
        "haga brothers": {"Haga Brothers", "Hag Brothers"},
        "hago brothers": {"Hago Brothers"},
    }


def test_signatures_are_not_broadcast_even_for_small_inputs(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(merchant_names, "materialize", explain_and_materialize)
    txn_counts = {"Northwick Bakery": 20, "Norhwick Bakery": 1}
    assert resolve_business_groups(spark, txn_counts) == {
        "northwick bakery": set(txn_counts)
    }
    joins = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Join [signature" in line
    ]
    assert joins and all("SortMergeJoin" in join for join in joins)


def test_fuzzy_grouping_preserves_totals(spark, medium_data, empty_data):
    totals = [
        F.sum("spellings"),
        F.sum("txn_count"),
        F.sum("total_amount"),
        F.sum("fraud_count"),
    ]
    fuzzy_df = merchant_fuzzy_groups(spark, medium_data)
    normalized_df = merchant_risk_normalized(spark, medium_data)
    assert fuzzy_df.agg(*totals).first() == normalized_df.agg(*totals).first()
    assert fuzzy_df.count() < normalized_df.count()
    assert merchant_fuzzy_groups(spark, empty_data).isEmpty()
