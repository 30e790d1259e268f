"""Tests that sliced windows and salted joins match their native Spark equivalents and split hot keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tillwatch.operators import skew
from tillwatch.operators.ordered import (
    Delta,
    TrailingTotalsSpec,
    with_running_aggregates,
    with_positions,
    with_previous,
    with_totals_as_of,
    with_trailing_totals,
)

ORDER_COLUMNS = ["at", "id"]


@pytest.fixture(scope="module")
def records():
    """Generate skewed rows: a third share one key, and half of those share a timestamp. Null is also a hot key."""
    rng = random.Random(1)
    keys = rng.choices(
        ["hot", None, *map(str, range(100))], [67, 30, *[1] * 100], k=3000
    )
    return [
        (
            row_id,
            key,
            50 if key == "hot" and row_id % 2 else rng.randrange(-100, 100),
            rng.choice([None, *range(9)]),
        )
        for row_id, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def rows(spark, records):
    return spark.createDataFrame(
        records, "id bigint, key string, at bigint, value bigint"
    ).cache()


def test_hot_key_is_split_into_small_ordered_slices_despite_timestamp_ties(rows):
    sliced_df = skew.slice_hot_keys(rows, ["key"], ORDER_COLUMNS).rows
    assert (
        sliced_df.groupBy("key", skew.SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 3000 / 12
    )
    slice_ids = [
        row[skew.SLICE_COLUMN]
        for row in sliced_df.filter("key = 'hot'").orderBy(*ORDER_COLUMNS).collect()
    ]
    assert slice_ids == sorted(slice_ids)


def test_sample_size_is_bounded(spark):
    small_input_count, large_input_count = (
        skew.bounded_sample(spark.range(size)).count() for size in (10_000, 2_000_000)
    )
    assert large_input_count < 1.3 * small_input_count


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_native_windows(rows, keys):
    partition_window = Window.partitionBy(*keys)
    ordered_window = partition_window.orderBy(*ORDER_COLUMNS)
    expected_positions_df = rows.select(
        "*", row_number().over(ordered_window), count("*").over(partition_window)
    )
    assert collect_sorted_rows(
        with_positions(rows, keys, ORDER_COLUMNS)
    ) == collect_sorted_rows(expected_positions_df)

    expected_lag_df = rows.select("*", lag(struct("id", "value")).over(ordered_window))
    assert collect_sorted_rows(
        with_previous(rows, keys, ORDER_COLUMNS, ["id", "value"])
    ) == collect_sorted_rows(expected_lag_df)

    running_sum = coalesce(F.sum("value").over(ordered_window), lit(0))
    running_max = F.max("value").over(ordered_window)
    running_df = with_running_aggregates(
        rows.withColumn("peak", col("value")), keys, ORDER_COLUMNS, ["value"], ["peak"]
    )
    assert collect_sorted_rows(running_df) == collect_sorted_rows(
        rows.select("id", "key", "at", running_sum, running_max)
    )


def test_totals_as_of_match_brute_force(rows, records):
    time_col, value_col = col("at"), col("value")
    deltas = [
        Delta(time_col, {"total": value_col}),
        Delta(time_col + 11, {"total": -value_col}),
    ]
    totals_df = with_totals_as_of(rows, ["key"], time_col, deltas, row_id="id")

    def compute_expected_total(key, as_of):
        return key and sum(
            v or 0 for _, k, t, v in records if k == key and as_of - 10 <= t <= as_of
        )

    assert_same_rows(
        totals_df.select("id", "total").collect(),
        [(n, compute_expected_total(key, t)) for n, key, t, _ in records],
    )


def test_trailing_totals_match_brute_force(rows, records):
    time_col = when(col("id") % 7 > 0, col("at"))
    value_col = col("value")
    spec = TrailingTotalsSpec(
        ["key"],
        {-3: {"total": value_col}, 1: {"peak": value_col}, 11: {"total": -value_col}},
        maxima=["peak"],
    )
    totals_df = with_trailing_totals(rows, time_col, spec, row_id="id").select(
        "id", "total", "peak"
    )

    def compute_expected_row(row_id, key, as_of):
        if key is None or not row_id % 7:
            return row_id, None, None
        key_events = [
            (t, v) for n, k, t, v in records if k == key and n % 7 and v is not None
        ]
        prior_max = max((v for t, v in key_events if t < as_of), default=None)
        return (
            row_id,
            sum(v for t, v in key_events if as_of - 10 <= t <= as_of + 3),
            prior_max,
        )

    assert_same_rows(
        totals_df.collect(), [compute_expected_row(*record[:3]) for record in records]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, rows, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("3", 2), ("absent", 3), (None, 4)], "key string, extra int"
    )
    (hot_keys,) = skew.find_hot_keys(rows, ["key"])
    assert len(hot_keys.hashes) == 2 and hot_keys.ways >= 8
    assert collect_sorted_rows(
        hot_keys.join(rows, lookup_df, how, salt_by="id")
    ) == collect_sorted_rows(rows.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.enabled": False,
        "shuffle.partitions": 16,
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    facts_df = session.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    joined_df = skew.salted_join(
        facts_df, session.range(30_000).toDF("key"), ["key"], salt_by="id"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 6


def test_keys_are_broadcast_only_below_threshold(spark, rows, monkeypatch):
    keys_df = spark.range(45, 55).toDF("at")
    hinted_df = skew.filter_by_keys(rows, keys_df, salt_by="id")
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 9)
    unhinted_df = skew.filter_by_keys(rows, keys_df, salt_by="id")
    assert "strategy=broadcast" in get_physical_plan(hinted_df, "extended")
    assert "strategy=broadcast" not in get_physical_plan(unhinted_df, "extended")
    assert (
        collect_sorted_rows(hinted_df)
        == collect_sorted_rows(unhinted_df)
        == collect_sorted_rows(rows.filter(col("at").between(45, 54)))
    )


def test_query_planning_scales_to_thousands_of_slices(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2048")
    df = session.range(200_000).withColumn("key", lit("hot"))
    assert "BroadcastHashJoin" in get_physical_plan(with_positions(df, ["key"], ["id"]))
