"""Tests for fraud signals on inputs small enough to verify by hand. All accounts and merchants are synthetic."""

import math
from datetime import timedelta

from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.made_up import BASE_TIME, create_df, txn
from tillwatch.analytics import merchants, networks, patterns
from tillwatch.ml.evaluation import amount_drift


def time_after(**delta):
    return BASE_TIME + timedelta(**delta)


def test_detects_interleaved_standing_orders_with_same_amount(spark):
    days = [7 * week + day for week in range(4) for day in (0, 3)]
    df = create_df(
        spark, [txn(str(day), timestamp=time_after(days=day)) for day in days]
    )
    assert collect_sorted_rows(patterns.standing_orders(df)) == [
        ("0012345", "Corner Shop", 10, 6, BASE_TIME, time_after(days=24))
    ]


def test_standing_order_requires_two_consecutive_renewals_within_tolerance(spark):
    hours_by_amount = {
        1: [0, 168],
        2: [0, 168, 504, 672],
        3: [0, 169, 336],
        4: [0, 169.01, 337],
    }
    rows = [
        txn(f"{amount}-{hour}", amount, timestamp=time_after(hours=hour))
        for amount in hours_by_amount
        for hour in hours_by_amount[amount]
    ]
    assert collect_sorted_rows(
        patterns.standing_orders(create_df(spark, rows)).select("amount", "renewals")
    ) == [(3, 2)]


def test_standing_orders_do_not_explode_rows_for_regular_accounts(spark):
    rows = [
        txn(f"{amount}-{day}", amount, timestamp=time_after(days=day))
        for amount in range(1, 21)
        for day in (0, 7, 14)
    ]
    orders_df = patterns.standing_orders(create_df(spark, rows))
    assert orders_df.count() == 20 and "Generate" not in get_physical_plan(orders_df)


def test_recurring_payments_filter_preserves_repeat_charges_and_standing_orders(spark):
    weekly_txns = [
        txn(f"week {week}", 20, timestamp=time_after(weeks=week)) for week in range(3)
    ]
    repeat_txns = [txn("first", 30), txn("second", 30, timestamp=time_after(minutes=1))]
    one_off_txns = [
        txn("amount", 31),
        txn("shop", 30, merchant="Kiosk"),
        txn("account", 30, account_number="other"),
    ]
    df = create_df(spark, weekly_txns + repeat_txns + one_off_txns)
    recurring_df = patterns.recurring_payments(df)
    assert {row.transaction_id for row in recurring_df.collect()} == {
        row["transaction_id"] for row in weekly_txns + repeat_txns
    }
    for detect in (patterns.repeat_charges, patterns.standing_orders):
        assert (
            collect_sorted_rows(detect(recurring_df))
            == collect_sorted_rows(detect(df))
            != []
        )


def test_card_testing_requires_small_payment_immediately_before_large_payment(spark):
    payments_by_account = {
        "on the edges": [(0, 5), (60, 500)],
        "too late": [(0, 1), (61, 900)],
        "interrupted": [(0, 1), (1, 50), (2, 900)],
        "no probe": [(0, "5.01"), (1, 900)],
    }
    rows = [
        txn(
            f"at {minute}",
            amount,
            account_number=account,
            timestamp=time_after(minutes=minute),
        )
        for account, payments in payments_by_account.items()
        for minute, amount in payments
    ]
    assert collect_sorted_rows(patterns.card_tests(create_df(spark, rows))) == [
        ("at 60", "on the edges", 500, "at 0", 5, 3600 * 10**6)
    ]


def test_compromise_points_are_merchants_victims_paid_in_week_before_fraud(spark):
    visits = [
        ("a", "Kiosk", 3),
        ("a", "Kiosk", 9),
        ("a", "Bakery", 2),
        ("b", "Kiosk", 11),
        ("c", "Kiosk", 5),
    ]
    rows = [
        txn(
            "visit",
            account_number=account,
            merchant=merchant,
            timestamp=time_after(days=day),
        )
        for account, merchant, day in visits
    ]
    rows += [
        txn("fraud", account_number=account, timestamp=time_after(days=10), is_fraud=1)
        for account in "ab"
    ]
    assert_same_rows(
        merchants.compromise_points(create_df(spark, rows)).collect(),
        [("Kiosk", 1, 3, 1 / 3)],
    )


def test_risk_propagates_to_legitimate_account_through_shared_merchant(spark):
    payments = [("a", "Shared", 1), ("b", "Shared", 0), ("b", "Own", 0)]
    df = create_df(
        spark,
        [
            txn("t", account_number=account, merchant=merchant, is_fraud=label)
            for account, merchant, label in payments
        ],
    )
    # After the first iteration, merchant scores are 1/2 and 0, and account scores are 3/4 and 1/8.
    expected = [("merchant", "Shared", 7 / 16), ("merchant", "Own", 1 / 8)]
    expected += [("account", "a", 23 / 32), ("account", "b", 9 / 64)]
    assert_same_rows(networks.propagate_risk(df, iterations=2).collect(), expected)


def test_drift_is_zero_for_same_distribution_and_high_for_single_bin(spark):
    baseline_txns = [txn("usual", amount) for amount in range(1, 11)]
    live_df = create_df(
        spark, baseline_txns + [txn("large", 500, timestamp=time_after(days=7))] * 10
    )
    # With additive smoothing of 0.5 per bin, baseline proportions are 1/10, versus 1/30 in nine bins and 7/10 in one.
    expected_psi = 9 * (1 / 30 - 1 / 10) * math.log(1 / 3) + (
        7 / 10 - 1 / 10
    ) * math.log(7)
    expected = [
        (BASE_TIME.date(), 10, 0.0),
        (time_after(days=7).date(), 10, expected_psi),
    ]
    assert_same_rows(
        amount_drift(create_df(spark, baseline_txns), live_df).collect(), expected
    )
