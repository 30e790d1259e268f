"""Tests for the ML models, evaluated on held-out rows against the raw amount and high-risk rule baselines."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, hour, lit, when

from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.made_up import BASE_TIME, create_file_rows_df, create_df, txn
from tillwatch.errors import DataError, MissingInputError
from tillwatch.ml import anomalies, explanations, features, training, validation
from tillwatch.ml.calibration import fit_calibrated
from tillwatch.ml.evaluation import classification_report
from tillwatch.ml.model import BoostingParams, FraudModel
from tillwatch.ml.segments import segment_accounts
from tillwatch.ml.splits import assign_fold, is_held_out
from tillwatch.plans import models
from tillwatch.sources.csv_files import CsvFiles
from tillwatch.sources.dataset import load

FAST_BOOSTING = BoostingParams(trees=3, depth=3)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    is_valid = labels.isin([0, 1]) & scores.notna()
    ranks = scores[is_valid].astype(float).rank()
    is_fraud = labels[is_valid] == 1
    return (ranks[is_fraud].mean() - (is_fraud.sum() + 1) / 2) / (~is_fraud).sum()


@pytest.fixture(scope="module")
def staged(spark, large_data) -> pd.DataFrame:
    return (
        load(spark, large_data, "raw_transactions")
        .select("transaction_id", "amount", "is_fraud")
        .toPandas()
    )


@pytest.fixture
def awkward(spark, awkward_data):
    return load(spark, awkward_data, "raw_transactions")


def test_classification_report_matches_confusion_matrix(spark):
    confusion_df = spark.createDataFrame(
        [(0, 0, 6), (0, 1, 2), (1, 0, 1), (1, 1, 1)],
        ["is_fraud", "prediction", "copies"],
    )
    expected = [
        ("0", 6 / 7, 0.75, 0.8, 8),
        ("1", 1 / 3, 0.5, 0.4, 2),
        ("accuracy", 0.7, 0.7, 0.7, 10),
        ("macro avg", (6 / 7 + 1 / 3) / 2, 0.625, 0.6, 10),
        ("weighted avg", 0.8 * 6 / 7 + 0.2 / 3, 0.7, 0.72, 10),
    ]
    assert_same_rows(classification_report(confusion_df).collect(), expected)


def test_one_hot_encoding_drops_first_type(spark):
    df = create_file_rows_df(
        spark,
        [
            txn("a", transaction_type=txn_type)
            for txn_type in ["purchase", "transfer", "with.dot", None]
        ],
    )
    encoded_df = features.with_indicators(df, features.get_type_indicator_names(df))
    assert encoded_df.columns[-2:] == [
        "transaction_type_transfer",
        "transaction_type_with.dot",
    ]
    assert [row[-2:] for row in collect_sorted_rows(encoded_df)] == [
        (False, False),
        (True, False),
        (False, True),
        (False, False),
    ]


def test_one_hot_encoding_is_case_sensitive(spark, new_table):
    df = create_file_rows_df(
        spark,
        [
            txn("a", transaction_type=txn_type)
            for txn_type in ["ATM", "Purchase", "purchase"]
        ],
    )
    new_table("encoded").replace(
        features.with_indicators(df, features.get_type_indicator_names(df))
    )
    assert [row[-2:] for row in collect_sorted_rows(new_table("encoded").read())] == [
        (False, False),
        (True, False),
        (False, True),
    ]


def test_type_indicator_names_support_high_cardinality(spark):
    assert (
        len(
            features.get_type_indicator_names(
                spark.range(10_002).selectExpr("string(id) AS transaction_type")
            )
        )
        == 10_001
    )


def test_model_separates_closely_spaced_amounts(spark):
    labels = {4996: 0, 4999: 1, 5001: 0}
    df = create_df(
        spark,
        [txn("a", amount, is_fraud=label) for amount, label in labels.items()] * 10,
    )
    scored_df = FraudModel.fit(df, settings=FAST_BOOSTING).score(df)
    assert dict(scored_df.select("amount", "prediction").collect()) == labels


def test_boosting_stops_early_on_random_labels(spark):
    rng = np.random.default_rng(0)
    noise_df = create_df(
        spark,
        [
            txn("a", amount, is_fraud=int(rng.random() < 0.05))
            for amount in range(1, 3000)
        ],
    )
    assert FraudModel.fit(noise_df).trees.getNumTrees < 5


def test_model_save_and_load_round_trip_preserves_scores(spark, awkward, tmp_path):
    FraudModel.fit(awkward, settings=FAST_BOOSTING).save(spark, str(tmp_path))
    model = FraudModel.fit(
        awkward, ["amount", *features.get_type_indicator_names(awkward)], FAST_BOOSTING
    )
    model.save(spark, str(tmp_path))
    loaded = FraudModel.load(spark, str(tmp_path))
    assert loaded.features == model.features and collect_sorted_rows(
        loaded.score(awkward)
    ) == collect_sorted_rows(model.score(awkward))
    for row in loaded.score(awkward).collect():
        if row.amount is None:
            assert row.fraud_probability is None and row.prediction is None
        else:
            assert 0 <= row.fraud_probability <= 1 and row.prediction == (
                row.fraud_probability > 0.5
            )
    with pytest.raises(DataError, match="transaction_type"):
        loaded.score(awkward.drop("transaction_type"))


def test_models_are_independent_of_partitioning_and_row_order(spark, large_data):
    df = load(spark, large_data, "raw_transactions").withColumn(
        "hour", hour("timestamp")
    )
    input_dfs = [df, df.repartition(3).sortWithinPartitions("merchant")]
    fitted_models = [
        FraudModel.fit(
            input_df, ["amount", "hour"], BoostingParams(trees=2, depth=3, bins=32)
        )
        for input_df in input_dfs
    ]
    score_counts = [
        collect_sorted_rows(model.score(df).groupBy("fraud_probability").count())
        for model in fitted_models
    ]
    assert score_counts[0] == score_counts[1]
    assert collect_sorted_rows(segment_accounts(input_dfs[0])) == collect_sorted_rows(
        segment_accounts(input_dfs[1])
    )


def test_fit_and_load_reject_invalid_input(spark, awkward, tmp_path):
    with pytest.raises(DataError, match="account_number"):
        FraudModel.fit(awkward, ["amount", "account_number"])
    with pytest.raises(DataError, match="no labelled rows"):
        FraudModel.fit(awkward.where(col("is_fraud").isNull()))
    with pytest.raises(MissingInputError):
        FraudModel.load(spark, str(tmp_path))


@pytest.mark.parametrize("train", [training.train_on_types, training.train_on_history])
def test_held_out_labels_do_not_leak_into_training(awkward, tmp_path, train):
    label = col("is_fraud")
    flipped_df = awkward.withColumn(
        "is_fraud", when(is_held_out(), 1 - label).otherwise(label)
    )
    scores = [
        train(df, str(tmp_path), FAST_BOOSTING)
        .select("transaction_id", "fraud_probability")
        .collect()
        for df in (awkward, flipped_df)
    ]
    assert scores[0]
    assert_same_rows(*scores)


def brute_force_history_features(row, payments):
    """Compute one payment's history features by scanning all payments, omitting unknown features."""
    values = {"amount": row.amount}
    if row.timestamp is None:
        return values
    event_time = row.timestamp
    history = [
        other for other in payments if other.timestamp and other.timestamp <= event_time
    ]
    values["hour_of_day"] = event_time.hour
    if row.account_number is not None:
        account_history = [
            other for other in history if other.account_number == row.account_number
        ]
        amounts_7d = [
            other.amount
            for other in account_history
            if event_time - other.timestamp <= timedelta(7)
        ]
        values["txn_count_7d"], values["amount_sum_7d"] = len(amounts_7d), sum(
            amounts_7d
        )
        values["txn_count_1h"] = sum(
            event_time - other.timestamp <= timedelta(hours=1)
            for other in account_history
        )
        if prior_payments := [
            other for other in account_history if other.timestamp < event_time
        ]:
            values["gap_us"] = (
                event_time - max(other.timestamp for other in prior_payments)
            ) / timedelta(microseconds=1)
            values["amount_ratio"] = (
                row.amount
                * len(prior_payments)
                / sum(other.amount for other in prior_payments)
            )
            if row.location is not None:
                values["location_share"] = np.mean(
                    [other.location == row.location for other in prior_payments]
                )
    if row.merchant is not None:
        ingested_payments = [
            other
            for other in history
            if max(other.timestamp, other.ingested_at or other.timestamp) < event_time
        ]
        labels = [
            other.is_fraud
            for other in ingested_payments
            if other.merchant == row.merchant
        ]
        values["merchant_labels"] = len(labels)
        if labels:
            values["merchant_fraud_rate"] = np.mean(labels)
    return values


def test_history_features_match_brute_force(awkward):
    payments_df = awkward.where("amount > 0 AND is_fraud IN (0, 1)")
    rows, expected = payments_df.collect(), []
    for row in rows:
        row_features = brute_force_history_features(row, rows)
        values = [
            float(row_features.get(name, features.UNKNOWN))
            for name in features.HISTORY_FEATURES
        ]
        expected.append((row.transaction_id, row.is_fraud, *values))
    assert_same_rows(
        features.with_history_features(payments_df, lit(True)).collect(), expected
    )


def test_history_features_avoid_id_join_for_pooled_and_regular_accounts(spark):
    accounts = ["pooled"] * 60 + ["own"] * 8 + [None] * 2
    cities = ["Northwick", "Southwick", None]
    timestamps = [
        BASE_TIME + timedelta(hours=i * 7 % 40 * 6) if i % 11 else None
        for i in range(70)
    ]
    transactions = [
        txn(
            str(i),
            i + 1,
            account_number=account,
            location=cities[i % 3],
            timestamp=timestamps[i],
            ingested_at=BASE_TIME,
        )
        for i, account in enumerate(accounts)
    ]
    payments_df = create_df(spark, transactions)
    rows = payments_df.collect()
    history_df = features.with_history_features(payments_df, lit(True))
    features_by_id = {
        row.transaction_id: brute_force_history_features(row, rows) for row in rows
    }
    expected = [
        (
            txn_id,
            0,
            *[
                float(row_features.get(name, features.UNKNOWN))
                for name in features.HISTORY_FEATURES
            ],
        )
        for txn_id, row_features in features_by_id.items()
    ]
    assert_same_rows(history_df.collect(), expected)
    assert "Join [transaction_id" not in get_physical_plan(history_df, "simple")


@pytest.mark.parametrize(
    ("train", "scorable"),
    [
        (training.train_on_history, "amount > 0"),
        (training.train_on_context, "amount IS NOT NULL"),
    ],
)
def test_saved_model_derives_features_at_scoring_time(
    awkward, tmp_path, new_table, train, scorable
):
    train(awkward, str(tmp_path / "model"), FAST_BOOSTING)
    counts = training.score_table(awkward, str(tmp_path / "model"), new_table("scores"))
    scores_df = new_table("scores").read()
    assert (
        counts["rows_scored"] == scores_df.count()
        and "account_number" not in scores_df.columns
    )
    assert (
        scores_df.dropna(subset="fraud_probability").count()
        == awkward.where(scorable).count()
    )
    explained_ids_df = (
        explanations.explain_flagged(awkward, str(tmp_path / "model"))
        .select("transaction_id")
        .distinct()
    )
    assert collect_sorted_rows(explained_ids_df) == collect_sorted_rows(
        scores_df.where("prediction = 1").select("transaction_id")
    )


def macro_recall(report_df):
    return report_df.where("label = 'macro avg'").first().recall


@pytest.mark.parametrize(
    ("data", "allowance"), [("medium_data", 0.15), ("large_data", 0)]
)
def test_amount_model_recall_exceeds_high_risk_rule_within_tolerance(
    spark, request, data, allowance
):
    data_dir = request.getfixturevalue(data)
    records_df = CsvFiles.from_lines(load(spark, data_dir, "csv_lines")).records()
    held_out_df = records_df.where(is_held_out()).where(
        "amount IS NOT NULL AND is_fraud IN (0, 1)"
    )
    rule_report_df = classification_report(
        held_out_df.withColumn("prediction", (col("amount") > 5000).cast("int"))
    )
    model_report_df = models.train_fraud_model(spark, data_dir)
    assert collect_sorted_rows(
        model_report_df.select("label", "support")
    ) == collect_sorted_rows(rule_report_df.select("label", "support"))
    assert macro_recall(model_report_df) > macro_recall(rule_report_df) - allowance


@pytest.mark.parametrize("data", ["medium_data", "large_data"])
def test_weekly_backtest_recall_is_comparable_to_high_risk_rule(spark, request, data):
    data_dir = request.getfixturevalue(data)
    payments_pdf = (
        load(spark, data_dir, "raw_transactions")
        .where("amount > 0 AND is_fraud IN (0, 1)")
        .toPandas()
    )
    payments_pdf["week_start"] = payments_pdf.ingested_at.dt.to_period(
        "W"
    ).dt.start_time.dt.date
    prior_fraud_counts = (
        payments_pdf.groupby("week_start").is_fraud.sum().cumsum().shift()
    )
    eval_weeks = prior_fraud_counts.index[prior_fraud_counts >= 100]
    test_pdf = payments_pdf[payments_pdf.week_start.isin(eval_weeks)]
    rule_recall = (
        ((test_pdf.amount > 5000) == test_pdf.is_fraud)
        .groupby(test_pdf.is_fraud)
        .mean()
        .mean()
    )

    totals = (
        models.weekly_backtest(spark, data_dir)
        .toPandas()
        .set_index("week_start")
        .loc[eval_weeks]
        .sum()
    )
    false_positive_rate = (totals.flagged - totals.caught) / (
        totals.test_rows - totals.test_frauds
    )
    assert totals.test_rows == len(test_pdf)
    assert (
        totals.caught / totals.test_frauds + 1 - false_positive_rate
    ) / 2 >= rule_recall - 0.02


def test_model_auc_exceeds_amount_baseline(spark, large_data, staged):
    scored_pdf = (
        models.score_transactions(spark, large_data)
        .drop("amount")
        .toPandas()
        .merge(staged)
    )
    assert len(scored_pdf) == len(staged)
    for pdf in (scored_pdf, models.train_with_types(spark, large_data).toPandas()):
        assert area_under_curve(pdf.is_fraud, pdf.fraud_probability) > area_under_curve(
            pdf.is_fraud, pdf.amount
        )


def test_history_model_auc_exceeds_amount_baseline_by_margin(spark, large_data, staged):
    scored_pdf = models.train_with_history(spark, large_data).toPandas().merge(staged)
    assert (
        area_under_curve(scored_pdf.is_fraud, scored_pdf.fraud_probability)
        > area_under_curve(scored_pdf.is_fraud, scored_pdf.amount) + 0.05
    )


def test_higher_fraud_weights_increase_recall(spark, medium_data):
    folds_pdf = models.cross_validate_fraud_weight(spark, medium_data).toPandas()
    by_weight = folds_pdf.groupby("fraud_weight")
    true_positives = by_weight.caught.sum()
    assert (
        len(folds_pdf) == 9
        and true_positives[1] <= true_positives[5] <= true_positives[20]
        and true_positives[1] < true_positives[20]
    )
    assert (
        list(folds_pdf[folds_pdf.chosen].fraud_weight)
        == [by_weight.f1.mean().idxmax()] * 3
    )
    labelled_count = (
        load(spark, medium_data, "raw_transactions")
        .where("amount > 0 AND is_fraud IN (0, 1)")
        .count()
    )
    assert set(by_weight.test_rows.sum()) == {labelled_count}


def test_cross_validation_reports_empty_fold_and_breaks_ties_by_lowest_weight(spark):
    df = create_df(spark, [txn(str(i)) for i in range(12)]).where(assign_fold(3) != 1)
    result = collect_sorted_rows(
        validation.cross_validate_weights(df, settings=FAST_BOOSTING)
    )
    assert [(row[0], row[1], row[2] == 0, row[-1]) for row in result] == [
        (weight, fold, fold == 1, weight == 1)
        for weight in (1, 5, 20)
        for fold in range(3)
    ]


def test_backtest_trains_only_on_prior_weeks(spark):
    weeks = [[(5, 0)], [(5, 0), (9000, 1)], [(5, 1), (9000, 0), (9000, 1)]]
    rows = [
        txn(
            "a",
            amount,
            is_fraud=label,
            ingested_at=BASE_TIME + timedelta(weeks=week_index),
        )
        for week_index, week in enumerate(weeks)
        for amount, label in week
    ]
    third_week = (BASE_TIME + timedelta(weeks=2)).date()
    assert collect_sorted_rows(
        validation.weekly_backtest(create_df(spark, rows), FAST_BOOSTING)
    ) == [(third_week, 3, 3, 2, 2, 1)]
    assert validation.weekly_backtest(
        create_df(spark, rows[:3]), FAST_BOOSTING
    ).isEmpty()


def test_calibrated_probabilities_sum_to_fraud_count(spark, large_data):
    scored_pdf = (
        models.calibrate_scores(spark, large_data).toPandas().sort_values("raw_score")
    )

    def brier_score(probabilities):
        return ((probabilities - scored_pdf.is_fraud) ** 2).mean()

    assert scored_pdf.fraud_probability.is_monotonic_increasing
    assert (
        brier_score(scored_pdf.fraud_probability)
        < brier_score(scored_pdf.is_fraud.mean())
        < brier_score(scored_pdf.raw_score)
    )
    assert scored_pdf.fraud_probability.sum() == pytest.approx(
        scored_pdf.is_fraud.sum(), rel=0.1
    )


def test_scoring_applies_saved_calibration_until_model_is_overwritten(
    spark, awkward, tmp_path, new_table
):
    path = str(tmp_path / "model")
    for model in (
        fit_calibrated(awkward, FAST_BOOSTING),
        FraudModel.fit(awkward, settings=FAST_BOOSTING),
    ):
        model.save(spark, path)
        training.score_table(awkward, path, new_table("scores"))
        assert collect_sorted_rows(new_table("scores").read()) == collect_sorted_rows(
            model.score(awkward.select("transaction_id", "amount"))
        )
        assert ("raw_score" in new_table("scores").read().columns) == bool(
            model.calibration
        )


def test_segments_are_compact_and_match_nearest_centroid(spark, medium_data):
    accounts_pdf = models.account_segments(spark, medium_data).toPandas()
    feature_matrix = np.column_stack(
        [
            np.log(accounts_pdf.txn_count),
            np.log(accounts_pdf.mean_amount),
            accounts_pdf.purchase_share,
        ]
    )
    scaled_features = (
        feature_matrix - feature_matrix.mean(axis=0)
    ) / feature_matrix.std(axis=0)
    centroids = np.array(
        [
            scaled_features[accounts_pdf.segment == segment].mean(axis=0)
            for segment in range(8)
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == accounts_pdf.segment).mean() >= 0.95
    assert ((scaled_features - centroids[accounts_pdf.segment]) ** 2).sum() <= (
        scaled_features**2
    ).sum() / 2


@pytest.mark.parametrize("amounts", [[], [5, 5, 5], [5, 5, 900]])
def test_identical_accounts_share_segment_on_small_inputs(spark, amounts):
    df = create_df(
        spark,
        [txn("a", amount, account_number=str(i)) for i, amount in enumerate(amounts)],
    )
    segments = [row.segment for row in segment_accounts(df).collect()]
    assert len(segments) == len(amounts) and len(set(segments)) == len(set(amounts))


def test_anomaly_scores_detect_fraud_without_labels(spark, large_data, staged):
    unlabelled_df = load(spark, large_data, "raw_transactions").drop("is_fraud")
    scored_pdf = (
        anomalies.compute_anomaly_scores(unlabelled_df)
        .toPandas()
        .merge(staged)
        .sort_values("position")
    )
    assert list(scored_pdf.position) == list(range(1, (staged.amount > 0).sum() + 1))
    assert scored_pdf.anomaly_score.is_monotonic_decreasing
    assert area_under_curve(scored_pdf.is_fraud, scored_pdf.anomaly_score) > 0.7
    assert (scored_pdf.is_fraud.head(500) == 1).mean() > 5 * (
        scored_pdf.is_fraud == 1
    ).mean()


def test_every_payment_has_finite_anomaly_score(spark, awkward, empty_data):
    scores = anomalies.compute_anomaly_scores(awkward).toPandas().anomaly_score
    assert (
        len(scores) == awkward.where("amount > 0").count()
        and np.isfinite(scores).all()
        and (scores >= 0).all()
    )
    assert models.anomaly_scores(spark, empty_data).isEmpty()


def test_decision_path_contributions_are_attributed_to_split_features(spark, tmp_path):
    large_txns = [
        txn("fraud", 900, transaction_type="transfer", is_fraud=1),
        txn("honest", 900),
    ]
    df = create_df(
        spark, (large_txns + [txn("small", 5, transaction_type="transfer")] * 6) * 10
    )
    params = BoostingParams(trees=1, fraud_weight=1)
    FraudModel.fit(df, ["amount", *features.get_type_indicator_names(df)], params).save(
        spark, str(tmp_path)
    )
    # With labels encoded as -1 and 1, the mean is -0.75 at the root, 0 for large amounts and 1 for large transfers.
    baseline = 1 / (1 + np.exp(2 * 0.75))
    probability = 1 / (1 + np.exp(-2))
    expected = [
        (
            "fraud",
            probability,
            baseline,
            1,
            "transaction_type",
            "transfer",
            (probability - baseline) / 1.75,
        ),
        (
            "fraud",
            probability,
            baseline,
            2,
            "amount",
            "900.00",
            (probability - baseline) * 0.75 / 1.75,
        ),
    ]
    assert_same_rows(
        explanations.explain_flagged(df.distinct(), str(tmp_path)).collect(), expected
    )


def test_contributions_and_baseline_sum_to_each_flagged_score(spark, small_data):
    contributions_pdf = (
        models.explain_scores(spark, small_data).toPandas().sort_values("position")
    )
    by_transaction = contributions_pdf.groupby("transaction_id")
    assert len(contributions_pdf) and (contributions_pdf.fraud_probability > 0.5).all()
    assert by_transaction.contribution.is_monotonic_decreasing.all()
    reconstructed_scores = (
        by_transaction.contribution.sum() + by_transaction.baseline_probability.first()
    )
    assert np.allclose(reconstructed_scores, by_transaction.fraud_probability.first())
