"""Evaluate the amount-only model with k-fold cross-validation and walk-forward backtesting.

Payments are scanned once and pre-aggregated by amount. The resulting small fits run in parallel.
"""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, min_by, struct

from tillwatch.functions.numbers import ratio_or_zero
from tillwatch.functions.predicates import (
    all_not_null,
    is_fraud,
    is_labelled,
    is_payment,
)
from tillwatch.functions.times import truncate_to_week
from tillwatch.ml.evaluation import count_where
from tillwatch.ml.model import (
    FREQUENCY_COLUMN,
    DEFAULT_PARAMS,
    BoostingParams,
    FraudModel,
    aggregate_frequencies,
)
from tillwatch.ml.splits import assign_fold
from tillwatch.scratch import materialize
from tillwatch.sources.tables import create_empty_df

_PARALLEL_FITS = 8
_BACKTEST_SCHEMA = "week_start date, train_rows bigint, test_rows bigint, test_frauds bigint, flagged bigint, caught bigint"

Trial = TypeVar("Trial")


def score_out_of_fold(
    counts_df: DataFrame, num_folds: int, param_grid: Iterable[BoostingParams]
) -> DataFrame:
    """For each parameter set, score each ``fold`` with a model fitted on the other folds and add ``fraud_weight``."""

    def score_fold(trial: tuple[BoostingParams, int]) -> DataFrame:
        settings, fold = trial
        model = FraudModel.fit(counts_df.filter(col("fold") != fold), settings=settings)
        scored_df = model.score(counts_df.filter(col("fold") == fold))
        return scored_df.withColumn("fraud_weight", lit(settings.fraud_weight))

    trials = [(settings, fold) for settings in param_grid for fold in range(num_folds)]
    return reduce(
        DataFrame.union, _run_in_parallel(counts_df.sparkSession, score_fold, trials)
    )


def cross_validate_weights(
    transactions: DataFrame,
    weights: Iterable[int] = (1, 5, 20),
    num_folds: int = 3,
    settings: BoostingParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Return metrics per fraud weight and fold. ``chosen`` marks the smallest weight with the highest mean F1."""
    payments = transactions.filter(is_payment() & is_labelled())
    # Zero-frequency placeholder rows keep empty folds in the result.
    placeholders_df = transactions.sparkSession.range(
        num_folds, numPartitions=1
    ).select(col("id").cast("int").alias("fold"), lit(0).alias(FREQUENCY_COLUMN))
    per_fold_df = aggregate_frequencies(payments, assign_fold(num_folds).alias("fold"))
    counts_df = materialize(
        per_fold_df.unionByName(placeholders_df, allowMissingColumns=True)
    )
    scored_df = score_out_of_fold(
        counts_df,
        num_folds,
        [replace(settings, fraud_weight=weight) for weight in weights],
    )
    outcomes_df = _aggregate_outcomes(scored_df, "fraud_weight", "fold")
    f1 = ratio_or_zero(2 * col("caught"), col("flagged") + col("test_frauds"))
    results_df = materialize(outcomes_df.withColumn("f1", f1))
    mean_f1_df = results_df.groupBy("fraud_weight").agg(avg("f1").alias("mean_f1"))
    best_weight = mean_f1_df.agg(
        min_by("fraud_weight", struct(-col("mean_f1"), "fraud_weight"))
    ).scalar()
    return results_df.withColumn("chosen", col("fraud_weight") == best_weight)


def weekly_backtest(
    staged: DataFrame, settings: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Backtest weekly retraining by evaluating each ingestion week with a model fitted on all prior weeks.

    Weeks are skipped until the training data contains both classes.
    """
    payments = staged.filter(is_payment() & is_labelled() & all_not_null("ingested_at"))
    counts_df = materialize(
        aggregate_frequencies(
            payments, truncate_to_week("ingested_at").alias("week_start")
        )
    )
    weekly_totals_df = counts_df.groupBy("week_start").agg(
        count_where(counts_df, lit(True)), count_where(counts_df, is_fraud())
    )
    trials = []
    cumulative_rows = 0
    cumulative_frauds = 0
    for week, row_count, fraud_count in sorted(weekly_totals_df.collect()):
        if 0 < cumulative_frauds < cumulative_rows:
            trials.append((week, cumulative_rows))
        cumulative_rows = cumulative_rows + row_count
        cumulative_frauds = cumulative_frauds + fraud_count

    def backtest_week(trial: tuple[date, int]) -> DataFrame:
        week, train_rows = trial
        model = FraudModel.fit(
            counts_df.filter(col("week_start") < week), settings=settings
        )
        scored_df = model.score(counts_df.filter(col("week_start") == week))
        return _aggregate_outcomes(
            scored_df.withColumn("train_rows", lit(train_rows)),
            "week_start",
            "train_rows",
        )

    spark = staged.sparkSession
    return reduce(
        DataFrame.union,
        _run_in_parallel(spark, backtest_week, trials),
        create_empty_df(spark, _BACKTEST_SCHEMA),
    )


def _aggregate_outcomes(scored_df: DataFrame, *keys: str) -> DataFrame:
    is_flagged = col("prediction") == 1
    return scored_df.groupBy(*keys).agg(
        count_where(scored_df, lit(True)).alias("test_rows"),
        count_where(scored_df, is_fraud()).alias("test_frauds"),
        count_where(scored_df, is_flagged).alias("flagged"),
        count_where(scored_df, is_flagged & is_fraud()).alias("caught"),
    )


def _run_in_parallel(
    spark: SparkSession,
    run_trial: Callable[[Trial], DataFrame],
    trials: Iterable[Trial],
) -> list[DataFrame]:
    with ThreadPoolExecutor(_PARALLEL_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_trial), trial)
            for trial in trials
        ]
        return [future.result() for future in futures]
