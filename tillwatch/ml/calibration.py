"""Calibrate the weighted model's inflated scores into fraud probabilities, so that expected losses can be summed."""

from dataclasses import replace

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.predicates import (
    all_not_null,
    is_fraud,
    is_labelled,
    is_payment,
)
from tillwatch.ml.evaluation import count_where
from tillwatch.ml.model import (
    FREQUENCY_COLUMN,
    DEFAULT_PARAMS,
    BoostingParams,
    FraudModel,
    aggregate_frequencies,
)
from tillwatch.ml.splits import assign_fold, is_held_out
from tillwatch.ml.validation import score_out_of_fold
from tillwatch.scratch import materialize


def fit_calibrated(
    examples: DataFrame, settings: BoostingParams = DEFAULT_PARAMS, num_folds: int = 3
) -> FraudModel:
    """Fit an amount model with an isotonic calibration from its score to the observed fraud rate.

    The model is fitted on all examples, and the calibration on out-of-fold scores.
    """
    frequencies = materialize(
        aggregate_frequencies(
            examples.filter(is_labelled() & all_not_null("amount")),
            assign_fold(num_folds).alias("fold"),
        )
    )
    fraud_rate_by_score = (
        score_out_of_fold(frequencies, num_folds, [settings])
        .groupBy("fraud_probability")
        .agg(
            F.sum(FREQUENCY_COLUMN).alias("weight"),
            (count_where(frequencies, is_fraud()) / F.sum(FREQUENCY_COLUMN)).alias(
                "label"
            ),
        )
    )
    isotonic = IsotonicRegression(featuresCol="fraud_probability", weightCol="weight")
    return replace(
        FraudModel.fit(frequencies, settings=settings),
        calibration=isotonic.fit(fraud_rate_by_score),
    )


def train_calibrated(
    transactions: DataFrame, model_path: str, settings: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Fit a calibrated model on the training payments, save it, and return the scored holdout set."""
    payments = transactions.filter(is_payment() & is_labelled())
    model = fit_calibrated(payments.filter(~is_held_out()), settings)
    model.save(transactions.sparkSession, model_path)
    return model.score(payments.filter(is_held_out()))
