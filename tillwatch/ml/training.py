"""Training and scoring jobs. Each training job fits on the training set only, saves the model, and scores the test set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.functions.predicates import all_not_null, is_labelled, is_payment
from tillwatch.jobs.reporting import Counts, report
from tillwatch.ml.features import (
    CONTEXT,
    CONTEXT_FEATURES,
    HISTORY,
    HISTORY_FEATURES,
    OWN_COLUMNS,
    get_type_indicator_names,
    with_context,
    with_history_features,
)
from tillwatch.ml.model import (
    DEFAULT_PARAMS,
    BoostingParams,
    FraudModel,
    aggregate_frequencies,
)
from tillwatch.ml.splits import is_held_out
from tillwatch.scratch import materialize
from tillwatch.sources.tables import Table


def train_on_amount(
    transactions: DataFrame, model_path: str, settings: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Train on amount only, scanning the transactions once, and return the scored, pre-aggregated held-out rows."""
    counts_df = materialize(
        aggregate_frequencies(_prepare_examples(transactions), "held_out")
    )
    return _fit_and_score(counts_df, ["amount"], model_path, settings)


def train_on_types(
    transactions: DataFrame, model_path: str, settings: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Train on amount and the one-hot encoded types seen in training, and return the scored held-out rows."""
    examples = _prepare_examples(transactions)
    features = ["amount", *get_type_indicator_names(examples.filter(~col("held_out")))]
    return _fit_and_score(examples, features, model_path, settings)


def train_on_context(
    transactions: DataFrame, model_path: str, settings: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Train on amount, type, hour and location share, and return the scored held-out rows."""
    examples = materialize(_prepare_examples(with_context(transactions)))
    features = [
        *CONTEXT_FEATURES,
        *get_type_indicator_names(examples.filter(~col("held_out"))),
    ]
    return _fit_and_score(examples, features, model_path, settings, CONTEXT)


def train_on_history(
    staged: DataFrame, model_path: str, settings: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Train on the amount, account history and merchant risk, and return the scored held-out payments."""
    payments = staged.filter(is_payment() & is_labelled())
    examples = materialize(
        _prepare_examples(with_history_features(payments, usable_label=~is_held_out()))
    )
    return _fit_and_score(examples, HISTORY_FEATURES, model_path, settings, HISTORY)


def score_table(
    transactions: DataFrame, model_path: str, scores_table: Table
) -> Counts:
    """Load a saved model and overwrite ``scores_table`` with each transaction's id, model inputs and score.

    Derived features, such as account history, are computed from the given transactions.
    """
    model = FraudModel.load(transactions.sparkSession, model_path)
    features_df = model.prepare(transactions)
    unused_columns = [
        name
        for name in features_df.columns
        if name not in ("transaction_id", *model.inputs)
    ]
    scored_df = model.score(features_df).drop(*unused_columns)
    return report("scoring", rows_scored=scores_table.replace(scored_df))


def _prepare_examples(transactions: DataFrame) -> DataFrame:
    return transactions.filter(
        all_not_null("transaction_id", "amount") & is_labelled()
    ).withColumn("held_out", is_held_out())


def _fit_and_score(
    examples: DataFrame,
    features: Sequence[str],
    model_path: str,
    settings: BoostingParams,
    recipe: str = OWN_COLUMNS,
) -> DataFrame:
    model = FraudModel.fit(
        examples.filter(~col("held_out")), features, settings, recipe
    )
    model.save(examples.sparkSession, model_path)
    return model.score(examples.filter("held_out")).drop("held_out")
