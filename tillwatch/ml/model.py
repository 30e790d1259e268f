"""The fraud classifier: MLlib gradient-boosted trees and the metadata needed for scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillwatch import files
from tillwatch.errors import DataError
from tillwatch.functions.numbers import integer_divide
from tillwatch.functions.predicates import all_not_null, is_fraud, is_labelled
from tillwatch.ml.features import (
    NON_FEATURE_COLUMNS,
    OWN_COLUMNS,
    FEATURE_BUILDERS,
    feature_value,
    save_feature_names,
    source_column,
)
from tillwatch.ml.layout import repartition_deterministically
from tillwatch.ml.splits import SEED
from tillwatch.scratch import materialize

# Column holding the number of transactions that a pre-aggregated row represents.
FREQUENCY_COLUMN = "copies"
PREDICTION_THRESHOLD = 0.5

_METADATA_SCHEMA = "features array<string>, recipe string, calibrated boolean"
# One in this many training transactions goes to the validation set used to choose the number of trees.
_VALIDATION_MODULUS = 5


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. Upweighting fraud offsets class imbalance but inflates the predicted probabilities.

    Boosting stops early, before reaching ``trees``, once the relative improvement in validation loss falls below
    ``min_gain``. To avoid overitting to individual fraud cases, each leaf must hold a minimum fraction of the total
    weight: ``leaf_frauds`` divided by the fraud count, capped at ``max_leaf_share``.
    """

    trees: int = 100
    depth: int = 6
    learning_rate: float = 0.3
    fraud_weight: int = 20
    bins: int = 256
    min_gain: float = 0.001
    leaf_frauds: int = 50
    max_leaf_share: float = 0.04
    seed: int = SEED


DEFAULT_PARAMS = BoostingParams()


@dataclass(frozen=True)
class FraudModel:
    """A fitted tree ensemble, its ordered feature names, and the name of its feature builder (``recipe``).

    The optional ``calibration`` maps the raw score to a calibrated fraud probability.
    """

    trees: GBTClassificationModel
    features: tuple[str, ...]
    recipe: str = OWN_COLUMNS
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str] = ("amount",),
        settings: BoostingParams = DEFAULT_PARAMS,
        recipe: str = OWN_COLUMNS,
    ) -> "FraudModel":
        """Fit with log loss on the examples that are labelled 0 or 1 and have no null numeric features.

        Identical rows are aggregated into one weighted row. An initial fit on an 80/20 train/validation split chooses
        the number of trees by early stopping; the model is then refitted on all examples with that many trees.
        """
        if forbidden := NON_FEATURE_COLUMNS.intersection(features):
            raise DataError(
                f"Identifiers, names and the label can't be features: {', '.join(sorted(forbidden))}"
            )
        keys = [*_get_input_columns(features), "is_fraud"]
        valid_df = examples.filter(
            is_labelled() & all_not_null(*_filter_numeric_features(features))
        )
        counts_df = materialize(
            valid_df.groupBy(*keys).agg(
                F.sum(row_frequency(examples)).alias(FREQUENCY_COLUMN)
            )
        )
        # Round each row's validation frequency up or down by hash, so that rows with frequency 1 reach both splits.
        val_frequency = integer_divide(
            col(FREQUENCY_COLUMN) + pmod(xxhash64(*keys), lit(_VALIDATION_MODULUS)),
            _VALIDATION_MODULUS,
        )
        fraud_count = F.sum(col(FREQUENCY_COLUMN) * col("is_fraud"))
        row_count, total_count, val_count, fraud_count = counts_df.agg(
            count("*"), F.sum(FREQUENCY_COLUMN), F.sum(val_frequency), fraud_count
        ).first()
        if not row_count:
            raise DataError("There are no labelled rows to train on")

        def build_weighted_df(df: DataFrame, frequency: Column) -> DataFrame:
            weight = frequency * when(is_fraud(), settings.fraud_weight).otherwise(1)
            columns = {
                "features": _assemble_vector(features),
                "label": col("is_fraud").cast("double"),
            }
            return df.filter(frequency > 0).withColumns(
                {**columns, "weight": weight.cast("double")}
            )

        train_df = repartition_deterministically(counts_df, keys, row_count)
        classifier = _build_classifier(settings, fraud_count)
        num_trees = 1
        if 0 < val_count < total_count:
            split_df = train_df.withColumn("validates", explode(lit([False, True])))
            tuning_df = build_weighted_df(
                split_df,
                when(col("validates"), val_frequency).otherwise(
                    col(FREQUENCY_COLUMN) - val_frequency
                ),
            )
            num_trees = classifier.fit(
                tuning_df, {classifier.validationIndicatorCol: "validates"}
            ).getNumTrees
        return cls(
            classifier.setMaxIter(num_trees).fit(
                build_weighted_df(train_df, col(FREQUENCY_COLUMN))
            ),
            tuple(features),
            recipe,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        """Load a model written by ``save``."""
        for subdir in ("trees", "feature_names"):
            files.require_path(spark, f"{path}/{subdir}", "fraud model")
        features, recipe, calibrated = spark.read.json(
            f"{path}/feature_names", _METADATA_SCHEMA
        ).first()
        calibration = (
            IsotonicRegressionModel.load(f"{path}/calibration") if calibrated else None
        )
        return cls(
            GBTClassificationModel.load(f"{path}/trees"),
            tuple(features),
            recipe or OWN_COLUMNS,
            calibration,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its metadata under ``path``, overwriting any existing model."""
        self.trees.write().overwrite().save(f"{path}/trees")
        if self.calibration:
            self.calibration.write().overwrite().save(f"{path}/calibration")
        save_feature_names(
            spark,
            self.features,
            path,
            recipe=self.recipe,
            calibrated=bool(self.calibration),
        )

    def prepare(self, transactions: DataFrame) -> DataFrame:
        """Derive the model's inputs from transactions, using the feature builder it was trained with."""
        return FEATURE_BUILDERS[self.recipe](transactions)

    @property
    def inputs(self) -> list[str]:
        """The input columns required for scoring."""
        return _get_input_columns(self.features)

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add ``fraud_probability`` and ``prediction`` to a batch or streaming DataFrame.

        Both are null if any numeric feature is null. Without calibration, the probability is only useful for ranking.
        With calibration, the uncalibrated score is kept as ``raw_score`` and still determines the prediction.
        """
        if missing := [
            name for name in self.inputs if name not in transactions.columns
        ]:
            raise DataError(
                f"The input lacks columns that the model needs: {', '.join(missing)}"
            )
        trees = self.trees
        probability_params = {
            trees.featuresCol: "_features",
            trees.probabilityCol: "_probability",
            trees.rawPredictionCol: "",
            trees.predictionCol: "",
        }
        scored_df = trees.transform(
            transactions.withColumn("_features", _assemble_vector(self.features)),
            probability_params,
        )
        probability = when(
            all_not_null(*_filter_numeric_features(self.features)),
            vector_to_array("_probability")[1],
        )
        scored_df = scored_df.select(
            *transactions.columns, probability.alias("fraud_probability")
        ).withColumn(
            "prediction", (col("fraud_probability") > PREDICTION_THRESHOLD).cast("int")
        )
        return (
            _apply_calibration(scored_df, self.calibration)
            if self.calibration
            else scored_df
        )


def row_frequency(df: DataFrame) -> Column:
    """Return each row's transaction count: ``FREQUENCY_COLUMN``, or 1 if ``df`` isn't pre-aggregated."""
    return col(FREQUENCY_COLUMN) if FREQUENCY_COLUMN in df.columns else lit(1)


def aggregate_frequencies(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Count rows by amount, label and ``columns`` into ``FREQUENCY_COLUMN``. This suffices for an amount-only model."""
    return df.groupBy(*columns, "amount", "is_fraud").agg(
        count("*").alias(FREQUENCY_COLUMN)
    )


def _get_input_columns(features: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(map(source_column, features)))


def _filter_numeric_features(features: Sequence[str]) -> list[str]:
    return [name for name in features if source_column(name) == name]


def _assemble_vector(features: Sequence[str]) -> Column:
    return array_to_vector(
        array(*[coalesce(feature_value(name), lit(0.0)) for name in features])
    )


def _build_classifier(settings: BoostingParams, fraud_count: int) -> GBTClassifier:
    return GBTClassifier(
        weightCol="weight",
        lossType="logistic",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        maxBins=settings.bins,
        minWeightFractionPerNode=min(
            settings.max_leaf_share, settings.leaf_frauds / max(fraud_count, 1)
        ),
        validationTol=settings.min_gain,
        seed=settings.seed,
    )


def _apply_calibration(
    scored_df: DataFrame, calibration: IsotonicRegressionModel
) -> DataFrame:
    raw_df = scored_df.withColumnRenamed("fraud_probability", "raw_score")
    params = {calibration.featuresCol: "_score", calibration.predictionCol: "_chance"}
    calibrated_df = calibration.transform(
        raw_df.withColumn("_score", coalesce("raw_score", lit(0.0))), params
    )
    return calibrated_df.select(
        *raw_df.columns,
        when(all_not_null("raw_score"), col("_chance")).alias("fraud_probability"),
    )
