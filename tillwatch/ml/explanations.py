"""Explain the scores of flagged transactions with per-feature contributions.

Each tree node's value is the mean target of the training rows that reached it. Along a transaction's decision path,
the change in value at each split is attributed to the split feature. The cost scales with the depth and number of
trees, not with the number of features.
"""

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    from_json,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from tillwatch.functions.barrier import optimization_barrier
from tillwatch.functions.numbers import ratio_or_zero
from tillwatch.ml.features import feature_value, source_column
from tillwatch.ml.model import FraudModel

_NODES_SCHEMA = "array<struct<feature: int, threshold: double, left: int, right: int, log_odds: double>>"
_NO_FEATURE = -1


def explain_flagged(transactions: DataFrame, model_path: str) -> DataFrame:
    """Return one row per flagged transaction and model input, with its value, ``contribution`` and ``position``.

    Position 1 has the largest contribution. Contributions sum to ``fraud_probability`` minus ``baseline_probability``
    (the prediction before any split), both uncalibrated. One-hot indicators are attributed together to their source
    column.
    """
    model = FraudModel.load(transactions.sparkSession, model_path)
    nodes, roots = _load_tree_nodes(transactions.sparkSession, model, model_path)
    baseline = 1 / (1 + math.exp(-sum(nodes[root]["log_odds"] for root in roots)))
    probability = col("raw_score" if model.calibration else "fraud_probability")

    flagged_df = model.score(model.prepare(transactions)).filter(col("prediction") == 1)
    attributed_df = flagged_df.withColumn(
        "credits", optimization_barrier(_feature_contributions(model, nodes, roots))
    )
    scale = ratio_or_zero(
        probability - baseline, aggregate("credits", lit(0.0), lambda acc, x: acc + x)
    )
    contributions = [
        struct(
            (col("credits")[index] * scale).alias("contribution"),
            lit(name).alias("feature"),
            col(name).cast("string").alias("feature_value"),
        )
        for index, name in enumerate(model.inputs)
    ]
    ranked_df = attributed_df.select(
        "*",
        posexplode(sort_array(array(*contributions), asc=False)).alias(
            "index", "effect"
        ),
    )
    return ranked_df.select(
        "transaction_id",
        probability.alias("fraud_probability"),
        lit(baseline).alias("baseline_probability"),
        (col("index") + 1).alias("position"),
        "effect.feature",
        "effect.feature_value",
        "effect.contribution",
    )


def _load_tree_nodes(
    spark: SparkSession, model: FraudModel, model_path: str
) -> tuple[list[dict], list[int]]:
    """Load the saved MLlib trees and return a flat list of their nodes and the indices of the roots."""
    node_rows = (
        spark.read.parquet(f"{model_path}/trees/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    node_indices = {(row.treeID, row.id): index for index, row in enumerate(node_rows)}
    weights = model.trees.treeWeights
    nodes = [
        {
            "feature": row.split.featureIndex,
            "threshold": next(iter(row.split.leftCategoriesOrThreshold), None),
            "left": node_indices.get((row.treeID, row.leftChild)),
            "right": node_indices.get((row.treeID, row.rightChild)),
            "log_odds": 2 * weights[row.treeID] * row.prediction,
        }
        for row in node_rows
    ]
    return nodes, [node_indices[tree_id, 0] for tree_id in range(len(weights))]


def _feature_contributions(
    model: FraudModel, nodes: list[dict], roots: list[int]
) -> Column:
    """Return an array of each model input's contribution to the row's log odds."""
    node_array = from_json(lit(json.dumps(nodes)), _NODES_SCHEMA)
    values = array(*map(feature_value, model.features))
    feature_to_input = lit(
        [model.inputs.index(source_column(name)) for name in model.features]
    )

    def make_state(node_index: Column, contributions: Column) -> Column:
        return struct(node_index.alias("place"), contributions.alias("credits"))

    def descend(state: Column, _: Column) -> Column:
        node = node_array[state["place"]]
        child = when(
            values[node["feature"]] <= node["threshold"], node["left"]
        ).otherwise(node["right"])
        delta = node_array[child]["log_odds"] - node["log_odds"]
        input_index = feature_to_input[node["feature"]]
        contributions = transform(
            state["credits"],
            lambda x, i: x + when(i == input_index, delta).otherwise(0),
        )
        return when(node["feature"] == _NO_FEATURE, state).otherwise(
            make_state(child, contributions)
        )

    def traverse_tree(acc: Column, root: Column) -> Column:
        return aggregate(
            array_repeat(root, model.trees.getMaxDepth()),
            make_state(root, acc),
            descend,
        )["credits"]

    return aggregate(lit(roots), lit([0.0] * len(model.inputs)), traverse_tree)
