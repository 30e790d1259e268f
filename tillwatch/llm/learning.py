"""Shared classifier training utilities: bounded sampling of labelled documents and gradient descent."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tillwatch.llm.corpus import null_to_empty
from tillwatch.scratch import materialize

# Maximum fraction of the sample's byte budget that a single text may use.
_MAX_SHARE = 1 / 16


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_examples`` untruncated, labelled texts totalling at most ``max_bytes``.

    Returns the columns ``draw``, ``text`` and ``label``. Documents are selected in order of ``draw``, a hash of their
    id, so the sample doesn't depend on partitioning. Labels other than 0 or 1 are ignored, documents with conflicting
    labels are dropped, and identical examples are deduplicated.
    """
    valid_labels = labels.filter(col(label).isin(0, 1)).select(
        "doc_id", col(label).cast("int").alias("vote")
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("vote").alias("label"), F.max("vote").alias("highest")
    )
    consistent_labels = label_ranges.filter(col("label") == col("highest")).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = (
        consistent_labels.select("doc_id", "label", xxhash64("doc_id").alias("draw"))
        .orderBy("draw")
        .limit(max_examples)
    )

    texts = docs.select("doc_id", null_to_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    eligible_texts = texts.filter(octet_length("text") <= max_bytes * _MAX_SHARE)
    unique_docs = eligible_texts.groupBy("draw", "label").agg(
        F.min("text").alias("text")
    )
    sample = materialize(
        unique_docs.groupBy("text", "label").agg(F.min("draw").alias("draw"))
    )

    total_bytes = 0
    for id_hash, num_bytes in sorted(
        sample.select("draw", octet_length("text")).collect()
    ):
        total_bytes += num_bytes
        if total_bytes > max_bytes:
            return sample.filter(col("draw") < id_hash)
    return sample


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


def minimize_proximal_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    num_steps: int,
    learning_rate: float | np.ndarray,
    l1_penalty: float | np.ndarray = 0.0,
) -> np.ndarray:
    """Minimise an L1-regularised loss using proximal Adam with linear learning rate decay."""
    params = initial_params
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, num_steps + 1):
        grad = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        updated = params - step_size * first_moment / (1 - 0.9**step)
        params = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * l1_penalty, 0
        )
    return params
