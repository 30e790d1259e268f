"""Toxicity scoring with a factorization machine over hashed terms.

Some texts are toxic only through a combination of terms, such as an insult together with the mention of a group. A
linear model can't capture these interactions; a factorization machine gives every pair of terms its own weight. The
terms of a text are its words and their prefixes, which let the model generalize to other forms of a known word.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    desc,
    explode,
    lit,
    log,
    try_divide,
    zeroifnull,
)

from tillwatch.llm.batches import to_list_array, lengths_to_segment_ids, map_texts
from tillwatch.llm.corpus import to_utf8_bytes
from tillwatch.llm.factorization import FactorizationMachine, SparseBinaryMatrix
from tillwatch.llm.learning import labelled_sample
from tillwatch.llm.words import split_normalized_words, hash_words, mix64
from tillwatch.scratch import temporary_scratch

_STEM_BYTES = (4, 6)
# Log-likelihood ratio threshold for selecting a term. One in 200 unrelated terms passes it by chance.
_MIN_EVIDENCE = 4.0
# A term can be uninformative alone but matter in an interaction, so also keep the most frequent terms in toxic texts.
_COMMON_TERMS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of hashed terms and the factorization machine that uses them as features."""

    terms: pd.Index
    machine: FactorizationMachine


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    rank: int = 4,
    max_terms: int = 2_000,
    max_examples: int = 10_000,
    max_bytes: int = 64 << 20,
) -> ToxicityModel:
    """Fit a model with ``rank`` factors per term to ``labels``, which has a ``doc_id`` and a 0 or 1 in ``label``.

    Training uses a sample of at most ``max_examples`` labelled documents and ``max_bytes`` of text. The features are
    its frequent terms plus up to ``max_terms`` of its most informative ones. With no examples, every text scores 0.5.
    """
    with temporary_scratch(docs.sparkSession):
        sample = labelled_sample(docs, labels, label, max_examples, max_bytes)
        terms = _select_informative_terms(sample, max_terms)

        def featurize(texts: list[bytes]) -> pa.Array:
            batch_matrix = _extract_features(texts, terms)
            return to_list_array(
                batch_matrix.columns,
                np.bincount(batch_matrix.rows, minlength=len(texts)),
            )

        featurized = sample.select(
            "draw",
            "label",
            map_texts(featurize, "array<bigint>", to_utf8_bytes()).alias("features"),
        )
        examples = featurized.toArrow().sort_by("draw")
    features = examples["features"].combine_chunks()
    matrix = SparseBinaryMatrix(
        len(features),
        features.value_parent_indices().to_numpy(),
        features.flatten().to_numpy(),
    )
    return ToxicityModel(
        terms,
        FactorizationMachine.fit(
            matrix, examples["label"].to_numpy(), len(terms), rank
        ),
    )


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return the probability that the full text is toxic. Null or empty text is scored as having no known terms."""
    return map_texts(
        lambda texts: model.machine.probabilities(
            _extract_features(texts, model.terms)
        ),
        "double",
        to_utf8_bytes(text),
    )


def _select_informative_terms(sample: DataFrame, max_terms: int) -> pd.Index:
    """Select the terms with the highest mutual information with the label, plus the most frequent in toxic texts."""
    num_docs, num_toxic = sample.agg(F.count("*"), count_if(col("label") == 1)).first()
    terms = explode(
        array_distinct(map_texts(_hash_terms, "array<bigint>", to_utf8_bytes()))
    ).alias("term")
    counts = (
        sample.select("label", terms)
        .groupBy("term")
        .agg(F.count("*").alias("all"), F.sum("label").alias("toxic"))
    )

    def entropy(positives: Column, total: Column) -> Column:
        return sum(
            zeroifnull(count * log(try_divide(total, count)))
            for count in (positives, total - positives)
        )

    conditional_entropy = entropy(col("toxic"), col("all")) + entropy(
        num_toxic - col("toxic"), num_docs - col("all")
    )
    scored = counts.withColumn(
        "evidence", entropy(lit(num_toxic), lit(num_docs)) - conditional_entropy
    )
    informative = (
        scored.where(col("evidence") > _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    frequent = scored.orderBy(desc("toxic"), "term").limit(_COMMON_TERMS)
    return pd.Index(
        sorted({row.term for row in informative.union(frequent).collect()}), np.int64
    )


def _hash_terms(texts: list[bytes]) -> pa.ListArray:
    word_sets = [set(split_normalized_words(text)) for text in texts]
    words = [word for word_set in word_sets for word in word_set]
    prefixes = np.array(words, "S8").view("<u8")
    stems = [
        mix64(prefixes & (256**length - 1) | length << 56) for length in _STEM_BYTES
    ]
    terms = np.stack([hash_words(words), *stems], axis=1)
    return to_list_array(
        terms.ravel().view(np.int64),
        [terms.shape[1] * len(word_set) for word_set in word_sets],
    )


def _extract_features(texts: list[bytes], vocabulary: pd.Index) -> SparseBinaryMatrix:
    terms = _hash_terms(texts)
    rows = lengths_to_segment_ids(terms.value_lengths().to_numpy())
    columns = vocabulary.get_indexer(terms.values.to_numpy())
    packed_indices = np.unique((rows << 32 | columns)[columns >= 0])
    return SparseBinaryMatrix(
        len(texts), packed_indices >> 32, packed_indices & 0xFFFFFFFF
    )
