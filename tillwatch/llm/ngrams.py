"""Hash the n-grams of a batch of texts to 64-bit keys, and compute text probabilities from the keys' counts."""

from typing import NamedTuple

import numpy as np

from tillwatch.llm.batches import lengths_to_offsets
from tillwatch.llm.words import hash_words, mix64, split_on_whitespace

# End-of-text token, also used as the context of a text's first word. It can never equal a real word.
_END_MARKER = b"\n"


class Ngrams(NamedTuple):
    """Hashed n-grams: ``keys[n - 1, i]`` is the n-gram ending at token i, and text j starts at token ``edges[j]``."""

    keys: np.ndarray
    edges: np.ndarray


class Smoothing(NamedTuple):
    """Smoothing parameters: total and distinct training token counts, and the lower-order prior's pseudo-count."""

    tokens: int
    vocabulary: int
    prior: float


def extract_ngrams(texts: list[bytes], order: int) -> Ngrams:
    """Return the keys of all n-grams up to ``order``. Unigram keys are odd and higher-order keys are even."""
    documents = [
        hash_words([*split_on_whitespace(text), _END_MARKER]) for text in texts
    ]
    tokens = np.concatenate(documents) | 1
    offsets = lengths_to_offsets([len(document) for document in documents])
    keys = [tokens]
    for length in range(2, order + 1):
        keys.append(
            mix64(
                mix64(_lag_within_text(keys[-1], offsets, tokens[-1]) + length) + tokens
            )
            << 1
        )
    return Ngrams(np.stack(keys), offsets)


def is_unigram(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the unigram keys."""
    return keys & 1 == 1


def compute_text_scores(
    offsets: np.ndarray,
    exact_counts: np.ndarray,
    estimated_counts: np.ndarray,
    smoothing: Smoothing,
) -> dict:
    """Compute per-text ``n_tokens``, ``n_known``, ``base_score`` and ``score`` from counts aligned with ``Ngrams.keys``."""
    denominator = smoothing.tokens + smoothing.vocabulary + 1
    counts = estimated_counts[0]
    probability = np.minimum((counts + 1) / denominator, 1)
    for higher_order_counts in estimated_counts[1:]:
        context_counts = _lag_within_text(counts, offsets, estimated_counts[0, -1])
        # An n-gram can't be more frequent than its prefix or suffix. This cap removes many of the filter's false positives.
        counts = np.minimum(higher_order_counts, np.minimum(counts, context_counts))
        probability = (counts + smoothing.prior * probability) / (
            context_counts + smoothing.prior
        )
    return {
        "n_tokens": np.diff(offsets),
        "n_known": np.add.reduceat(exact_counts > 0, offsets[:-1], dtype=np.int64),
        "base_score": np.add.reduceat(
            np.log10((exact_counts + 1) / denominator), offsets[:-1]
        ),
        "score": np.add.reduceat(np.log10(probability), offsets[:-1]),
    }


def _lag_within_text(
    values: np.ndarray, offsets: np.ndarray, fill_value: np.generic
) -> np.ndarray:
    """Lag ``values`` by one token, using ``fill_value`` at the start of each text."""
    lagged = np.roll(values, 1)
    lagged[offsets[:-1]] = fill_value
    return lagged
