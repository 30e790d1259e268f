"""A linear-chain conditional random field (CRF) with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np

from tillwatch.llm.batches import lengths_to_offsets
from tillwatch.llm.learning import minimize_proximal_adam, sigmoid

_STEPS, _RATE, _RIDGE = 300, 0.15, 3e-4


class SequenceBatch(NamedTuple):
    """A batch of sequences: one feature row per element, and the length of each sequence."""

    features: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class ChainField:
    """A linear-chain CRF with emission weights for label 1 and a 2x2 matrix of label transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, sequences: SequenceBatch) -> np.ndarray:
        """Return each element's marginal probability of label 1 given its full sequence."""
        emissions, forward, backward = self._messages(sequences)
        return sigmoid(forward + backward - emissions)

    @classmethod
    def fit(cls, batches: Sequence[tuple[SequenceBatch, np.ndarray]]) -> "ChainField":
        """Maximise the L2-regularised likelihood over batches of sequences with one label per element."""
        batch_iter = cycle(batches)

        def unpack(parameters: np.ndarray) -> ChainField:
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def compute_gradient(parameters: np.ndarray) -> np.ndarray:
            return (
                unpack(parameters).loss_gradient(*next(batch_iter))
                + _RIDGE * parameters
            )

        return unpack(
            minimize_proximal_adam(
                compute_gradient,
                np.zeros(batches[0][0].features.shape[1] + 4),
                _STEPS,
                _RATE,
            )
        )

    def loss_gradient(self, sequences: SequenceBatch, labels: np.ndarray) -> np.ndarray:
        """Return expected minus observed feature and transition counts, averaged over the elements."""
        emissions, forward, backward = self._messages(sequences)
        weight_grad = (
            sigmoid(forward + backward - emissions) - labels
        ) @ sequences.features

        pair_ends = np.flatnonzero(sequence_positions(sequences.lengths))
        pair_scores = (
            forward[pair_ends - 1, None, None] * [[0], [1]]
            + self.transitions
            + backward[pair_ends, None, None] * [0, 1]
        )
        pair_scores = pair_scores.reshape(-1, 4)
        expected = np.exp(
            pair_scores - np.logaddexp.reduce(pair_scores, axis=1, keepdims=True)
        ).sum(axis=0)
        observed = np.bincount(
            2 * labels[pair_ends - 1] + labels[pair_ends], minlength=4
        )
        return np.concatenate([weight_grad, expected - observed]) / max(len(labels), 1)

    def _messages(
        self, sequences: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        emissions = sequences.features @ self.weights
        forward = _forward(emissions, sequences.lengths, self.transitions)
        backward = _forward(
            emissions[::-1], sequences.lengths[::-1], self.transitions.T
        )[::-1]
        return emissions, forward, backward


def sequence_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its sequence."""
    return np.arange(lengths.sum()) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


def _forward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the log odds of each element's label given the sequence up to and including that element.

    The forward recursion is a prefix product of 2x2 matrices. A parallel scan that doubles its stride at each step
    takes log n array operations for a sequence of n elements.
    """
    positions = sequence_positions(lengths)
    products = (positions > 0)[:, None, None] * transitions + emissions[
        :, None, None
    ] * [0, 1]
    stride = 1
    while len(indices := np.flatnonzero(positions >= stride)):
        left = products[indices - stride]
        right = products[indices]
        products[indices] = np.logaddexp(
            left[:, :, :1] + right[:, :1, :], left[:, :, 1:] + right[:, 1:, :]
        )
        stride *= 2
    return products[:, 0, 1] - products[:, 0, 0]
