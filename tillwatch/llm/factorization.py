"""A second-order factorization machine over binary features (Rendle, 2010)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillwatch.llm.learning import minimize_proximal_adam, sigmoid

_STEPS = 200
_WEIGHT_RATE, _FACTOR_RATE = 0.2, 0.03
# Regularisation strengths, in units of one example's loss. The L1 penalty keeps most weights at exactly zero, so the
# thousands of harmless terms in a long text don't accumulate into a false positive.
_WEIGHT_LASSO = 0.1
_WEIGHT_RIDGE = 0.01
_FACTOR_RIDGE = 2.0
# Fraction of features dropped at each step, so rare terms aren't dominated by the common terms they co-occur with.
_DROPOUT = 0.4


class SparseBinaryMatrix(NamedTuple):
    """A binary matrix with ``height`` rows, stored as the coordinates of its nonzero entries (COO format)."""

    height: int
    rows: np.ndarray
    columns: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, vector[self.columns], self.height)


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log odds as the sum of a bias, each active feature's weight and each active pair's factor dot product."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, examples: SparseBinaryMatrix) -> np.ndarray:
        """Predict the probability of label 1 for each example."""
        return self._forward(examples)[0]

    @classmethod
    def fit(
        cls,
        examples: SparseBinaryMatrix,
        labels: np.ndarray,
        num_features: int,
        rank: int,
    ) -> "FactorizationMachine":
        """Fit the model by minimising the regularised log loss with balanced class weights."""
        sample_weights = len(labels) / (2 * np.bincount(labels)[labels])
        rng = np.random.default_rng(0)

        def expand_groups(bias: float, weights: float, factors: float) -> np.ndarray:
            return np.repeat(
                [bias, weights, factors], [1, num_features, rank * num_features]
            )

        def unpack(parameters: np.ndarray) -> FactorizationMachine:
            return cls(
                parameters[0],
                parameters[1 : num_features + 1],
                parameters[num_features + 1 :].reshape(rank, num_features),
            )

        def compute_gradient(parameters: np.ndarray) -> np.ndarray:
            model = unpack(parameters)
            keep_mask = rng.random(len(examples.rows)) >= _DROPOUT
            rows = examples.rows[keep_mask]
            columns = examples.columns[keep_mask]
            predicted, factor_sums = model._forward(
                SparseBinaryMatrix(examples.height, rows, columns)
            )
            transposed = SparseBinaryMatrix(num_features, columns, rows)
            errors = sample_weights * (predicted - labels)
            weight_grad = transposed.times(errors)
            factor_grad = [
                transposed.times(errors * sums) for sums in factor_sums
            ] - model.factors * weight_grad
            return (
                np.concatenate([[errors.sum()], weight_grad, factor_grad.ravel()])
                + ridge * parameters
            )

        ridge = expand_groups(0, _WEIGHT_RIDGE, _FACTOR_RIDGE)
        lasso = expand_groups(0, _WEIGHT_LASSO, 0)
        initial_parameters = rng.normal(scale=expand_groups(0, 0, 0.01))
        return unpack(
            minimize_proximal_adam(
                compute_gradient,
                initial_parameters,
                _STEPS,
                expand_groups(_WEIGHT_RATE, _WEIGHT_RATE, _FACTOR_RATE),
                lasso,
            )
        )

    def _forward(
        self, examples: SparseBinaryMatrix
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        # The sum of pairwise interactions equals (square of the sum - sum of the squares) / 2.
        factor_sums = [examples.times(factor) for factor in self.factors]
        linear_terms = examples.times(self.weights - (self.factors**2).sum(axis=0) / 2)
        return (
            sigmoid(
                self.bias + linear_terms + sum(sums**2 for sums in factor_sums) / 2
            ),
            factor_sums,
        )
