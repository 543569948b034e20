"""Cumulative-link ordinal regression: P(grade > k) = sigmoid(x . weights - thresholds[k])."""

from dataclasses import dataclass

import numpy as np

from tillwise.llm.training import minimise_with_adam

_NUM_ITERATIONS = 600
_LEARNING_RATE = 0.3
_MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``A @ vector``."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``A.T @ vector``."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


@dataclass(frozen=True)
class OrdinalModel:
    """A proportional-odds model: one weight vector and increasing thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseMatrix) -> np.ndarray:
        """Return ``P(grade > k)`` for each row and threshold ``k``."""
        logits = features.times(self.weights)[:, None] - self.thresholds
        return (1 + np.tanh(logits / 2)) / 2


def fit_ordinal(
    features: SparseMatrix, grades: np.ndarray, penalties: np.ndarray
) -> OrdinalModel:
    """Fit a model to zero-based grades by maximum likelihood, with a per-weight L1 penalty.

    Weights are constrained to be non-negative, so a feature can only raise a grade.
    """
    n_features = features.shape[1]
    n_thresholds = int(grades.max(initial=1))
    row_indices = np.arange(len(grades))

    def build_model(params: np.ndarray) -> OrdinalModel:
        return OrdinalModel(params[:n_features], np.cumsum(params[n_features:]))

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        exceedance = np.pad(build_model(params).exceedance(features), ((0, 0), (1, 1)))
        exceedance[:, 0] = 1
        p_at_least = exceedance[row_indices, grades]
        p_above = exceedance[row_indices, grades + 1]
        likelihood = p_at_least - p_above + 1e-12
        lower_term = p_at_least * (1 - p_at_least) / likelihood
        upper_term = p_above * (1 - p_above) / likelihood
        weight_grad = features.transposed_times(upper_term - lower_term) + penalties
        threshold_grad = (
            np.bincount(grades, lower_term, n_thresholds + 1)[1:]
            - np.bincount(grades, upper_term, n_thresholds + 1)[:-1]
        )
        return np.concatenate((weight_grad, np.cumsum(threshold_grad[::-1])[::-1]))

    # Parameter layout: the weights, the first threshold, then the gaps between thresholds.
    initial_params = np.concatenate((np.zeros(n_features), np.ones(n_thresholds)))
    lower_bounds = np.concatenate(
        (np.zeros(n_features), [-np.inf], np.full(n_thresholds - 1, _MIN_THRESHOLD_GAP))
    )
    return build_model(
        minimise_with_adam(
            compute_gradient,
            initial_params,
            _NUM_ITERATIONS,
            _LEARNING_RATE,
            lower_bounds,
        )
    )
