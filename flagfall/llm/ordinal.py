"""Cumulative-link ordinal regression on sparse features.

A single weight vector scores each example, and ordered thresholds divide the scores into grades:
P(grade > k) = sigmoid(score - threshold k) (McCullagh, "Regression Models for Ordinal Data", 1980).
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

WEIGHT_PENALTY = 0.1
# Keeps a threshold finite when a grade has no examples.
THRESHOLD_PENALTY = 1e-3
TOLERANCE = 1e-8
LBFGS_HISTORY_SIZE = 20


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``height`` rows."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.height
        ).astype(float)


class OrdinalModel(NamedTuple):
    """Feature weights shared by all grades, and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return P(grade > k) for each row and threshold. Each row sums to its expected grade."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def fit_ordinal(
    features: SparseRows, dim: int, grades: np.ndarray, num_grades: int
) -> OrdinalModel:
    """Fit the model by maximising the L2-penalised likelihood. Grades range from 0 to ``num_grades`` - 1."""
    num_thresholds = num_grades - 1

    def unpack(params: np.ndarray) -> OrdinalModel:
        # Thresholds after the first are parameterised as positive increments, which keeps them ordered.
        deltas = np.r_[params[0], np.logaddexp(0, params[1:num_thresholds]) + TOLERANCE]
        return OrdinalModel(params[num_thresholds:], np.cumsum(deltas))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        bounds = np.r_[-np.inf, thresholds, np.inf]
        scores = features.times(weights)
        lower = bounds[grades] - scores
        upper = bounds[grades + 1] - scores
        gap_factor = -np.expm1(lower - upper)
        loss = np.sum(
            np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)
        )
        loss += (
            WEIGHT_PENALTY * weights @ weights
            + THRESHOLD_PENALTY * thresholds @ thresholds
        ) / 2

        d_lower = _sigmoid(lower) + (1 / gap_factor - 1)
        d_upper = -_sigmoid(-upper) - (1 / gap_factor - 1)
        d_weights = np.bincount(
            features.columns, -(d_lower + d_upper)[features.rows] * features.values, dim
        )
        d_thresholds = (
            np.bincount(grades, d_lower, num_grades)[1:]
            + np.bincount(grades, d_upper, num_grades)[:-1]
        )
        d_deltas = np.cumsum((d_thresholds + THRESHOLD_PENALTY * thresholds)[::-1])[
            ::-1
        ]
        return (
            loss,
            np.r_[
                d_deltas * np.r_[1, _sigmoid(params[1:num_thresholds])],
                d_weights + WEIGHT_PENALTY * weights,
            ],
        )

    return unpack(_minimize(loss_and_gradient, np.zeros(num_thresholds + dim)))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise the objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    while True:
        step = _newton_step(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if loss - trial[0] <= TOLERANCE * max(1, loss):
            return params + step
        if (grad_diff := trial[1] - gradient) @ step > 0:
            history.append((step, grad_diff))
        params, (loss, gradient) = params + step, trial


def _newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / max(1, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
