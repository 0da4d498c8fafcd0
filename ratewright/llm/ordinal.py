"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

A single weight vector maps a text to a latent score, and ordered thresholds divide that scale into grades:
``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 300
_LBFGS_HISTORY_SIZE = 12


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format: parallel arrays of row indices, column indices and values."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one value per column."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one value per row."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)`` for every score (rows) and threshold (columns). Each row sums to the expected grade."""
    return sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and increasing thresholds by maximum likelihood, with a ridge penalty on the weights.

    ``grades`` must contain every integer from 0 to its maximum, which must be at least 1.
    """
    n_weights = features.shape[1]
    n_thresholds = int(grades.max())

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Fit the gaps between thresholds in log space to keep the thresholds ordered.
        gaps = np.exp(params[n_weights + 1 :].clip(-30, 30))
        return params[:n_weights], params[n_weights] + np.cumsum([0, *gaps]), gaps

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds, gaps = unpack(params)
        cutpoints = np.array([-np.inf, *thresholds, np.inf])
        scores = features.times(weights)
        lower_logits = cutpoints[grades] - scores
        upper_logits = scores - cutpoints[grades + 1]
        widths = np.diff(cutpoints)[grades]
        width_factor = -np.expm1(-widths)
        loss = np.sum(
            np.logaddexp(0, lower_logits)
            + np.logaddexp(0, upper_logits)
            - np.log(width_factor)
        )
        d_lower = sigmoid(lower_logits) + (1 - width_factor) / width_factor
        d_upper = -sigmoid(upper_logits) - (1 - width_factor) / width_factor
        d_thresholds = (
            np.bincount(grades, d_lower, len(cutpoints))
            + np.bincount(grades + 1, d_upper, len(cutpoints))
        )[1:-1]
        d_weights = penalty * weights - features.transposed_times(d_lower + d_upper)
        d_threshold_params = np.cumsum(d_thresholds[::-1])[::-1] * [1, *gaps]
        return loss + penalty * (weights @ weights) / 2, np.concatenate(
            (d_weights, d_threshold_params)
        )

    return unpack(_minimise_lbfgs(objective, np.zeros(n_weights + n_thresholds)))[:2]


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) and step @ step > 1e-24:
            step /= 2
        if step @ (grad_diff := trial[1] - gradient) > 1e-12:
            history.append((step, grad_diff))
        improvement = loss - trial[0]
        params, (loss, gradient) = params + step, trial
        if improvement <= 1e-10 * (1 + abs(loss)):
            break
    return params


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
