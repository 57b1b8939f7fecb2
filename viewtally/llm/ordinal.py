"""Cumulative-link (proportional-odds) regression on sparse features.

A single weight vector scores each row, and increasing thresholds map scores to ordinal grades:
``P(grade > k) = sigmoid(score - thresholds[k])``. With two grades this is logistic regression.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 300
_LBFGS_HISTORY_SIZE = 10
_CONVERGENCE_TOLERANCE = 1e-9

# Weak L2 regularisation keeps the thresholds finite when a grade never occurs.
_THRESHOLD_PENALTY = 0.01


class CooMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def fit_cumulative_link(
    features: CooMatrix,
    n_features: int,
    grades: np.ndarray,
    n_grades: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood weights and thresholds under a ridge ``penalty``."""
    rows, columns, values = features
    # Precondition by feature scale, or frequent features would slow convergence for rare ones.
    scale = 1 / np.sqrt(np.bincount(columns, values**2, n_features) / 50 + penalty)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split ``params`` into weights and threshold gaps.

        Thresholds are parameterised as the first value followed by log gaps to keep them ordered.
        """
        threshold_params = params[n_features:]
        gaps = np.concatenate(
            [threshold_params[:1], np.exp(threshold_params[1:].clip(-30, 30))]
        )
        return params[:n_features] * scale, gaps

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, gaps = unpack_params(params)
        thresholds = np.cumsum(gaps)
        scores = np.bincount(rows, values * weights[columns], len(grades))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = edges[grades] - scores
        upper = edges[grades + 1] - scores
        # Factor sigmoid(upper) - sigmoid(lower) as a product for numerical stability in the tails.
        odds_ratio = np.exp(lower - upper)
        loss = np.sum(
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log1p(-odds_ratio)
        )
        gap_term = odds_ratio / (1 - odds_ratio)
        grad_lower = sigmoid(lower) + gap_term
        grad_upper = -sigmoid(-upper) - gap_term

        grad_edges = np.bincount(grades, grad_lower, n_grades + 1)
        grad_edges = grad_edges + np.bincount(grades + 1, grad_upper, n_grades + 1)
        grad_gaps = np.cumsum(
            (grad_edges[1:-1] + _THRESHOLD_PENALTY * thresholds)[::-1]
        )[::-1]
        grad_gaps[1:] *= gaps[1:]
        grad_weights = np.bincount(
            columns, -values * (grad_lower + grad_upper)[rows], n_features
        )
        loss += (
            penalty * weights @ weights + _THRESHOLD_PENALTY * thresholds @ thresholds
        ) / 2
        return loss, np.concatenate(
            [(grad_weights + penalty * weights) * scale, grad_gaps]
        )

    weights, gaps = unpack_params(
        _minimise_lbfgs(loss_and_gradient, np.zeros(n_features + n_grades - 1))
    )
    return weights, np.cumsum(gaps)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run limited-memory BFGS with a backtracking line search."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        with np.errstate(divide="ignore", invalid="ignore"):
            while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
                gradient @ step
            ):
                step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        improvement = loss - trial[0]
        params, (loss, gradient) = params + step, trial
        if improvement <= _CONVERGENCE_TOLERANCE * max(loss, 1):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
