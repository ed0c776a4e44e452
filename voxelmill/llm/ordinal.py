"""Cumulative-link (proportional odds) regression on sparse features.

The probability that an example's grade exceeds ``g`` is ``sigmoid(margin - thresholds[g])``. The margin is a weighted
sum of its features, shared by all thresholds, and the thresholds increase with the grade.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# A fit converges when every gradient component is below this many standard errors. The step limit is only a safeguard.
_TOLERANCE = 1e-4
_MAX_STEPS = 20_000
_LBFGS_HISTORY_SIZE = 20


class SparseRows(NamedTuple):
    """Sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], n_rows)


class OrdinalFit(NamedTuple):
    """Fitted non-negative weights, and one threshold between each pair of adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray
    converged: bool


def fit_ordinal(
    features: SparseRows, n_features: int, grades: np.ndarray, l1: float, l2: float
) -> OrdinalFit:
    """Minimise the summed negative log likelihood plus ``l1 * sum(w) + l2 / 2 * sum(w ** 2)``.

    The thresholds are kept in order by learning the logarithms of the gaps between them.
    """
    _, ranks = np.unique(grades, return_inverse=True)
    cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    init_thresholds = np.log(cdf / (1 - cdf))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        spacing = params[n_features:]
        loss, margin_grad, threshold_grad = _negative_log_likelihood(
            features.times(weights, len(ranks)), _thresholds(spacing), ranks
        )
        weight_grad = np.bincount(
            features.columns, features.values * margin_grad[features.rows], n_features
        )
        spacing_grad = np.cumsum(threshold_grad[::-1])[::-1]
        spacing_grad[1:] *= np.exp(spacing[1:])
        return loss + weights @ (l1 + l2 / 2 * weights), np.concatenate(
            [weight_grad + l1 + l2 * weights, spacing_grad]
        )

    hessian_diag = np.append(
        np.bincount(features.columns, features.values**2, n_features) + 1,
        [len(ranks)] * len(init_thresholds),
    )
    params = np.concatenate(
        [np.zeros(n_features), init_thresholds[:1], np.log(np.diff(init_thresholds))]
    )
    params, converged = _minimise(objective, params, hessian_diag, n_features)
    return OrdinalFit(params[:n_features], _thresholds(params[n_features:]), converged)


def _minimise(
    objective: Callable, params: np.ndarray, hessian_diag: np.ndarray, n_bounded: int
) -> tuple[np.ndarray, bool]:
    """Run projected L-BFGS from a diagonal Hessian estimate, keeping the first ``n_bounded`` params non-negative."""
    lower_bounds = np.where(np.arange(len(params)) < n_bounded, 0, -np.inf)
    (loss, grad), history = objective(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        free = (params > lower_bounds) | (grad < 0)
        if np.abs(free * grad / np.sqrt(hessian_diag)).max() < _TOLERANCE:
            return params, True
        direction = _newton_step(
            free * grad, [(free * s, free * y) for s, y in history], hessian_diag
        )
        for n_backtracks in range(60):
            trial_params = np.maximum(
                params - direction / max(np.abs(direction).max(), 1) / 2**n_backtracks,
                lower_bounds,
            )
            trial_loss, trial_grad = objective(trial_params)
            if trial_loss < loss + 1e-4 * min(grad @ (trial_params - params), 0):
                break
        else:
            if not history:
                break
            history.clear()
            continue
        history.append((trial_params - params, trial_grad - grad))
        params = trial_params
        loss = trial_loss
        grad = trial_grad
    return params, False


def _newton_step(
    grad: np.ndarray, history: list[tuple], hessian_diag: np.ndarray
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion.

    ``history`` holds the parameter change ``s`` and gradient change ``y`` of each recent step.
    """
    history, alphas = [(s, y) for s, y in history if s @ y > 1e-12], []
    for s, y in reversed(history):
        alphas.append(s @ grad / (s @ y))
        grad = grad - alphas[-1] * y
    step = grad / hessian_diag
    if history:
        s, y = history[-1]
        step *= s @ y / (y @ (y / hessian_diag))
    for (s, y), alpha in zip(history, reversed(alphas)):
        step += (alpha - y @ step / (s @ y)) * s
    return step


def _negative_log_likelihood(
    margins: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed negative log likelihood and its gradients with respect to the margins and thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = edges[ranks], edges[ranks + 1]
    prob_below = _sigmoid(lower - margins)
    prob_above = _sigmoid(margins - upper)
    gap_term = 1 / np.expm1(np.minimum(upper - lower, 700))
    loss = (
        np.logaddexp(0, lower - margins)
        + np.logaddexp(0, margins - upper)
        + np.log1p(gap_term)
    ).sum()
    edge_grad = np.bincount(ranks, prob_below + gap_term, len(edges)) - np.bincount(
        ranks + 1, prob_above + gap_term, len(edges)
    )
    return loss, prob_above - prob_below, edge_grad[1:-1]


def _thresholds(spacing: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([spacing[:1], np.exp(spacing[1:])]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
