"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

Grades are integers starting at 0. A single weight vector gives each example a *score*, and ordered
thresholds map scores to grades: P(grade > k) = sigmoid(score - threshold k).
"""

import math
from typing import NamedTuple

import numpy as np

_STEPS = 300
_INITIAL_STEP_SIZE = 0.3
_MOMENTUM, _SCALE_MEMORY = 0.8, 0.9
_MIN_THRESHOLD_GAP = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]


def scores(features: SparseRows, weights: np.ndarray) -> np.ndarray:
    """Return the dot product of each feature row with the weights."""
    terms = features.values * weights[features.columns]
    return np.bincount(features.rows, terms, features.shape[0]).astype(np.float64)


def fit(
    features: SparseRows, grades: np.ndarray, max_grade: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and ``max_grade`` thresholds by penalized maximum likelihood.

    Weights are non-negative and L1-regularized with strength ``penalty``, so most end up at zero.
    The loss is convex and is minimized with Adam steps projected onto the bounds. Weights outside
    the active set (at zero, with a non-negative gradient) are only rechecked on occasional full
    passes.
    """
    num_features = features.shape[1]
    # Parameter layout: the weights, the lowest threshold, then the gaps between thresholds.
    lower_bounds = np.concatenate(
        [np.zeros(num_features), [-np.inf], np.full(max_grade - 1, _MIN_THRESHOLD_GAP)]
    )
    params = np.concatenate([np.zeros(num_features), np.full(max_grade, 2.0)])
    avg_grad = np.zeros_like(params)
    avg_sq_grad = np.zeros_like(params)
    active_features = features
    for step in range(_STEPS):
        is_full_pass = math.isqrt(step) ** 2 == step
        entries = features if is_full_pass else active_features
        grad = _gradient(
            entries, grades, params[:num_features], np.cumsum(params[num_features:])
        )
        grad[:num_features] += penalty
        if is_full_pass:
            is_active = ((params[:num_features] > 0) | (grad[:num_features] < 0))[
                features.columns
            ]
            active_features = SparseRows(
                *(arr[is_active] for arr in features[:3]), features.shape
            )
        avg_grad = _MOMENTUM * avg_grad + (1 - _MOMENTUM) * grad
        avg_sq_grad = _SCALE_MEMORY * avg_sq_grad + (1 - _SCALE_MEMORY) * grad**2
        lr = _INITIAL_STEP_SIZE * (1 - step / _STEPS)
        params = np.maximum(
            params - lr * avg_grad / (np.sqrt(avg_sq_grad) + 1e-9), lower_bounds
        )
    return params[:num_features], np.cumsum(params[num_features:])


def _gradient(
    features: SparseRows,
    grades: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return the negative log-likelihood gradient w.r.t. the weights, lowest threshold and gaps."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    score = scores(features, weights)
    prob_above = _sigmoid(score - cutpoints[grades + 1])
    prob_below = _sigmoid(cutpoints[grades] - score)
    gap_term = (1 / np.expm1(np.diff(cutpoints)))[grades]
    score_grad = (prob_above - prob_below)[features.rows]
    weight_grad = np.bincount(
        features.columns, features.values * score_grad, len(weights)
    )
    lower_terms = np.bincount(grades, prob_below + gap_term, len(cutpoints))
    upper_terms = np.bincount(grades + 1, prob_above + gap_term, len(cutpoints))
    threshold_grad = (lower_terms - upper_terms)[1:-1]
    return np.concatenate([weight_grad, np.cumsum(threshold_grad[::-1])[::-1]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
