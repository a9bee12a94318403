"""Logistic regression on a bounded sample with sparse features."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# A weak prior pulls the intercept towards a low positive rate. It determines the fit when the
# training data is uninformative.
_PRIOR_BIAS, _PRIOR_STRENGTH = -3.0, 0.1

_NEWTON_STEPS, _INNER_STEPS = 40, 40


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: tuple[np.ndarray, np.ndarray, np.ndarray],
    width: int,
    labels: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Minimize the L2-regularized log loss using the truncated Newton method.

    Args:
        features: Sparse design matrix in COO format: row indices, column indices and values.
        width: Number of feature columns.

    Returns:
        The feature weights and the intercept.
    """
    rows, columns, values = features
    l2_strength = np.append(np.full(width, penalty), _PRIOR_STRENGTH)
    prior = np.append(np.zeros(width), _PRIOR_BIAS)

    def matvec(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(rows, weights.take(columns) * values, len(labels)) + weights[-1]
        )

    def transpose_matvec(vector: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(columns, vector.take(rows) * values, width), vector.sum()
        )

    def compute_loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0, matvec(weights) * (1 - 2 * labels)).sum()
        return log_loss + 0.5 * l2_strength @ (weights - prior) ** 2

    weights, loss = prior, compute_loss(prior)
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(matvec(weights))
        step = _conjugate_gradient(
            lambda vector, curvature=probabilities * (1 - probabilities): (
                transpose_matvec(curvature * matvec(vector)) + l2_strength * vector
            ),
            transpose_matvec(labels - probabilities) - l2_strength * (weights - prior),
        )
        while (new_loss := compute_loss(weights + step)) > loss:
            step /= 2
        weights, improvement, loss = weights + step, loss - new_loss, new_loss
        if improvement <= 1e-4 * loss:
            break
    return weights[:-1], float(weights[-1])


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` for a positive definite linear operator."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_INNER_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-3 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
