"""Logistic regression on sparse binary features and soft labels, for a training set that fits in memory."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# L1 drops features that are spuriously correlated with the label. L2 spreads weight across redundant features.
_L1_PENALTY, _L2_PENALTY = 0.1, 0.1
_NUM_EPOCHS = 50


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    rows_by_feature: Sequence[np.ndarray], targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias using coordinate descent with damped Newton steps."""
    weights = np.zeros(len(rows_by_feature))
    bias = -2.0
    margins = np.zeros(len(targets))
    for _ in range(_NUM_EPOCHS):
        for feature, rows in enumerate(rows_by_feature):
            penalty_gradient = _L1_PENALTY + _L2_PENALTY * weights[feature]
            delta = max(
                -weights[feature],
                _newton_step(
                    sigmoid(bias + margins[rows]), targets[rows], penalty_gradient
                ),
            )
            weights[feature] += delta
            margins[rows] += delta
        # A pseudo-observation with no features keeps the bias finite when the classes are separable or absent.
        bias += _newton_step(
            sigmoid(bias + np.append(margins, 0)), np.append(targets, 0.25), 0
        )
    return weights, float(bias)


def _newton_step(
    predictions: np.ndarray, targets: np.ndarray, penalty_gradient: float
) -> float:
    gradient = (predictions - targets).sum() + penalty_gradient
    hessian = (predictions * (1 - predictions)).sum() + _L2_PENALTY
    return max(-1.0, min(1.0, -gradient / hessian))
