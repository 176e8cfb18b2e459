"""Probability calibration for raw classifier scores."""

from __future__ import annotations

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -logits))


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling (Platt, 1999) on held-out ``scores``.

    Returns one slope per score column, followed by the intercept. The targets are smoothed away
    from 0 and 1, so the weights stay finite even if the classes are perfectly separable.
    """
    positives = int(labels.sum())
    negatives = int((~labels).sum())
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([scores, np.ones(len(labels))])

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return float((np.logaddexp(0.0, logits) - targets * logits).sum())

    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        probs = sigmoid(inputs @ weights)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-9 * np.eye(
            len(weights)
        )
        newton_step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
        candidates = (weights + newton_step / 2**halvings for halvings in range(20))
        new_weights = next(
            (w for w in candidates if loss(w) < loss(weights) - 1e-9), None
        )
        if new_weights is None:
            break
        weights = new_weights
    return weights
