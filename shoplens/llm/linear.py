"""Logistic regression on a dense matrix of features."""

from __future__ import annotations

import numpy as np


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_logistic(features: np.ndarray, target: np.ndarray, penalty: float = 0.05,
                 steps: int = 25, block: int = 512) -> tuple[np.ndarray, float]:
    """Weights and bias for one row of features and one target from 0 to 1 each, by Newton's method.

    Rows are added up in blocks, so that the features, which may be of single precision, are never copied whole.
    """
    size = features.shape[1] + 1
    weights = np.zeros(size)
    shrink = np.append(np.full(size - 1, penalty), 1e-4)
    for _ in range(steps):
        slope, curve = shrink * weights, np.diag(shrink)
        for k in range(0, len(features), block):
            some = features[k:k + block]
            rows = np.hstack([some, np.ones((len(some), 1))]).astype(float)
            p = logistic(rows @ weights)
            slope += rows.T @ (p - target[k:k + block])
            curve += (rows * (p * (1 - p) + 1e-6)[:, None]).T @ rows
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights[:-1], float(weights[-1])
