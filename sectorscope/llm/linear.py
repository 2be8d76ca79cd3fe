"""Logistic regression on sparse 0/1 features, fitted with numpy."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int], labels: np.ndarray,
                 extra: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights for the sparse columns, the dense columns ``extra`` and a constant, in this order.

    ``rows`` and ``columns`` list the ones of the sparse matrix. Both classes weigh the same in total, and
    ``penalty`` keeps the weights small. Minimised by Nesterov's accelerated gradient.
    """
    n, width = shape
    dense = np.column_stack([extra, np.ones(n)])
    share = np.where(labels > 0, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    weights = ahead = np.zeros(width + dense.shape[1])
    per_row = np.bincount(rows, minlength=n)
    rate = 4 / (np.max(per_row, initial=0) * 0.25 + (dense**2).sum(axis=1).max(initial=1))
    for step in range(1, steps + 1):
        score = np.bincount(rows, ahead[columns], n) + dense @ ahead[width:]
        error = share * (sigmoid(score) - labels)
        gradient = np.concatenate([np.bincount(columns, error[rows], width), dense.T @ error]) + penalty * ahead
        following = ahead - rate * gradient
        ahead = following + (step - 1) / (step + 2) * (following - weights)
        weights = following
    return weights
