"""Small linear models, fitted on bounded samples of labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_sample(rows: DataFrame, key: str, by: Column, bound: int) -> DataFrame:
    """About ``bound`` rows for each value of ``by`` (all, where there are fewer), chosen by a hash of ``key``.

    ``by`` must have few values, such as labels or languages.
    """
    counts = {r["value"]: r["count"] for r in rows.groupBy(by.alias("value")).count().collect()}
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(2**30))
    chosen = F.lit(False)
    for value, n in counts.items():
        if value is not None:
            chosen = chosen | ((by == value) & (draw < int(2**30 * min(1.0, bound / n))))
    return rows.filter(chosen)


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights (the last one is the bias) of a linear support vector machine with squared hinge loss.

    Rows of ``x`` have length 1 at most. Both classes count alike, whatever
    their sizes. Fitted by accelerated gradient descent.
    """
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])
    sign = np.where(positive, 1.0, -1.0).astype(x.dtype)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], dtype=x.dtype)
    rate = 1 / (4 + penalty)  # the loss is curved by 2 |row|^2 at most
    for k in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - rate * (penalty * ahead - x.T @ (2 * weight * sign * slack))
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


def fit_logistic(x: np.ndarray, positive: np.ndarray, prior: np.ndarray, strength: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights (the last one is the bias) of a logistic regression drawn towards ``prior``; Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = prior.astype(float)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - positive) + strength * (w - prior)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + strength * np.eye(len(w)), gradient)
        w = w - step * min(1.0, 2 / (1e-9 + np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return w
