"""Linear classifiers fitted with NumPy on a bounded sample of labelled rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all if there are fewer.

    Rows are chosen by a hash of their key, so the choice doesn't depend on how the
    table is partitioned. Only the counts by label reach the driver.
    """
    counts = rows.groupBy(label).count().collect()
    share = F.lit(1.0)
    for value, count in counts:
        if count > per_label:
            share = F.when(F.col(label) == value, per_label / count).otherwise(share)
    unit = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(unit < share)


def squared_hinge(margin: np.ndarray) -> np.ndarray:
    """Derivative by the margin of the support vector machine's squared hinge loss."""
    return -2 * np.maximum(0, 1 - margin)


def logistic(margin: np.ndarray) -> np.ndarray:
    """Derivative by the margin of the logistic loss."""
    return -1 / (1 + np.exp(np.clip(margin, -50, 50)))


def fit(rows: np.ndarray, labels: np.ndarray, slope: Callable[[np.ndarray], np.ndarray] = squared_hinge,
        l2: float = 1e-4, steps: int = 300, weights: np.ndarray | None = None,
        differences: np.ndarray | None = None, penalty: float = 0.0) -> np.ndarray:
    """Weights, the intercept last, by accelerated gradient steps.

    ``labels`` are -1 or 1 and both sides weigh the same unless ``weights`` are
    given. Each row of ``differences`` is a change of the features that should not
    change the score: ``penalty`` times its mean squared effect is added to the loss.
    """
    data = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    if weights is None:
        weights = np.where(labels > 0, 0.5 / max(1, (labels > 0).sum()), 0.5 / max(1, (labels <= 0).sum()))
    curve = 2.0 if slope is squared_hinge else 0.25
    bound = curve * _norm(data * np.sqrt(weights)[:, None]) + l2
    if differences is not None and len(differences) and penalty > 0:
        differences = np.hstack([differences, np.zeros((len(differences), 1), rows.dtype)])
        differences = (differences * np.sqrt(penalty / len(differences))).astype(data.dtype)
        bound += 2 * _norm(differences)
    else:
        differences = None
    weights = weights.astype(data.dtype)
    at = ahead = np.zeros(data.shape[1], data.dtype)
    for step in range(steps):
        gradient = data.T @ (slope(labels * (data @ ahead)) * labels * weights) + l2 * ahead
        if differences is not None:
            gradient += 2 * differences.T @ (differences @ ahead)
        after = (ahead - gradient / bound).astype(data.dtype)
        ahead, at = (after + step / (step + 3) * (after - at)).astype(data.dtype), after
    return at


def _norm(data: np.ndarray) -> float:
    """The largest squared singular value, from above by a small margin."""
    vector = np.ones(data.shape[1], data.dtype)
    for _ in range(20):
        vector = data.T @ (data @ (vector / np.linalg.norm(vector)))
    return 1.1 * float(np.linalg.norm(vector)) + 1e-12
