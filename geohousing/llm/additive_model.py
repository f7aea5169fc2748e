"""A small additive classifier: every feature is cut at its quantiles, every piece has a
weight, and the weights are fitted by ridge logistic regression. It is fitted on a bounded
sample on Spark's driver and is small enough to go along with every task."""

from __future__ import annotations

import numpy as np

PIECES = 12
RIDGE = 1.0
STEPS = 25


class AdditiveModel:
    """Log odds of label 1, as a sum over features, relative to the odds among the rows fitted."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self.cuts = [np.unique(np.quantile(column, np.arange(1, PIECES) / PIECES)) if len(column) else np.zeros(0)
                     for column in features.T]
        self.weights = np.zeros(sum(len(c) + 1 for c in self.cuts))
        self.intercept = 0.0
        if len(set(labels.tolist())) < 2:
            return  # nothing to tell apart
        self.share = float(labels.mean())
        base = np.log(self.share / (1 - self.share))
        x = np.column_stack([self._pieces(features), np.ones(len(labels))])
        weights = np.zeros(x.shape[1])
        penalty = np.append(np.full(x.shape[1] - 1, RIDGE), 1e-6)
        for _ in range(STEPS):
            p = 1 / (1 + np.exp(-np.clip(x @ weights + base, -30, 30)))
            slope = x.T @ (labels - p) - penalty * weights
            curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
            step = np.linalg.solve(curve, slope)
            weights += step
            if np.abs(step).max() < 1e-6:
                break
        self.weights, self.intercept = weights[:-1], float(weights[-1])

    def _pieces(self, features: np.ndarray) -> np.ndarray:
        return np.concatenate([np.eye(len(cuts) + 1)[np.searchsorted(cuts, column, side="left")]
                               for cuts, column in zip(self.cuts, features.T)], axis=1)

    def evidence(self, features: np.ndarray) -> np.ndarray:
        return self._pieces(features) @ self.weights + self.intercept
