"""Gradient-boosted decision trees for two classes, small enough to fit in one process.

Features are cut into bins at their quantiles.  Trees are grown level by level to a
fixed depth on the gradient and curvature of the log loss.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Per tree: feature and threshold of every inner node in level order, and the leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def logit(self, x: np.ndarray) -> np.ndarray:
        """Log odds of class 1 for every row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)] if len(node) else 0.0
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, ridge: float = 1.0) -> BoostedTrees:
    """Fits trees to rows ``x`` with labels ``y`` (0 or 1)."""
    cuts = [np.unique(np.quantile(col, np.linspace(0, 1, BINS + 1)[1:-1])) for col in x.T]
    binned = np.stack([np.searchsorted(c, col) for c, col in zip(cuts, x.T)], axis=1)  # bin > b means value > cuts[b]
    n, width = x.shape
    base = float(np.log((y.sum() + 1) / (n - y.sum() + 1)))
    logit = np.full(n, base)
    inner = 2**depth - 1
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-logit))
        grad, curve = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first = 2**level - 1
            at = (node - first)[:, None] * width * BINS + np.arange(width) * BINS + binned
            shape = (2**level, width, BINS)
            g, h = (np.bincount(at.ravel(), np.repeat(v, width), np.prod(shape)).reshape(shape).cumsum(2) for v in (grad, curve))
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
            gain[(h < ridge) | (h_all - h < ridge)] = 0
            best = gain.reshape(2**level, -1).argmax(1)
            split = np.full(2**level, BINS)
            for k, b in enumerate(best):
                f, cut = divmod(int(b), BINS)
                model.features[t, first + k] = f
                if gain[k, f, cut] > 1e-9 and cut < len(cuts[f]):
                    model.thresholds[t, first + k] = cuts[f][cut]
                    split[k] = cut
            k = node - first
            node = 2 * node + 1 + (binned[np.arange(n), model.features[t, node]] > split[k])
        leaf = node - inner
        model.leaves[t] = rate * np.bincount(leaf, grad, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        logit += model.leaves[t][leaf]
    return model
