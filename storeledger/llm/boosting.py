"""Gradient-boosted trees on histograms, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of equal depth: node k's children are 2k + 1 and 2k + 2."""

    base: float
    feature: np.ndarray  # (tree, inner node)
    threshold: np.ndarray  # (tree, inner node): larger values go right
    leaf: np.ndarray  # (tree, leaf)

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of ``x``; all rows walk each tree at once."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1, bins: int = 64, penalty: float = 1.0, min_weight: float = 1.0) -> Trees:
    """Fit trees to labels 0 and 1 by logistic loss; without rows, every score is 0.5."""
    mean = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    base, inner, width = float(np.log(mean / (1 - mean))), (1 << depth) - 1, x.shape[1]
    feature, threshold, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if not len(y):
        return Trees(base, feature[:0], threshold[:0], leaf[:0])
    edges = np.quantile(x, np.arange(1, bins) / bins, axis=0, method="lower")
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f], side="left") for f in range(width)], axis=1)
    cell, score = binned + np.arange(width) * bins, np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, weight, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            at = ((node - first)[:, None] * (width * bins) + cell).ravel()
            sums = [np.bincount(at, np.repeat(v, width), count * width * bins).reshape(count, width, bins).cumsum(axis=2) for v in (slope, weight)]
            (g, h), (all_g, all_h) = sums, (v[:, :, -1:] for v in sums)
            gain = g**2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
            gain[(h < min_weight) | (all_h - h < min_weight)] = 0
            best = gain[:, :, :-1].reshape(count, -1).argmax(axis=1)
            f, b = np.divmod(best, bins - 1)
            useful = gain[np.arange(count), f, b] > 1e-9
            feature[t, first : first + count] = f
            threshold[t, first : first + count] = np.where(useful, edges[b, f], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, weight))
        leaf[t] = rate * g / (h + penalty)
        score += leaf[t, node - inner]
    return Trees(base, feature, threshold, leaf)
