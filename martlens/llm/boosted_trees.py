"""Histogram gradient-boosted trees for a yes/no label, kept as flat arrays for vectorised scoring."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees: node k's children are 2k + 1 and 2k + 2; leaves lie on the last level."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; larger values go right
    leaf: np.ndarray  # trees x leaves

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        depth = int(np.log2(self.leaf.shape[1]))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, ridge: float = 2.0
) -> BoostedTrees:
    """Fit on rows ``x`` and labels 0/1.  Without both labels the score is the (smoothed) share of ones."""
    share = (y.sum() + 1) / (len(y) + 2)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    empty = BoostedTrees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    if len(np.unique(y)) < 2:
        return empty
    width = x.shape[1]
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T.copy()  # feature x edge
    binned = np.stack([np.searchsorted(edges[f], x[:, f], side="left") for f in range(width)], axis=1)
    place = binned + np.arange(width) * bins
    total, made = np.full(len(x), base), ([], [], [])
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(len(x), np.int64)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (width * bins) + place).ravel()
            sums = [
                np.bincount(cell, np.repeat(v, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(2)
                for v in (gradient, weight)
            ]
            (gl, hl), (g, h) = sums, (s[:, :, -1:] for s in sums)
            gain = gl**2 / (hl + ridge) + (g - gl) ** 2 / (h - hl + ridge) - g**2 / (h + ridge)
            gain[:, :, -1] = 0
            gain[(hl < 1) | (h - hl < 1)] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            split = gain.reshape(nodes, -1).max(1) > 1e-6
            f, b = np.divmod(best, bins)
            feature[first : first + nodes] = f
            threshold[first : first + nodes] = np.where(split, edges[f, np.minimum(b, bins - 2)], np.inf)
            own = node - first
            node = 2 * node + 1 + (x[np.arange(len(x)), f[own]] > threshold[node])
        leaf_of = node - inner
        leaf = rate * np.bincount(leaf_of, gradient, inner + 1) / (np.bincount(leaf_of, weight, inner + 1) + ridge)
        total += leaf[leaf_of]
        for kept, new in zip(made, (feature, threshold, leaf), strict=True):
            kept.append(new)
    return BoostedTrees(base, *(np.array(m) for m in made))
