"""Histogram gradient-boosted trees in numpy.

Trees are complete and of one depth, so a model is three arrays: the feature
and the threshold of each inner node and the value of each leaf.  Rows walk
all levels of a tree together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """``feature`` and ``threshold``: trees x inner nodes; ``leaf``: trees x leaves."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, smooth: float = 5.0) -> Trees:
    """Trees fitted to labels ``y`` by the logistic loss.

    Without rows, or with one label only, the model scores every row by the
    smoothed share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base, inner, leaves = float(np.log(share / (1 - share))), 2**depth - 1, 2**depth
    if len(np.unique(y)) < 2:
        return Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)))
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(x.shape[1])])
    total = np.full(len(y), base)
    all_features, all_thresholds, all_leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, weight = y - p, p * (1 - p)
        node, feature, threshold = np.zeros(len(y), np.int64), np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            best = np.zeros(count)
            for f, of_row in enumerate(binned):
                cell = (node - first) * bins + of_row
                g = np.bincount(cell, grad, count * bins).reshape(count, bins).cumsum(1)
                w = np.bincount(cell, weight, count * bins).reshape(count, bins).cumsum(1)
                gain = g**2 / (w + smooth) + (g[:, -1:] - g) ** 2 / (w[:, -1:] - w + smooth) - g[:, -1:] ** 2 / (w[:, -1:] + smooth)
                at = gain[:, :-1].argmax(1)
                more = gain[np.arange(count), at] > best + 1e-9
                best = np.where(more, gain[np.arange(count), at], best)
                feature[first : first + count][more] = f
                threshold[first : first + count][more] = cuts[at[more], f]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        g, w = np.bincount(node - inner, grad, leaves), np.bincount(node - inner, weight, leaves)
        leaf = rate * g / (w + smooth)
        total += leaf[node - inner]
        all_features.append(feature)
        all_thresholds.append(threshold)
        all_leaves.append(leaf)
    return Trees(base, np.array(all_features), np.array(all_thresholds), np.array(all_leaves))
