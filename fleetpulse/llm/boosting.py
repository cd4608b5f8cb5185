"""Gradient-boosted trees for a yes-or-no label over a table of numbers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete binary trees: per tree the feature and cut of each inner node, and the value of each leaf."""

    depth: int
    base: float
    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, cut, value in zip(self.features, self.cuts, self.values):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            out += value[node - (2**self.depth - 1)]
        return out


def train(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
    """Fits the log loss; every split maximises the gain over ``BINS`` quantile bins of a feature."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)])
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    base = float(np.log(share / (1 - share)))
    score, inner = np.full(len(y), base), 2**depth - 1
    features, cuts, values = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, 2**depth))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for n in range(inner):
            rows = np.flatnonzero(node == n)
            best = 1e-6
            for f, e in enumerate(edges):
                g = np.cumsum(np.bincount(binned[f, rows], slope[rows], len(e) + 1))
                h = np.cumsum(np.bincount(binned[f, rows], bend[rows], len(e) + 1))
                gain = g**2 / (h + 1) + (g[-1] - g)**2 / (h[-1] - h + 1) - g[-1]**2 / (h[-1] + 1)
                if len(e) and gain[:-1].max() > best:
                    k = int(gain[:-1].argmax())
                    best, features[t, n], cuts[t, n] = gain[k], f, e[k]
            node[rows] = 2 * n + 1 + (x[rows, features[t, n]] > cuts[t, n])
        leaf = node - inner
        values[t] = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + 1)
        score += values[t][leaf]
    return BoostedTrees(depth, base, features, cuts, values)
