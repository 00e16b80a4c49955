"""Small gradient boosted trees for two classes, fitted on a bounded sample and applied to numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of fixed depth, each stored as (feature, limit) per inner node and a value per leaf."""

    depth: int = 3
    rounds: int = 40
    rate: float = 0.3
    min_rows: int = 20
    base: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        share = np.clip(y.mean(), 0.001, 0.999)
        self.base = float(np.log(share / (1 - share)))
        limits = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[:-1])) for column in x.T]
        bins = np.stack([np.searchsorted(a, column, "left") for a, column in zip(limits, x.T)], axis=1)
        total = np.full(len(y), self.base)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-total))
            feature, limit, value, leaf = self._grow(bins, limits, y - p, p * (1 - p))
            self.trees.append((feature, limit, value))
            total += value[leaf]
        return self

    def _grow(self, bins, limits, slope, curve):
        inner = (1 << self.depth) - 1
        feature, limit = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(slope), np.int64)
        for n in range(inner):
            at = np.flatnonzero(node == n)
            best = 1e-6
            g, h = slope[at].sum(), curve[at].sum()
            cut = None
            for f, edges in enumerate(limits):
                # A row goes left when its value is at most the limit of its bin.
                gl = np.cumsum(np.bincount(bins[at, f], slope[at], len(edges) + 1))[:-1]
                hl = np.cumsum(np.bincount(bins[at, f], curve[at], len(edges) + 1))[:-1]
                left = np.cumsum(np.bincount(bins[at, f], minlength=len(edges) + 1))[:-1]
                gain = gl ** 2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g ** 2 / (h + 1)
                # A few odd rows don't make a leaf of their own.
                gain[(left < self.min_rows) | (len(at) - left < self.min_rows)] = 0
                if len(gain) and gain.max() > best:
                    best, cut = gain.max(), (f, int(gain.argmax()))
            if cut:
                feature[n], limit[n] = cut[0], limits[cut[0]][cut[1]]
                right = bins[at, cut[0]] > cut[1]
            else:
                right = np.zeros(len(at), bool)
            node[at] = 2 * n + 1 + right
        leaf = node - inner
        g = np.bincount(leaf, slope, inner + 1)
        return feature, limit, self.rate * g / (np.bincount(leaf, curve, inner + 1) + 1), leaf

    def scores(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, limit, value in self.trees:
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))
