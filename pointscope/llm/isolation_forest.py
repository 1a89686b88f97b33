"""Isolation forest: random splits separate unusual rows after few steps.

Each tree splits a few hundred random rows, as the method asks. How full its leaves are can then be
counted over a whole table. The forest itself is a few arrays, small enough to travel with each
task, and scores whole batches at once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np


def expected_path(n: np.ndarray | float) -> np.ndarray:
    """Mean depth of an unsuccessful search in a binary tree over ``n`` rows."""
    n = np.asarray(n, float)
    harmonic = np.log(np.maximum(n - 1, 1)) + np.euler_gamma
    return np.where(n > 2, 2 * harmonic - 2 * (n - 1) / np.maximum(n, 1), np.where(n == 2, 1.0, 0.0))


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored level by level: ``feature`` is -1 at a leaf, whose
    ``value`` is the path length; elsewhere ``value`` is the split point."""

    feature: np.ndarray
    value: np.ndarray
    depth: int
    scale: float

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The node at which each row ends: one line per tree, one column per row."""
        index = np.arange(len(rows))
        found = np.zeros((len(self.feature), len(rows)), np.int64)
        for feature, value, node in zip(self.feature, self.value, found):
            for _ in range(self.depth):
                split = feature[node]
                right = rows[index, np.maximum(split, 0)] >= value[node]
                node[:] = np.where(split < 0, node, 2 * node + 1 + right)
        return found

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly scores in (0, 1): about 0.5 for usual rows, towards 1 for isolated ones."""
        total = np.zeros(len(rows))
        for value, node in zip(self.value, self.leaves(rows)):
            total += value[node]
        return np.exp2(-total / len(self.feature) / self.scale)

    def with_counts(self, counts: np.ndarray, subsample: int = 256) -> IsolationForest:
        """The same splits with path lengths from ``counts``, the rows of a whole table that end at
        each node of each tree, brought down to the size of one tree's ``subsample``."""
        total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        size = np.rint(counts * (np.minimum(subsample, total) / total))
        level = np.floor(np.log2(np.arange(counts.shape[1]) + 1))
        return replace(self, value=np.where(self.feature < 0, level + expected_path(size), self.value))


def fit_isolation_forest(
    rows: np.ndarray, trees: int = 100, subsample: int = 256, seed: int = 42
) -> IsolationForest:
    """Grow ``trees`` trees, each on ``subsample`` rows drawn from ``rows``.

    At each node a feature that still varies is split at a uniform point of its range. With
    fewer than two rows every score is the same.
    """
    rng = np.random.default_rng(seed)
    size = min(subsample, len(rows))
    depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
    feature = np.full((trees, 2 ** (depth + 1) - 1), -1, np.int64)
    value = np.zeros(feature.shape)

    def grow(tree: int, node: int, level: int, part: np.ndarray) -> None:
        low, high = (part.min(0), part.max(0)) if len(part) else (np.zeros(1), np.zeros(1))
        varying = np.flatnonzero(high > low)
        if level == depth or len(part) < 2 or not len(varying):
            value[tree, node] = level + expected_path(len(part))
            return
        chosen = rng.choice(varying)
        feature[tree, node] = chosen
        value[tree, node] = point = rng.uniform(low[chosen], high[chosen])
        right = part[:, chosen] >= point
        grow(tree, 2 * node + 1, level + 1, part[~right])
        grow(tree, 2 * node + 2, level + 1, part[right])

    for tree in range(trees):
        grow(tree, 0, 0, rows[rng.choice(len(rows), size, replace=False)] if size else rows)
    return IsolationForest(feature, value, depth, float(max(expected_path(size), 1.0)))
