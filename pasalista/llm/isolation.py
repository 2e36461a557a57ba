"""Isolation forest: rows that random splits separate early are unlike the rest.

The forest is grown on the driver from a bounded sample and scores any number of rows,
vectorised, inside tasks. A score is 2 ** (-mean path length / expected path length):
near 1 for rows isolated at once, near or below 0.5 for ordinary ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def expected_path(n: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search in a binary tree over ``n`` rows."""
    n = np.asarray(n, float)
    harmonic = np.log(np.maximum(n - 1, 1)) + np.euler_gamma
    return np.where(n > 2, 2 * harmonic - 2 * (n - 1) / np.maximum(n, 1), np.where(n == 2, 1.0, 0.0))


@dataclass(frozen=True)
class Forest:
    """Trees as complete binary heaps: the children of node i are 2i + 1 and 2i + 2.

    ``feature`` is -1 at leaves, where ``value`` is the path length; else ``value`` splits.
    """

    feature: np.ndarray
    value: np.ndarray
    depth: int
    sample_rows: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, value in zip(self.feature, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                split = feature[node]
                right = rows[every, np.maximum(split, 0)] >= value[node]
                node = np.where(split >= 0, 2 * node + 1 + right, node)
            total += value[node]
        return 2.0 ** (-total / len(self.feature) / max(float(expected_path(self.sample_rows)), 1e-9))


def grow(rows: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 100, sample_rows: int = 256,
         depth: int = 10, seed: int = 7) -> Forest:
    """Grow ``trees`` trees, each on ``sample_rows`` of the given rows drawn without repeats.

    Splits are uniform over the box between ``low`` and ``high``, not only over the range of
    the sample: what lies in a part of the box without any sampled row is isolated at once.
    """
    rng = np.random.default_rng(seed)
    sample_rows = min(sample_rows, len(rows))
    feature = np.full((trees, 2 ** (depth + 1) - 1), -1, np.int64)
    value = np.zeros(feature.shape)
    for tree in range(trees):
        waiting = [(0, 0, rows[rng.choice(len(rows), sample_rows, replace=False)], low, high)]
        while waiting:
            node, level, part, low_here, high_here = waiting.pop()
            wide = np.flatnonzero(high_here > low_here)
            if level == depth or len(part) < 2 or not len(wide):
                value[tree, node] = level + float(expected_path(len(part)))
                continue
            split = rng.choice(wide)
            at = rng.uniform(low_here[split], high_here[split])
            feature[tree, node], value[tree, node] = split, at
            right, below, above = part[:, split] >= at, high_here.copy(), low_here.copy()
            below[split] = above[split] = at
            waiting += [(2 * node + 1, level + 1, part[~right], low_here, below),
                        (2 * node + 2, level + 1, part[right], above, high_here)]
    return Forest(feature, value, depth, sample_rows)
