"""Isolation forest (Liu, Ting and Zhou, ICDM 2008): points isolated by few random splits are anomalies."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Added to every feature range so that a tiny deviation from the training data does not isolate a point.
RESOLUTION = 0.003


class IsolationTree:
    """A complete binary tree in heap order. Nodes below a leaf route every point left and add no path length."""

    def __init__(
        self, points: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> None:
        self.weights = weights
        self.depth = math.ceil(math.log2(len(points)))
        num_nodes = 2 << self.depth
        self.features = np.zeros(num_nodes, np.intp)
        self.splits = np.full(num_nodes, np.inf)
        self.costs = np.zeros(num_nodes)
        self.lows, self.highs = np.zeros((2, num_nodes, len(weights)))
        stack = [(1, points)]
        while stack:
            node, samples = stack.pop()
            low, high = self.lows[node], self.highs[node] = samples.min(
                axis=0
            ), samples.max(axis=0)
            split_weights = weights * (high > low)
            if node >= 1 << self.depth or not split_weights.any():
                self.costs[node] = average_path_length(len(samples))
                continue
            feature = self.features[node] = split_weights.cumsum().searchsorted(
                rng.random() * split_weights.sum(), "right"
            )
            self.costs[node], self.splits[node] = 1, rng.uniform(
                low[feature], np.nextafter(high[feature], -np.inf)
            )
            right_mask = samples[:, feature] > self.splits[node]
            stack += [
                (2 * node, samples[~right_mask]),
                (2 * node + 1, samples[right_mask]),
            ]

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return each point's expected path length, as if it had been in the training sample.

        A point outside a node's range extends that range, and a split that falls in the gap isolates the point.
        """
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.intp)
        lengths = np.zeros(len(points))
        survival_probs = np.ones(len(points))
        for _ in range(self.depth + 1):
            lengths += survival_probs * self.costs[nodes]
            lows, highs = self.lows[nodes], self.highs[nodes]
            gaps = np.abs(points - points.clip(lows, highs))
            survival_probs *= (
                1 - gaps / (highs - lows + gaps + RESOLUTION) @ self.weights
            )
            nodes = 2 * nodes + (
                points[rows, self.features[nodes]] > self.splits[nodes]
            )
        return lengths


@dataclass(frozen=True)
class IsolationForest:
    trees: list[IsolationTree]
    points_per_tree: int

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        num_trees: int,
        points_per_tree: int,
        weights: np.ndarray | None = None,
    ) -> IsolationForest:
        """Fit a forest. ``weights`` sets how often each feature is sampled for a split (uniform by default)."""
        rng = np.random.default_rng(0)
        sample_size = min(points_per_tree, len(points))
        weights = np.ones(points.shape[1]) if weights is None else weights
        samples = (
            rng.choice(points, sample_size, replace=False)
            for _ in range(num_trees if sample_size > 1 else 0)
        )
        return cls(
            [IsolationTree(sample, weights / weights.sum(), rng) for sample in samples],
            sample_size,
        )

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1, where inliers score about 0.5 or less.

        All scores are 0.5 if the forest was fitted on fewer than two points.
        """
        if not self.trees:
            return np.full(len(points), 0.5)
        mean_length = sum(tree.path_lengths(points) for tree in self.trees) / len(
            self.trees
        )
        return 2 ** (-mean_length / average_path_length(self.points_per_tree))


def average_path_length(num_points: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``num_points`` points."""
    return 2 * sum(1 / k for k in range(2, num_points + 1))
