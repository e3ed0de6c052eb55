"""Gradient-boosted trees for binary classification on small integer features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Number of histogram bins used for split finding. Feature values are clipped to this range.
NUM_BINS = 64
L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees in heap order, one per row. Leaf values sum to the positive-class log-odds."""

    features: np.ndarray
    splits: np.ndarray
    values: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        rate: float,
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss, growing each tree level-wise from gradient histograms."""
        samples = np.clip(samples, 0, NUM_BINS - 1)
        n_leaves = 1 << depth
        model = cls(
            np.zeros((n_trees, n_leaves), np.intp),
            np.zeros((n_trees, n_leaves), np.intp),
            np.zeros((n_trees, n_leaves)),
        )
        row_idx = np.arange(len(samples))
        n_features = samples.shape[1]
        bins = samples + np.arange(n_features) * NUM_BINS
        margins = np.zeros(len(samples))
        for features, splits, values in zip(
            model.features, model.splits, model.values, strict=True
        ):
            probs = sigmoid(margins)
            derivatives = labels - probs, probs * (1 - probs)
            hist_weights = [
                np.repeat(derivative, n_features) for derivative in derivatives
            ]
            nodes = np.ones(len(samples), np.intp)
            for level_start in (1 << level for level in range(depth)):
                hist_idx = (
                    (nodes[:, None] - level_start) * n_features * NUM_BINS + bins
                ).ravel()
                histograms = (
                    np.bincount(
                        hist_idx, weights, level_start * n_features * NUM_BINS
                    ).reshape(level_start, n_features, -1)
                    for weights in hist_weights
                )
                (
                    features[level_start : 2 * level_start],
                    splits[level_start : 2 * level_start],
                ) = _find_best_splits(*histograms)
                nodes = 2 * nodes + (samples[row_idx, features[nodes]] > splits[nodes])
            grad_sum, hess_sum = (
                np.bincount(nodes - n_leaves, derivative, n_leaves)
                for derivative in derivatives
            )
            values[:] = rate * grad_sum / (hess_sum + L2_PENALTY)
            margins += values[nodes - n_leaves]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        samples = np.clip(samples, 0, NUM_BINS - 1)
        n_leaves = self.values.shape[1]
        row_idx = np.arange(len(samples))[:, None]
        tree_idx = np.arange(len(self.values))
        nodes = np.ones((len(samples), len(tree_idx)), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                samples[row_idx, self.features[tree_idx, nodes]]
                > self.splits[tree_idx, nodes]
            )
        return self.values[tree_idx, nodes - n_leaves].sum(axis=1)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, n_iter: int = 50
) -> np.ndarray:
    """Return the slope and intercept that map held-out margins to calibrated log-odds (Platt, 1999)."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coef = np.zeros(2)
    for _ in range(n_iter):
        probs = sigmoid(design @ coef)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-9 * np.eye(2)
        coef += np.linalg.solve(hessian, design.T @ (targets - probs))
    return coef


def _find_best_splits(
    grad_hist: np.ndarray, hess_hist: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and threshold (highest bin sent left). Choosing the last bin means no split."""
    left_grad = grad_hist.cumsum(axis=2)
    left_hess = hess_hist.cumsum(axis=2)
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    gains = left_grad**2 / (left_hess + L2_PENALTY) + right_grad**2 / (
        right_hess + L2_PENALTY
    )
    return np.divmod(gains.reshape(len(gains), -1).argmax(axis=1), NUM_BINS)
