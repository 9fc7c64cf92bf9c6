"""Histogram-based decision trees and gradient-boosted ensembles, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_BINS = 64
MIN_GAIN = 1e-9


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of equal depth, one per array row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float = 0.0

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the base score plus the sum of each row's leaf values. Traversal is vectorized over rows and trees."""
        n_trees, n_internal_nodes = self.features.shape
        tree_idx = np.arange(n_trees)
        node_idx = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_idx, node_idx], axis=1)
            node_idx = 2 * node_idx + 1 + (values > self.thresholds[tree_idx, node_idx])
        return self.base + self.leaves[tree_idx, node_idx - n_internal_nodes].sum(
            axis=1
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_tree(
    rows: np.ndarray, labels: np.ndarray, depth: int, min_leaf_rows: int = 1
) -> Forest:
    """Fit one classification tree using Gini impurity. Each leaf predicts its fraction of positive labels."""
    tree = _Histograms(rows).grow(
        -labels.astype(float), np.ones(len(rows)), depth, MIN_GAIN, min_leaf_rows
    )
    return Forest(*(array[None] for array in tree))


def fit_boosted(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float,
    l2_penalty: float = 1.0,
) -> Forest:
    """Fit gradient-boosted trees that predict log odds. Each tree is a Newton step on the logistic loss."""
    histograms = _Histograms(rows)
    base_score = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    logits = np.full(len(rows), base_score)
    fitted_trees = []
    for _ in range(trees):
        probability = sigmoid(logits)
        gradient = probability - labels
        hessian = probability * (1 - probability)
        features, thresholds, leaves = histograms.grow(
            gradient, hessian, depth, l2_penalty, min_leaf_weight=l2_penalty / 2
        )
        fitted_trees.append((features, thresholds, learning_rate * leaves))
        logits += Forest(*(array[None] for array in fitted_trees[-1])).predict(rows)
    return Forest(*map(np.stack, zip(*fitted_trees, strict=True)), base_score)


class _Histograms:
    """Training rows with each feature discretized into at most ``MAX_BINS`` quantile bins."""

    def __init__(self, rows: np.ndarray):
        self.edges = np.stack([_compute_bin_edges(values) for values in rows.T])
        self.bins = np.stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, rows.T)
            ],
            axis=1,
        )

    def grow(
        self,
        gradient: np.ndarray,
        weight: np.ndarray,
        depth: int,
        l2_penalty: float,
        min_leaf_weight: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Grow one tree level by level and return its split features, thresholds and leaf values."""
        node_idx, features, thresholds = np.zeros(len(gradient), np.intp), [], []
        for level in range(depth):
            left_gradient, left_weight = (
                self._cumulate(node_idx, 1 << level, values)
                for values in (gradient, weight)
            )
            total_gradient = left_gradient[..., -1:]
            total_weight = left_weight[..., -1:]
            right_weight = np.maximum(total_weight - left_weight, 0)
            gain = (
                left_gradient**2 / (left_weight + l2_penalty)
                + (total_gradient - left_gradient) ** 2 / (right_weight + l2_penalty)
                - total_gradient**2 / (total_weight + l2_penalty)
            )
            gain = np.where(
                np.minimum(left_weight, right_weight) >= min_leaf_weight, gain, 0
            ).reshape(1 << level, -1)
            split_feature, split_bin = np.divmod(gain.argmax(axis=1), MAX_BINS)
            split_bin[gain.max(axis=1) <= MIN_GAIN] = MAX_BINS - 1
            features.append(split_feature)
            thresholds.append(self.edges[split_feature, split_bin])
            node_idx = 2 * node_idx + (
                self.bins[np.arange(len(node_idx)), split_feature[node_idx]]
                > split_bin[node_idx]
            )
        leaves = -np.bincount(node_idx, gradient, 1 << depth) / (
            np.bincount(node_idx, weight, 1 << depth) + l2_penalty
        )
        return np.concatenate(features), np.concatenate(thresholds), leaves

    def _cumulate(
        self, node_idx: np.ndarray, n_nodes: int, values: np.ndarray
    ) -> np.ndarray:
        """Return the cumulative histogram of ``values`` for each node and feature."""
        sums = [
            np.bincount(node_idx * MAX_BINS + bins, values, n_nodes * MAX_BINS).reshape(
                n_nodes, MAX_BINS
            )
            for bins in self.bins.T
        ]
        return np.stack(sums, axis=1).cumsum(axis=2)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints between distinct values, padded with infinity to ``MAX_BINS``."""
    unique_values = np.unique(values)
    edges = (unique_values[:-1] + unique_values[1:]) / 2
    if len(edges) >= MAX_BINS:
        quantiles = np.quantile(
            values, np.arange(1, MAX_BINS) / MAX_BINS, method="lower"
        )
        edges = np.unique(
            edges[np.minimum(np.searchsorted(unique_values, quantiles), len(edges) - 1)]
        )
    return np.pad(edges, (0, MAX_BINS - len(edges)), constant_values=np.inf)
