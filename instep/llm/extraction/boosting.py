"""Gradient-boosted trees for binary classification (Friedman, 2001), stored as arrays for scoring within a task.

Scoring with MLlib would require one row per node and a shuffle of all text to reassemble the pages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32
_LEARNING_RATE = 0.25
_L2_REGULARISATION = 2.0
_ROWS_PER_TREE = 12_000
_FEATURE_FRACTION = 0.4


@dataclass(frozen=True, eq=False)
class Tree:
    """A complete binary tree in 1-indexed heap order. Samples go right where ``feature`` exceeds ``threshold``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        n_samples = features.shape[1]
        values = features.ravel()
        offsets = self.feature * n_samples
        rows = np.arange(n_samples)
        node = np.ones(n_samples, np.int64)
        for _ in range(len(self.leaves).bit_length() - 1):
            node = 2 * node + (values[offsets[node] + rows] > self.threshold[node])
        return self.leaves[node - len(self.leaves)]


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    trees: tuple[Tree, ...]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of each sample in a matrix of shape ``(n_features, n_samples)``."""
        return sum(tree(features) for tree in self.trees)

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, trees: int, depth: int, seed: int
    ) -> BoostedTrees:
        """Fit by Newton boosting on logistic loss, with per-tree feature and gradient-based row sampling."""
        rng = np.random.default_rng(seed)
        scores = np.zeros(len(labels))
        fitted_trees = []
        edges = np.array([_compute_bin_edges(values) for values in features])
        binned = np.array(
            [
                np.searchsorted(*pair).astype(np.uint8)
                for pair in zip(edges, features, strict=True)
            ]
        )
        for _ in range(trees):
            prob = 1 / (1 + np.exp(-scores.clip(-30, 30)))
            residual = labels - prob
            hessian = prob * (1 - prob)
            sampling_prob = np.minimum(
                _ROWS_PER_TREE * np.abs(residual) / np.abs(residual).sum(), 1
            )
            rows = np.flatnonzero(rng.random(len(labels)) < sampling_prob)
            feature_ids = rng.permutation(len(features))[
                : max(round(_FEATURE_FRACTION * len(features)), 1)
            ]
            weighted_stats = (
                residual[rows] / sampling_prob[rows],
                hessian[rows] / sampling_prob[rows],
            )
            feature, split_bin, leaves = _grow_tree(
                binned[np.ix_(feature_ids, rows)], *weighted_stats, depth
            )
            fitted_trees.append(
                Tree(
                    feature_ids[feature],
                    edges[feature_ids[feature], split_bin],
                    _LEARNING_RATE * leaves,
                )
            )
            scores += fitted_trees[-1](features)
        return cls(tuple(fitted_trees))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges: half are quantiles of all values, half of distinct values to cover rare ones."""
    probs = np.linspace(0, 1, _BINS // 2, endpoint=False)
    quantiles = [
        np.quantile(population, probs, method="lower")
        for population in (values, np.unique(values))
    ]
    return np.append(np.sort(np.concatenate(quantiles))[1:], np.float32(np.inf))


def _grow_tree(
    binned: np.ndarray, residual: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a tree level by level, choosing the highest-gain histogram split for each node."""
    feature, split_bin = np.zeros((2, 1 << depth), np.int64)
    rows = np.arange(len(residual))
    node = np.zeros(len(residual), np.int64)
    for width in (1 << level for level in range(depth)):
        bin_ids = node * _BINS + binned
        left_residual, left_hessian = (
            np.array([np.bincount(row, weights, width * _BINS) for row in bin_ids])
            .reshape(-1, width, _BINS)
            .cumsum(axis=2)
            for weights in (residual, hessian)
        )
        right_residual = left_residual[..., -1:] - left_residual
        right_hessian = left_hessian[..., -1:] - left_hessian
        gain = left_residual**2 / (
            left_hessian + _L2_REGULARISATION
        ) + right_residual**2 / (right_hessian + _L2_REGULARISATION)
        level = slice(width, 2 * width)
        feature[level], split_bin[level] = np.divmod(
            gain.swapaxes(0, 1).reshape(width, -1).argmax(axis=1), _BINS
        )
        node = 2 * node + (
            binned[feature[width + node], rows] > split_bin[width + node]
        )
    return (
        feature,
        split_bin,
        np.bincount(node, residual, 1 << depth)
        / (np.bincount(node, hessian, 1 << depth) + _L2_REGULARISATION),
    )
