"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``l2`` regularizes leaf values, and ``min_leaf_rows`` is the minimum leaf size.

    Each tree samples ``features_per_tree`` features, so a model trained on few labels does not rely on one feature.
    """

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 64
    l2: float = 1.0
    min_leaf_rows: int = 3
    features_per_tree: int = 9
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of the arrays, with the children of node ``i`` at ``2i + 1`` and ``2i + 2``.

    A row goes right if its feature is above the threshold. A node that does not split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, X: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorized over all rows and trees, one level at a time."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(X), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(X, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.base + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)
        )

    def to_json(self) -> str:
        return json.dumps(
            {name: np.asarray(value).tolist() for name, value in vars(self).items()}
        )

    @classmethod
    def from_json(cls, text: str) -> BoostedTrees:
        fields = json.loads(text)
        return cls(
            fields.pop("base"),
            **{name: np.array(value) for name, value in fields.items()},
        )


def fit_boosted_trees(
    X: np.ndarray, y: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit the model with Newton steps on the logistic loss. With no training rows, it always predicts 0.5."""
    num_internal_nodes = 2**params.depth - 1
    model = BoostedTrees(
        base=float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))),
        features=np.zeros((params.trees, num_internal_nodes), np.int64),
        thresholds=np.full((params.trees, num_internal_nodes), np.inf),
        leaves=np.zeros((params.trees, num_internal_nodes + 1)),
    )
    if not len(X):
        return model
    edges = np.array([_compute_bin_edges(column, params.bins) for column in X.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, X.T)
        ]
    )
    margins = np.full(len(X), model.base)
    row_indices = np.arange(len(X))
    rng = np.random.default_rng(params.seed)
    for tree in range(params.trees):
        sampled_features = rng.permutation(len(binned))[: params.features_per_tree]
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - y, probabilities * (1 - probabilities)
        nodes = np.zeros(len(X), np.int64)
        for level in range(params.depth):
            best_indices, bins = _find_best_splits(
                binned[sampled_features], nodes, 2**level, gradients, hessians, params
            )
            features = sampled_features[best_indices]
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            model.features[tree, level_slice], model.thresholds[tree, level_slice] = (
                features,
                edges[features, bins],
            )
            nodes = 2 * nodes + (binned[features[nodes], row_indices] > bins[nodes])
        grad_sums, hess_sums = (
            np.bincount(nodes, weights, num_internal_nodes + 1)
            for weights in (gradients, hessians)
        )
        model.leaves[tree] = -params.learning_rate * grad_sums / (hess_sums + params.l2)
        margins += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edge of each bin. The last is infinite, and finite edges lie halfway between adjacent values.

    Half of the edges are at quantiles. The rest are in the widest gaps, which separate outliers from typical rows.
    """
    values = np.unique(column).astype(np.float64)
    quantile_indices = np.searchsorted(
        values,
        np.quantile(
            column, np.arange(1, num_bins // 2) / (num_bins // 2), method="lower"
        ),
    )
    gap_indices = np.argsort(-np.diff(values), kind="stable")[: num_bins // 2]
    edge_indices = np.union1d(
        quantile_indices[quantile_indices < len(values) - 1], gap_indices
    )
    return np.concatenate(
        [
            (values[edge_indices] + values[edge_indices + 1]) / 2,
            np.full(num_bins - len(edge_indices), np.inf),
        ]
    )


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and the last bin of the left child for each of the ``num_nodes`` nodes in a level."""
    histograms = np.empty((3, num_nodes, len(binned), params.bins))
    for feature, column in enumerate(binned):
        flat_indices = nodes * params.bins + column
        for histogram, weights in zip(histograms, (gradients, hessians, None)):
            histogram[:, feature] = np.bincount(
                flat_indices, weights, num_nodes * params.bins
            ).reshape(num_nodes, -1)
    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.l2)

    is_valid_split = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = np.where(
        is_valid_split, score(left) + score(right) - score(parent), 0
    ).reshape(num_nodes, -1)
    features, bins = np.divmod(gains.argmax(axis=1), params.bins)
    return features, np.where(gains.max(axis=1) > 0, bins, params.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
