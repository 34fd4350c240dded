"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from typing import NamedTuple

import numpy as np


class BoostingParams(NamedTuple):
    """Gradient boosting hyperparameters.

    Attributes:
        n_trees: number of boosting rounds.
        depth: number of splits from a tree's root to each leaf.
        learning_rate: shrinkage factor applied to each Newton step.
        n_bins: maximum number of quantile bins per feature.
        min_leaf_rows: minimum number of rows on each side of a split.
        l2: L2 regularization strength for leaf values.
    """

    n_trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    n_bins: int = 128
    min_leaf_rows: int = 3
    l2: float = 1.0


class Forest(NamedTuple):
    """Complete binary trees of equal depth, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of label 1. Each level's traversal is vectorized over samples and trees."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int32)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.prior + self.leaves[trees, nodes - n_splits].sum(axis=1))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of ``n_bins`` quantile bins, midway between observed values. Unused edges are infinite."""
    edges = np.full(n_bins, np.inf)
    distinct = np.unique(values).astype(np.float64)
    if len(distinct) > 1:
        quantiles = np.quantile(
            values, np.arange(n_bins - 1) / (n_bins - 1), method="lower"
        )
        lower_indices = np.unique(
            np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
        )
        edges[: len(lower_indices)] = (
            distinct[lower_indices] + distinct[lower_indices + 1]
        ) / 2
    return edges


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    grad: np.ndarray,
    hess: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and last left-side bin for each node in a level.

    Nodes where no split has a positive gain get the final bin, which sends every sample left.
    """
    n_features = bins.shape[1]
    flat_indices = (
        (nodes[:, None] * n_features + np.arange(n_features)) * params.n_bins + bins
    ).ravel()

    def split_sums(values: np.ndarray | None) -> np.ndarray:
        weights = None if values is None else np.repeat(values, n_features)
        histogram = np.bincount(
            flat_indices, weights, n_nodes * n_features * params.n_bins
        )
        left = histogram.reshape(n_nodes, n_features, params.n_bins).cumsum(axis=2)
        return np.stack([left, left[..., -1:] - left])

    score = (split_sums(grad) ** 2 / (split_sums(hess) + params.l2)).sum(axis=0)
    gain = np.where(
        split_sums(None).min(axis=0) >= params.min_leaf_rows, score - score[..., -1:], 0
    ).reshape(n_nodes, -1)
    return np.divmod(
        np.where(gain.max(axis=1) > 1e-9, gain.argmax(axis=1), params.n_bins - 1),
        params.n_bins,
    )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest by minimizing logistic loss on ``labels`` in [0, 1]. With no samples, it always predicts 0.5."""
    edges = np.array([_bin_edges(values, params.n_bins) for values in samples.T])
    bins = np.column_stack(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, samples.T)
        ]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(samples), prior)
    features, thresholds, leaves = [], [], []
    for _ in range(params.n_trees):
        predicted = _sigmoid(margins)
        grad, hess = predicted - labels, predicted * (1 - predicted)
        nodes = np.zeros(len(samples), np.int64)
        for level in range(params.depth):
            feature, split_bin = _best_splits(
                bins, nodes, 1 << level, grad, hess, params
            )
            nodes = 2 * nodes + (
                bins[np.arange(len(samples)), feature[nodes]] > split_bin[nodes]
            )
            features.append(feature)
            thresholds.append(edges[feature, split_bin])
        grad_sum, hess_sum = (
            np.bincount(nodes, values, 1 << params.depth) for values in (grad, hess)
        )
        leaves.append(-params.learning_rate * grad_sum / (hess_sum + params.l2))
        margins += leaves[-1][nodes]
    return Forest(
        *(
            np.concatenate(parts).reshape(params.n_trees, -1)
            for parts in (features, thresholds, leaves)
        ),
        prior
    )
