"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient boosting."""

    trees: int = 120
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.1
    l2_penalty: float = 1.0
    min_leaf_rows: int = 3
    # Prior probability of label 1, weighted as one training row.
    prior: float = 0.75


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap order, one per array row: node n has children 2n + 1 and 2n + 2.

    A sample goes right if its feature value exceeds the threshold. A node that does not split has an infinite
    threshold, so every path has the same length and traversal is vectorized over all samples and trees.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of feature values."""
        trees = np.arange(len(self.leaves))
        n_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            feature_values = np.take_along_axis(
                samples, self.features[trees, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, targets: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit targets in [0, 1] with Newton steps on the log loss. With no samples, the model predicts the prior."""
    n_internal_nodes = 2**config.depth - 1
    n_trees = config.trees if len(targets) else 0
    base_rate = (targets.sum() + config.prior) / (len(targets) + 1)
    forest = Forest(
        bias=float(np.log(base_rate / (1 - base_rate))),
        features=np.zeros((n_trees, n_internal_nodes), np.int64),
        thresholds=np.zeros((n_trees, n_internal_nodes)),
        leaves=np.zeros((n_trees, n_internal_nodes + 1)),
    )
    if not n_trees:
        return forest

    bin_edges, binned = _compute_quantile_bins(samples, config.bins)
    rows = np.arange(len(targets))
    margins = np.full(len(targets), forest.bias)
    for tree in range(n_trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - targets, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(targets), np.int64)
        for level in range(config.depth):
            features, split_bins = _find_best_splits(
                binned, nodes, 2**level, gradients, hessians, config
            )
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.features[tree, level_slice] = features
            forest.thresholds[tree, level_slice] = bin_edges[features, split_bins]
            nodes = 2 * nodes + (binned[features[nodes], rows] > split_bins[nodes])
        gradient_sums, hessian_sums = (
            np.bincount(nodes, w, n_internal_nodes + 1) for w in (gradients, hessians)
        )
        forest.leaves[tree] = (
            -config.learning_rate * gradient_sums / (hessian_sums + config.l2_penalty)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_quantile_bins(
    samples: np.ndarray, n_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each feature, the upper bin edges and the bin index of every sample.

    Each edge lies halfway to the next observed value, which leaves a margin on both sides of a split.
    """
    bin_edges = np.empty((samples.shape[1], n_bins))
    for feature, column in enumerate(samples.T):
        observed = np.append(np.unique(column), np.inf)
        quantiles = np.quantile(
            column, np.arange(1, n_bins + 1) / n_bins, method="lower"
        )
        bin_edges[feature] = (
            quantiles + observed[np.searchsorted(observed, quantiles, "right")]
        ) / 2
    return bin_edges, np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)]
    )


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and the last left-side bin for each node of a level. The top bin means no split."""
    n_bins = config.bins
    histograms = np.empty((3, n_nodes, len(binned), n_bins))
    for feature, flat_bins in enumerate(binned + nodes * n_bins):
        for stat, weights in enumerate((gradients, hessians, None)):
            histograms[stat, :, feature] = np.bincount(
                flat_bins, weights, n_nodes * n_bins
            ).reshape(n_nodes, -1)
    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left

    def compute_leaf_gain(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.l2_penalty)

    gains = (
        compute_leaf_gain(left) + compute_leaf_gain(right) - compute_leaf_gain(parent)
    )
    gains[np.minimum(left[2], right[2]) < config.min_leaf_rows] = 0
    gains = gains.reshape(n_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), n_bins)
    return features, np.where(gains.max(axis=1) > 0, split_bins, n_bins - 1)
