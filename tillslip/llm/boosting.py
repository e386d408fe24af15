"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from typing import NamedTuple

import numpy as np


class BoostingConfig(NamedTuple):
    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    l2: float = 1.0
    min_leaf_rows: int = 2


class Forest(NamedTuple):
    """An ensemble of complete binary trees, one per array row. Node n has children 2n + 1 and 2n + 2.

    Values above the threshold go to the right child. Nodes that do not split have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability with a vectorised, level-by-level tree traversal."""
        rows = np.arange(len(values))[:, None]
        trees = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(values), len(trees)), np.intp)
        for _ in range(n_internal.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    values[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return _sigmoid(self.prior + self.leaves[trees, nodes - n_internal].sum(axis=1))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return each bin's upper edge, midway between observed values. Unused bins have an infinite edge.

    Half the edges are quantile-based. The rest are evenly spaced, so that small outlier clusters get a bin.
    """
    distinct = np.unique(values)
    edges = np.full(n_bins, np.inf)
    if len(distinct) > 1:
        steps = np.linspace(0, 1, n_bins // 2, endpoint=False)
        candidates = np.r_[
            np.quantile(values, steps), distinct[0] + steps * np.ptp(distinct)
        ]
        upper_idx = np.unique(
            np.clip(
                np.searchsorted(distinct, candidates, "right"), 1, len(distinct) - 1
            )
        )
        edges[: len(upper_idx)] = (distinct[upper_idx - 1] + distinct[upper_idx]) / 2
    return edges


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left bin for each node in a level. With no gain, all bins go left."""
    cells = nodes * config.bins + binned
    n_cells = n_nodes * config.bins
    row_stats = gradients, hessians, np.ones(len(nodes))
    histograms = np.array(
        [
            [np.bincount(cell_idx, stat, n_cells) for cell_idx in cells]
            for stat in row_stats
        ]
    )
    left = (
        histograms.reshape(3, len(binned), n_nodes, config.bins)
        .transpose(0, 2, 1, 3)
        .cumsum(axis=3)
    )
    parent = left[..., -1:]
    right = parent - left
    left_score, right_score, parent_score = (
        sums[0] ** 2 / (sums[1] + config.l2) for sums in (left, right, parent)
    )
    is_valid = np.minimum(left[2], right[2]) >= config.min_leaf_rows
    gains = np.where(is_valid, left_score + right_score - parent_score, 0)
    # Break ties by splitting in the middle of the widest gap between the two sides.
    is_best = gains >= gains.max(axis=(1, 2), keepdims=True) - 1e-12
    features = is_best.sum(axis=2).argmax(axis=1)
    cumulative_ties = is_best[np.arange(n_nodes), features].cumsum(axis=1)
    middle_bins = (2 * cumulative_ties > cumulative_ties[:, -1:]).argmax(axis=1)
    return features, np.where(
        gains.max(axis=(1, 2)) > 1e-9, middle_bins, config.bins - 1
    )


def fit_forest(
    values: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit a forest by Newton boosting on the logistic loss. With no training rows, it always predicts 0.5."""
    edges = np.array([_bin_edges(column, config.bins) for column in values.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, values.T)
        ]
    )
    rows = np.arange(len(labels))
    split_shape = (config.trees, 2**config.depth - 1)
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    forest = Forest(
        prior,
        np.zeros(split_shape, np.intp),
        np.zeros(split_shape),
        np.zeros((config.trees, 2**config.depth)),
    )
    margins = np.full(len(labels), prior)
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        predicted = _sigmoid(margins)
        gradients, hessians, nodes = (
            predicted - labels,
            predicted * (1 - predicted),
            np.zeros(len(labels), np.intp),
        )
        for n_nodes in 2 ** np.arange(config.depth):
            split_features, split_bins = _find_best_splits(
                binned, nodes, n_nodes, gradients, hessians, config
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            features[level], thresholds[level] = (
                split_features,
                edges[split_features, split_bins],
            )
            nodes = 2 * nodes + (
                binned[split_features[nodes], rows] > split_bins[nodes]
            )
        gradient_sums, hessian_sums = (
            np.bincount(nodes, weights, len(leaves))
            for weights in (gradients, hessians)
        )
        leaves[:] = -config.learning_rate * gradient_sums / (hessian_sums + config.l2)
        margins += leaves[nodes]
    return forest
