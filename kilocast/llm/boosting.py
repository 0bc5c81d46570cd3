"""Array-backed histogram gradient-boosted trees for binary classification (Friedman 2001; Ke et al. 2017)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters.

    Attributes:
        trees: Number of trees.
        depth: Number of split levels per tree.
        rate: Learning rate applied to each tree's Newton step.
        bins: Number of quantile bins per feature. Bin edges are the candidate splits.
        min_leaf_rows: Minimum number of training rows on each side of a split.
        l2: L2 regularization strength for leaf values.
    """

    trees: int = 60
    depth: int = 4
    rate: float = 0.15
    bins: int = 64
    min_leaf_rows: int = 4
    l2: float = 3.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    Attributes:
        prior: Initial log-odds.
        features: Split feature index of each internal node.
        thresholds: Split threshold of each internal node, or infinity for no split. Greater values go right.
        leaves: Each leaf's contribution to the log-odds.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of class 1. Traversal is level-wise, vectorized over samples and trees."""
        trees = np.arange(len(self.leaves))
        n_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.prior + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Fit boosted trees to ``labels`` in [0, 1] using logistic loss. With no samples, the model predicts 0.5."""
    bin_edges = np.array([_cuts(column, config.bins) for column in samples.T])
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    log_odds, trees = np.full(len(samples), prior), []
    for _ in range(config.trees):
        probs = _sigmoid(log_odds)
        features, split_bins, leaves, leaf_ids = _grow_tree(
            binned, labels - probs, probs * (1 - probs), config
        )
        log_odds += leaves[leaf_ids]
        trees.append((features, bin_edges[features, split_bins], leaves))
    return BoostedTrees(prior, *map(np.array, zip(*trees)))


def _cuts(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges: midpoints between each quantile and the next distinct value, padded with infinity."""
    distinct = np.append(np.unique(column), np.inf)
    ranks = np.arange(1, n_bins) * len(column) // n_bins
    indices = np.unique(
        np.searchsorted(distinct, np.sort(column)[ranks[ranks < len(column)]])
    )
    return np.pad(
        (distinct[indices] + distinct[indices + 1]) / 2,
        (0, n_bins - len(indices)),
        constant_values=np.inf,
    )


def _grow_tree(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple:
    """Grow one tree level-wise. Return split features, split bins, leaf values and each row's leaf index."""
    row_indices = np.arange(len(residuals))
    node_ids, features, split_bins = np.zeros_like(row_indices), [], []
    for n_nodes in (2**level for level in range(config.depth)):
        flat_bins, size = binned + node_ids * config.bins, n_nodes * config.bins
        histograms = [
            [np.bincount(ids, weights, size) for ids in flat_bins]
            for weights in (residuals, hessians, None)
        ]
        left = np.reshape(histograms, (3, len(binned), n_nodes, config.bins)).cumsum(
            axis=-1
        )
        parent = left[..., -1:]
        right = parent - left
        left_score, right_score, parent_score = (
            sums[0] ** 2 / (sums[1] + config.l2) for sums in (left, right, parent)
        )
        is_valid = np.minimum(left[2], right[2]) >= config.min_leaf_rows
        gains = (
            np.where(is_valid, left_score + right_score - parent_score, 0)
            .transpose(1, 0, 2)
            .reshape(n_nodes, -1)
        )
        feature, split_bin = np.divmod(gains.argmax(axis=1), config.bins)
        split_bin[gains.max(axis=1) <= 0] = config.bins - 1
        node_ids = 2 * node_ids + (
            binned[feature[node_ids], row_indices] > split_bin[node_ids]
        )
        features.append(feature)
        split_bins.append(split_bin)
    residual_sums, hessian_sums = (
        np.bincount(node_ids, weights, 2**config.depth)
        for weights in (residuals, hessians)
    )
    leaves = config.rate * residual_sums / (hessian_sums + config.l2)
    return np.concatenate(features), np.concatenate(split_bins), leaves, node_ids


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
