"""Gradient-boosted trees and isotonic calibration for a bounded sample of dense features."""

from dataclasses import dataclass

import numpy as np

from closingbell.llm.descent import sigmoid

_N_TREES = 50
_TREE_DEPTH = 3
_MAX_BINS = 64
_LEARNING_RATE = 0.2
_LEAF_PENALTY = 1.0
_MIN_GAIN = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees, one per row. Node `i` has children `2i` and `2i + 1`."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log odds of the positive class for each sample."""
        margins = np.full(len(samples), self.base)
        row_idx = np.arange(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(samples), int)
            for _ in range(_TREE_DEPTH):
                nodes = 2 * nodes + (
                    samples[row_idx, features[nodes]] > thresholds[nodes]
                )
            margins += leaves[nodes - len(leaves)]
        return margins


def fit_boosted_trees(samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Fit boosted trees using Newton steps on the logistic loss and histogram-based splits."""
    edges = np.array([_bin_edges(column) for column in samples.T])
    binned = np.column_stack(
        [np.searchsorted(bins, col) for bins, col in zip(edges, samples.T)]
    )
    n_leaves = 1 << _TREE_DEPTH
    features = np.zeros((_N_TREES, n_leaves), int)
    thresholds = np.zeros((_N_TREES, n_leaves))
    leaves = np.zeros((_N_TREES, n_leaves))
    base_margin = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    margins = np.full(len(samples), base_margin)
    row_idx = np.arange(len(samples))
    for tree in range(_N_TREES):
        probs = sigmoid(margins)
        neg_grad, hess = labels - probs, probs * (1 - probs)
        nodes = np.ones(len(samples), int)
        for n_nodes in (1 << depth for depth in range(_TREE_DEPTH)):
            feature, split_bin = _best_splits(
                binned, nodes - n_nodes, n_nodes, neg_grad, hess
            )
            features[tree, n_nodes : 2 * n_nodes] = feature
            thresholds[tree, n_nodes : 2 * n_nodes] = edges[feature, split_bin]
            nodes = 2 * nodes + (
                samples[row_idx, features[tree, nodes]] > thresholds[tree, nodes]
            )
        grad_sums, hess_sums = (
            np.bincount(nodes - n_leaves, x, n_leaves) for x in (neg_grad, hess)
        )
        leaves[tree] = _LEARNING_RATE * grad_sums / (hess_sums + _LEAF_PENALTY)
        margins += leaves[tree, nodes - n_leaves]
    return BoostedTrees(features, thresholds, leaves, base_margin)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges: evenly sampled midpoints of distinct values, padded with infinity."""
    values = np.unique(column).astype(float)
    midpoints = (values[1:] + values[:-1]) / 2
    midpoints = midpoints[:: len(midpoints) // (_MAX_BINS - 1) + 1]
    return np.pad(midpoints, (0, _MAX_BINS - len(midpoints)), constant_values=np.inf)


def _best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    neg_grad: np.ndarray,
    hess: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin assigned to its left child.

    If no split reaches `_MIN_GAIN`, all bins go to the left child.
    """
    shape = (n_nodes, binned.shape[1], _MAX_BINS)
    flat_idx = (
        (nodes[:, None] * shape[1] + np.arange(shape[1])) * _MAX_BINS + binned
    ).ravel()
    cum_grad, cum_hess = (
        np.bincount(flat_idx, values.repeat(shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (neg_grad, hess)
    )
    left_score = cum_grad**2 / (cum_hess + _LEAF_PENALTY)
    right_score = (cum_grad[..., -1:] - cum_grad) ** 2 / (
        cum_hess[..., -1:] - cum_hess + _LEAF_PENALTY
    )
    gains = (left_score + right_score - left_score[..., -1:]).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), _MAX_BINS)
    return feature, np.where(gains.max(axis=1) >= _MIN_GAIN, split_bin, _MAX_BINS - 1)


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression and return the calibration points for `np.interp`.

    Uses the pool adjacent violators algorithm: adjacent margins are pooled until the positive rates
    increase. Each pool contributes its mean margin and positive rate.
    """
    values, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        [counts, np.bincount(inverse, labels), values * counts]
    ):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, positives, margin_sums = np.array(pools).T
    return margin_sums / counts, positives / counts
