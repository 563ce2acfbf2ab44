"""Gradient-boosted trees with monotonic constraints on all features, and isotonic calibration.

MLlib's trees don't support monotonic constraints. Without them, a few mislabelled examples can
teach the model to treat the absence of a signal, such as punctuation, as positive evidence.
"""

from typing import NamedTuple

import numpy as np

_BINS = 64
_LEARNING_RATE = 0.25
_L2_REGULARIZATION = 1.0
_MIN_GAIN = 0.5


class Forest(NamedTuple):
    """Ensemble of complete binary trees, one per array row. Node n has children 2n and 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probability(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of ``feature_matrix``."""
        n_trees, n_leaves = self.leaves.shape
        row, tree = np.ogrid[: len(feature_matrix), :n_trees]
        node = np.ones((len(feature_matrix), n_trees), int)
        for _ in range(n_leaves.bit_length() - 1):
            node = 2 * node + (
                feature_matrix[row, self.features[tree, node]]
                > self.thresholds[tree, node]
            )
        return _sigmoid(self.bias + self.leaves[tree, node - n_leaves].sum(axis=1))


def fit_forest(
    feature_matrix: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> Forest:
    """Fit an ensemble by Newton boosting on the logistic loss, using histogram-based splits."""
    bin_edges = np.stack([_compute_bin_edges(column) for column in feature_matrix.T])
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, feature_matrix.T)]
    )
    bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    margins, trees = np.full(len(labels), bias), []
    for _ in range(n_trees):
        probs = _sigmoid(margins)
        split_features, split_bins, leaf_values, leaf_indices = _grow_tree(
            bins, labels - probs, probs * (1 - probs), depth
        )
        margins += _LEARNING_RATE * leaf_values[leaf_indices]
        trees.append(
            (
                split_features,
                bin_edges[split_features, split_bins],
                _LEARNING_RATE * leaf_values,
            )
        )
    return Forest(*map(np.stack, zip(*trees)), bias)


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators and return the curve's points."""
    unique_scores, inverse_indices, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools = []
    for pool in np.column_stack(
        [unique_scores * counts, np.bincount(inverse_indices, labels), counts]
    ):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, label_sums, sizes = np.transpose(pools)
    return score_sums / sizes, label_sums / sizes


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a tree and return its split features, split bins, leaf values and each example's leaf.

    A split bin is the last bin of the left child. To enforce monotonicity, the right child's value
    must exceed the left child's, and their midpoint bounds the values in both subtrees.
    """
    n_rows, n_features = bins.shape
    split_features = np.zeros(1 << depth, int)
    split_bins = np.full(1 << depth, _BINS - 1)
    node = np.zeros(n_rows, int)
    lower = np.array([-np.inf])
    upper = np.array([np.inf])
    for n_nodes in (1 << level for level in range(depth)):
        hist_indices = (
            (node[:, None] * n_features + np.arange(n_features)) * _BINS + bins
        ).ravel()
        hist_size = n_nodes * n_features * _BINS
        residual_sums, hessian_sums = (
            _left_right_sums(
                np.bincount(hist_indices, np.repeat(weights, n_features), hist_size)
            )
            for weights in (residuals, hessians)
        )
        residual_sums = residual_sums.reshape(2, n_nodes, -1)
        hessian_sums = hessian_sums.reshape(2, n_nodes, -1) + _L2_REGULARIZATION
        child_values = np.clip(
            residual_sums / hessian_sums, lower[:, None], upper[:, None]
        )
        gains = (
            2 * residual_sums * child_values - hessian_sums * child_values**2
        ).sum(axis=0)
        # Splitting at a feature's last bin sends all examples left, which represents no split.
        is_valid_split = (child_values[0] < child_values[1]) & (
            gains > gains[:, [_BINS - 1]] + _MIN_GAIN
        )
        has_split = is_valid_split.any(axis=1)
        best_split = np.where(
            has_split,
            np.where(is_valid_split, gains, -np.inf).argmax(axis=1),
            _BINS - 1,
        )
        split_features[n_nodes : 2 * n_nodes], split_bins[n_nodes : 2 * n_nodes] = (
            np.divmod(best_split, _BINS)
        )
        left, right = child_values[:, np.arange(n_nodes), best_split]
        midpoint = np.where(has_split, (left + right) / 2, upper)
        lower = np.column_stack([lower, np.where(has_split, midpoint, lower)]).ravel()
        upper = np.column_stack([midpoint, upper]).ravel()
        node = 2 * node + (
            bins[np.arange(n_rows), split_features[n_nodes + node]]
            > split_bins[n_nodes + node]
        )
    return split_features, split_bins, np.column_stack([left, right]).ravel(), node


def _left_right_sums(histograms: np.ndarray) -> np.ndarray:
    """Return the sums up to and including each bin, and the sums of the remaining bins."""
    left = np.cumsum(histograms.reshape(-1, _BINS), axis=1)
    return np.stack([left, left[:, -1:] - left])


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    unique_values = np.unique(np.append(column, 0.0))
    midpoints = (
        (unique_values[1:] + unique_values[:-1]) / 2
        if len(unique_values) > 1
        else unique_values
    )
    return np.append(
        np.quantile(midpoints, np.linspace(0, 1, _BINS - 1), method="nearest"), np.inf
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
