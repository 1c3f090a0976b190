"""Gradient-boosted trees and isotonic calibration for a bounded sample of dense rows.

The sample is only a few megabytes. Training locally avoids the hundreds of tiny jobs that
distributed training would launch, and the memory needed to schedule them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_TREE_DEPTH = 3
_INNER_NODES = 2**_TREE_DEPTH - 1
_NUM_BINS = 256
_LEARNING_RATE = 0.3
_L2_REGULARIZATION = 1.0

# The last threshold is infinite, so a node with no gain never routes unseen rows to an empty leaf.
_NO_SPLIT = _NUM_BINS - 1


@dataclass(frozen=True)
class Booster:
    """Complete binary trees, one per row of each array; node n has children 2n + 1 and 2n + 2."""

    prior: float
    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.leaves))
        nodes = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(_TREE_DEPTH):
            values = np.take_along_axis(rows, self.columns[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.prior + self.leaves[trees, nodes - _INNER_NODES].sum(axis=1)
        )


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear map from raw scores to observed positive rates."""

    scores: np.ndarray
    shares: np.ndarray

    def apply(self, raw_scores: np.ndarray) -> np.ndarray:
        return np.interp(raw_scores, self.scores, self.shares)


def fit_booster(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int,
    seed: int = 0,
    rising: Sequence[int] = (),
) -> Booster:
    """Fit trees by Newton boosting on the logistic loss, sampling half the features at each node.

    Args:
        rising: Indices of features with a monotonic constraint: increasing the value never
            decreases the predicted probability.
    """
    rng = np.random.default_rng(seed)
    num_features = rows.shape[1]
    is_monotonic = np.isin(np.arange(num_features), rising)
    bin_edges = np.array([_candidate_thresholds(values) for values in rows.T])
    bins = np.column_stack(
        [edges.searchsorted(values) for edges, values in zip(bin_edges, rows.T)]
    )
    prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    margins = np.full(len(rows), prior)
    split_features, split_bins = np.zeros((2, trees, _INNER_NODES), np.int64)
    leaves = np.zeros((trees, _INNER_NODES + 1))
    for tree in range(trees):
        predicted = _sigmoid(margins)
        derivatives = np.array([labels - predicted, predicted * (1 - predicted)])
        nodes = np.zeros(len(rows), np.int64)
        bounds = np.tile([-np.inf, np.inf], (2 * _INNER_NODES + 1, 1))

        def node_weight(node: int) -> float:
            return np.clip(
                _newton_step(derivatives[:, nodes == node].sum(axis=1)), *bounds[node]
            )

        for node in range(_INNER_NODES):
            node_rows = np.flatnonzero(nodes == node)
            left = 2 * node + 1
            right = 2 * node + 2
            candidates = rng.choice(
                num_features, (num_features + 1) // 2, replace=False
            )
            node_bins = bins[np.ix_(node_rows, candidates)]
            best_idx, split_bin = _find_best_split(
                node_bins, derivatives[:, node_rows], is_monotonic[candidates]
            )
            split_features[tree, node], split_bins[tree, node] = (
                candidates[best_idx],
                split_bin,
            )
            nodes[node_rows] = left + (node_bins[:, best_idx] > split_bin)
            bounds[[left, right]] = bounds[node]
            if is_monotonic[candidates[best_idx]] and split_bin != _NO_SPLIT:
                bounds[left, 1] = bounds[right, 0] = (
                    node_weight(left) + node_weight(right)
                ) / 2
        leaves[tree] = [
            _LEARNING_RATE * node_weight(_INNER_NODES + leaf)
            for leaf in range(leaves.shape[1])
        ]
        margins += leaves[tree, nodes - _INNER_NODES]
    return Booster(prior, split_features, bin_edges[split_features, split_bins], leaves)


def fit_calibration(raw_scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit an isotonic regression of labels on scores with the pool adjacent violators algorithm."""
    scores, codes = np.unique(raw_scores, return_inverse=True)
    pools = []
    for score, positives, count in zip(
        scores, np.bincount(codes, labels), np.bincount(codes)
    ):
        min_score = score
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            min_score, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((min_score, score, positives, count))
    pools = np.array(pools)
    return Calibration(pools[:, :2].ravel(), (pools[:, 2] / pools[:, 3]).repeat(2))


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Combine quantiles, which resolve dense regions, with a uniform grid that covers the gaps."""
    quantiles = np.quantile(values, np.linspace(0, 1, _NUM_BINS // 2))
    grid = np.linspace(values.min(), values.max(), _NUM_BINS // 2)[:-1]
    return np.sort(np.concatenate([quantiles, grid, [np.inf]]))


def _find_best_split(
    bins: np.ndarray, derivatives: np.ndarray, is_monotonic: np.ndarray
) -> tuple[int, int]:
    """Return the feature and last left bin with the highest gain, taking the middle of tied bins."""
    num_features = bins.shape[1]
    flat_bins = (bins + _NUM_BINS * np.arange(num_features)).ravel()
    histograms = [
        np.bincount(flat_bins, d.repeat(num_features), num_features * _NUM_BINS)
        for d in derivatives
    ]
    left = np.reshape(histograms, (2, num_features, _NUM_BINS)).cumsum(axis=2)
    right = left[..., -1:] - left
    gains = left[0] * _newton_step(left) + right[0] * _newton_step(right)
    gains -= gains[:, -1:]
    gains[is_monotonic[:, None] & (_newton_step(left) > _newton_step(right))] = 0
    feature = gains.max(axis=1).argmax()
    best_bins = np.flatnonzero(gains[feature] == gains[feature].max())
    return feature, best_bins[len(best_bins) // 2] if gains.max() > 0 else _NO_SPLIT


def _newton_step(derivatives: np.ndarray) -> np.ndarray:
    neg_gradient, hessian = derivatives
    return neg_gradient / (hessian + _L2_REGULARIZATION)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
