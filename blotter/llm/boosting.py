"""Gradient-boosted trees for a few dense features, and isotonic calibration of their scores."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_NUM_BINS = 32
_L2_REGULARIZATION = 1.0
_MIN_LEAF_ROWS = 3
# Require a minimum loss reduction to avoid splitting on noise.
_MIN_SPLIT_GAIN = 2.0


class Forest(NamedTuple):
    """Complete binary trees in heap order: node `n` has children `2n + 1` and `2n + 2`."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's log-odds as the base score plus the sum of its leaf values."""
        trees = np.arange(len(self.features))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return self.base + self.leaves[trees, nodes - n_internal].sum(axis=1)


class Calibration(NamedTuple):
    """A non-decreasing, piecewise linear map from scores to probabilities."""

    scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 3,
    learning_rate: float = 0.25,
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss, with histogram-based split finding."""
    edges = np.array([_compute_bin_edges(values) for values in samples.T])
    bins = np.stack(
        [np.searchsorted(edge, values) for edge, values in zip(edges, samples.T)],
        axis=1,
    )
    flat_bins = bins + _NUM_BINS * np.arange(len(edges))
    n_internal = 2**depth - 1
    base_score = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    forest = Forest(
        base_score,
        np.zeros((n_trees, n_internal), int),
        np.zeros((n_trees, n_internal)),
        np.zeros((n_trees, n_internal + 1)),
    )
    log_odds = np.full(len(labels), base_score)
    for tree in range(n_trees):
        probabilities = 1 / (1 + np.exp(-log_odds))
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(labels), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            hist_indices, size = (
                flat_bins + edges.size * nodes[:, None]
            ).ravel(), n_nodes * edges.size
            hist_weights = (
                np.repeat(residuals, len(edges)),
                np.repeat(hessians, len(edges)),
                None,
            )
            histograms = np.array(
                [np.bincount(hist_indices, weights, size) for weights in hist_weights]
            )
            feature, split_bin = _find_best_splits(
                histograms.reshape(3, n_nodes, *edges.shape)
            )
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                feature, split_bin
            ]
            nodes = 2 * nodes + (
                bins[np.arange(len(nodes)), feature[nodes]] > split_bin[nodes]
            )
        residual_sum, hessian_sum = (
            np.bincount(nodes, weights, n_internal + 1)
            for weights in (residuals, hessians)
        )
        forest.leaves[tree] = (
            learning_rate * residual_sum / (hessian_sum + _L2_REGULARIZATION)
        )
        log_odds += forest.leaves[tree, nodes]
    return forest


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit isotonic regression with the pool adjacent violators algorithm (PAVA).

    The calibration interpolates linearly between pools. With no training data it always returns 0.
    """
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools = []
    for high, positives, count in zip(
        unique_scores, np.bincount(inverse, labels), counts
    ):
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((low, high, positives, count))
    knots = {
        bound: positives / count
        for *bounds, positives, count in pools
        for bound in bounds
    } or {0: 0}
    return Calibration(
        np.array(list(knots), float), np.array(list(knots.values()), float)
    )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints between distinct values. The last is always infinite."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= _NUM_BINS:
        # Give the smallest values their own bins, since it matters whether a count is 0, 1 or 2.
        indices = np.linspace(
            _NUM_BINS // 4, len(midpoints) - 1, _NUM_BINS - 1 - _NUM_BINS // 4
        ).astype(int)
        midpoints = np.concatenate([midpoints[: _NUM_BINS // 4], midpoints[indices]])
    return np.pad(midpoints, (0, _NUM_BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and the last bin assigned to its left child.

    All bins go left if no split reaches the minimum gain.
    """
    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    scores = [
        residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)
        for residual_sum, hessian_sum, _ in (left, right, parent)
    ]
    gains = (scores[0] + scores[1] - scores[2]) * (
        np.minimum(left[2], right[2]) >= _MIN_LEAF_ROWS
    )
    gains[:, 0, -1] = _MIN_SPLIT_GAIN
    return np.divmod(gains.reshape(len(gains), -1).argmax(axis=1), _NUM_BINS)
