"""Histogram-based gradient-boosted decision trees for binary classification."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees of equal depth, stored as arrays with one row per tree.

    Internal node ``n`` routes a sample to node ``2n + 2`` if its feature exceeds the threshold, and
    to ``2n + 1`` otherwise. A node that does not split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return positive-class probabilities, vectorized over samples and trees at each level."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.base + self.leaves[trees, nodes - n_internal].sum(axis=1))


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for Newton boosting with logistic loss."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    n_bins: int = 64
    min_leaf_rows: int = 5
    penalty: float = 1.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Fit an ensemble to labels in [0, 1]. With no samples, it always predicts 0.5."""
        n_internal = 2**self.depth - 1
        ensemble = TreeEnsemble(
            base=float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))),
            features=np.zeros((self.n_trees, n_internal), np.intp),
            thresholds=np.full((self.n_trees, n_internal), np.inf),
            leaves=np.zeros((self.n_trees, n_internal + 1)),
        )
        if not len(samples):
            return ensemble
        edges = np.array([self._edges(values) for values in samples.T])
        bins = np.array([np.searchsorted(*args) for args in zip(edges, samples.T)])
        log_odds = np.full(len(samples), ensemble.base)
        sample_ids = np.arange(len(samples))
        for tree in range(self.n_trees):
            probs = _sigmoid(log_odds)
            residuals = labels - probs
            hessians = probs * (1 - probs)
            nodes = np.zeros(len(samples), np.intp)
            for n_nodes in 2 ** np.arange(self.depth):
                features, split_bins = self._best_splits(
                    bins, nodes, n_nodes, residuals, hessians
                )
                ensemble.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
                ensemble.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                    features, split_bins
                ]
                nodes = 2 * nodes + (
                    bins[features[nodes], sample_ids] > split_bins[nodes]
                )
            residual_sums = np.bincount(nodes, residuals, n_internal + 1)
            hessian_sums = np.bincount(nodes, hessians, n_internal + 1)
            ensemble.leaves[tree] = (
                self.learning_rate * residual_sums / (hessian_sums + self.penalty)
            )
            log_odds += ensemble.leaves[tree, nodes]
        return ensemble

    def _edges(self, values: np.ndarray) -> np.ndarray:
        """Return the upper edges of quantile bins, each midway between two observed values."""
        distinct = np.append(np.unique(values), np.inf)
        quantiles = np.quantile(
            values, np.arange(1, self.n_bins + 1) / self.n_bins, method="lower"
        )
        lower_indices = np.searchsorted(distinct, quantiles)
        return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2

    def _best_splits(
        self,
        bins: np.ndarray,
        nodes: np.ndarray,
        n_nodes: int,
        residuals: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each node in a level, return the best split feature and the last bin routed left."""
        histograms = np.empty((3, n_nodes, len(bins), self.n_bins))
        for feature, flat_bins in enumerate(nodes * self.n_bins + bins):
            for stat, weights in enumerate((residuals, hessians, None)):
                sums = np.bincount(flat_bins, weights, n_nodes * self.n_bins)
                histograms[stat, :, feature] = sums.reshape(n_nodes, -1)
        left = histograms.cumsum(axis=-1)
        parent = left[..., -1:]
        right = parent - left
        scores = [
            stats[0] ** 2 / (stats[1] + self.penalty) for stats in (left, right, parent)
        ]
        is_valid = np.minimum(left[2], right[2]) >= self.min_leaf_rows
        gains = np.where(is_valid, scores[0] + scores[1] - scores[2], 0).reshape(
            n_nodes, -1
        )
        features, split_bins = np.divmod(gains.argmax(axis=1), self.n_bins)
        return features, np.where(gains.max(axis=1) > 0, split_bins, self.n_bins - 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
