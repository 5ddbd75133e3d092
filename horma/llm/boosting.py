"""Gradient-boosted trees small enough to run inference inside the page-parsing task."""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 32

# Shrinks a leaf's value toward zero when its samples are few or already well fitted.
_L2_REGULARIZATION = 2.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in level order: the children of split i are 2i + 1 and 2i + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def __call__(self, samples: np.ndarray) -> np.ndarray:
        flat_samples = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        node = np.zeros(len(samples), int)
        for _ in range(len(self.features).bit_length()):
            node = (
                2 * node
                + 1
                + (
                    flat_samples[row_offsets + self.features[node]]
                    > self.thresholds[node]
                )
            )
        return self.values[node - len(self.features)]


def predict_log_odds(trees: list[Tree], samples: np.ndarray) -> np.ndarray:
    return sum(tree(samples) for tree in trees)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 120,
    depth: int = 6,
    learning_rate: float = 0.3,
    samples_per_tree: int = 4000,
) -> list[Tree]:
    """Fit boosted trees with logistic loss, subsampling rows in proportion to gradient magnitude.

    Each tree considers a random half of the features, so predictions don't rely on a single
    feature. Leaf values are computed from all samples.
    """
    rng = np.random.default_rng(0)
    edges = np.array([_compute_bin_edges(column) for column in samples.T])
    binned = np.column_stack(
        [
            np.searchsorted(*edges_and_values).astype(np.uint8)
            for edges_and_values in zip(edges, samples.T)
        ]
    )
    trees, log_odds = [], np.zeros(len(samples))
    for _ in range(num_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        gradient, hessian = labels - probs, probs * (1 - probs)
        sampling_probs = np.minimum(
            1, np.abs(gradient) * samples_per_tree / np.abs(gradient).sum()
        )
        row_ids = np.flatnonzero(rng.random(len(samples)) < sampling_probs)
        weighted_stats = (
            gradient[row_ids] / sampling_probs[row_ids],
            hessian[row_ids] / sampling_probs[row_ids],
        )
        feature_subset = np.sort(rng.permutation(samples.shape[1])[::2])
        subset_indices, bins = _grow_tree(
            binned[np.ix_(row_ids, feature_subset)], *weighted_stats, depth
        )
        features = feature_subset[subset_indices]
        leaf_ids = Tree(features, edges[features, bins], np.arange(2**depth))(samples)
        grad_sum, hess_sum = (
            np.bincount(leaf_ids, stat, 2**depth) for stat in (gradient, hessian)
        )
        trees.append(
            Tree(
                features,
                edges[features, bins],
                learning_rate * grad_sum / (hess_sum + _L2_REGULARIZATION),
            )
        )
        log_odds += trees[-1](samples)
    return trees


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges: one per distinct value if they fit, else quantiles."""
    edges = np.unique(values)
    if len(edges) >= NUM_BINS:
        edges = np.unique(
            np.quantile(
                values, np.arange(NUM_BINS - 1) / (NUM_BINS - 1), method="lower"
            )
        )
    return np.pad(edges, (0, NUM_BINS - len(edges)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Return the feature and bin of each split, chosen from gradient and Hessian histograms."""
    num_samples, num_features = binned.shape
    bin_offsets = binned + np.arange(num_features) * NUM_BINS
    repeated_stats = np.repeat(gradient, num_features), np.repeat(hessian, num_features)
    splits, node = [], np.zeros(num_samples, int)
    for level in range(depth):
        hist_indices = (bin_offsets + node[:, None] * num_features * NUM_BINS).ravel()
        histograms = [
            np.bincount(hist_indices, stat, 2**level * num_features * NUM_BINS)
            for stat in repeated_stats
        ]
        left_grad, left_hess = np.reshape(
            histograms, (2, -1, num_features, NUM_BINS)
        ).cumsum(axis=-1)
        right_grad = left_grad[..., -1:] - left_grad
        right_hess = left_hess[..., -1:] - left_hess
        gain = left_grad**2 / (left_hess + _L2_REGULARIZATION) + right_grad**2 / (
            right_hess + _L2_REGULARIZATION
        )
        feature, split_bin = np.divmod(
            gain.reshape(2**level, -1).argmax(axis=1), NUM_BINS
        )
        splits.append((feature, split_bin))
        node = 2 * node + (
            binned[np.arange(num_samples), feature[node]] > split_bin[node]
        )
    return tuple(np.concatenate(splits, axis=1))
