"""Gradient-boosted trees for binary classification, small enough to ship to every task."""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 32


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees stored in heap order.

    A sample goes to the right child when its feature value exceeds the split threshold.
    """

    features: np.ndarray
    splits: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each sample."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        node_ids = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.splits[tree_ids, node_ids])
        return self.leaves[tree_ids, node_ids - num_internal_nodes].sum(axis=1)


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and bin of the split that most reduces logistic loss at each node."""
    num_features = binned.shape[1]
    histogram_indices = (
        (node_ids[:, None] * num_features + np.arange(num_features)) * NUM_BINS + binned
    ).ravel()
    cum_residual, cum_hessian = (
        np.bincount(
            histogram_indices,
            np.repeat(values, num_features),
            num_nodes * num_features * NUM_BINS,
        )
        .reshape(num_nodes, num_features, NUM_BINS)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    right_gains = (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + 1
    )
    gains = cum_residual**2 / (cum_hessian + 1) + right_gains
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), NUM_BINS)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.25,
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss, with feature quantiles as split candidates."""
    bin_edges = np.full((samples.shape[1], NUM_BINS), np.inf)
    for edges, column in zip(bin_edges, samples.T):
        values = np.unique(column)
        values = (
            values
            if len(values) < NUM_BINS
            else np.quantile(column, np.arange(1, NUM_BINS) / NUM_BINS)
        )
        edges[: len(values)] = values
    binned = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margins, fitted_trees = np.zeros(len(samples)), []
    for _ in range(num_trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        node_ids, features, splits = np.zeros(len(samples), np.intp), [], []
        for level in range(depth):
            best_features, best_bins = _find_best_splits(
                binned, node_ids, 1 << level, residuals, hessians
            )
            features.append(best_features)
            splits.append(bin_edges[best_features, best_bins])
            node_ids = 2 * node_ids + (
                binned[np.arange(len(samples)), best_features[node_ids]]
                > best_bins[node_ids]
            )
        leaf_sums = [
            np.bincount(node_ids, values, 1 << depth)
            for values in (residuals, hessians)
        ]
        leaves = learning_rate * leaf_sums[0] / (leaf_sums[1] + 1)
        margins += leaves[node_ids]
        fitted_trees.append((np.concatenate(features), np.concatenate(splits), leaves))
    return BoostedTrees(*map(np.array, zip(*fitted_trees)))


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling (Platt, 1999) on held-out margins and return the slope and intercept."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return coefficients
