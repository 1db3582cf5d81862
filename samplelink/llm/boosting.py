"""Gradient-boosted decision trees for binary classification, small enough to score in any task."""

from dataclasses import dataclass
from typing import Self

import numpy as np

NUM_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored as one tree per array row.

    Node ``n`` routes a row to ``2n + 2`` if its feature is above the threshold, else to ``2n + 1``.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 40,
        depth: int = 6,
        learning_rate: float = 0.4,
        l2_penalty: float = 2.0,
    ) -> Self:
        """Minimize the logistic loss by Newton steps, choosing splits from quantile histograms."""
        edges = np.quantile(
            rows, np.arange(1, NUM_BINS + 1) / NUM_BINS, axis=0, method="lower"
        ).T
        binned = np.column_stack(
            [np.searchsorted(e, column) for e, column in zip(edges, rows.T)]
        )
        bin_ids = (binned + NUM_BINS * np.arange(rows.shape[1])).astype(np.int32)
        scores, trees = np.zeros(len(rows)), []
        for _ in range(n_trees):
            probs = 1 / (1 + np.exp(-scores))
            gradients, hessians = probs - labels, probs * (1 - probs)
            # Skip rows with small gradients: they are already well classified and barely affect
            # the splits.
            active = np.flatnonzero(np.abs(gradients) >= np.abs(gradients).mean() / 2)
            splits = _grow_tree(
                bin_ids[active], gradients[active], hessians[active], depth, l2_penalty
            )
            features = splits // NUM_BINS
            thresholds = edges.ravel()[splits]
            leaf_ids = _find_leaves(rows, features, thresholds)
            grad_sum, hess_sum = (
                np.bincount(leaf_ids, w, 1 << depth) for w in (gradients, hessians)
            )
            leaves = -learning_rate * grad_sum / (hess_sum + l2_penalty)
            scores += leaves[leaf_ids]
            trees.append((features, thresholds, leaves))
        return cls(*map(np.array, zip(*trees)))

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        trees = zip(self.features, self.thresholds, self.leaves)
        return sum(
            leaves[_find_leaves(rows, features, thresholds)]
            for features, thresholds, leaves in trees
        )


def _find_leaves(
    rows: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the index of the leaf that each row reaches."""
    values = rows.ravel()
    row_offsets = np.arange(len(rows)) * rows.shape[1]
    nodes = np.zeros(len(rows), np.intp)
    for _ in range(len(features).bit_length()):
        is_above = values.take(row_offsets + features.take(nodes)) > thresholds.take(
            nodes
        )
        nodes = 2 * nodes + 1 + is_above
    return nodes - len(features)


def _grow_tree(
    bin_ids: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    l2_penalty: float,
) -> np.ndarray:
    """Return each node's best split in level order, as ``feature * NUM_BINS + last left bin``."""
    n_features = bin_ids.shape[1]
    nodes = np.zeros(len(bin_ids), np.intp)
    splits = []
    for level in range(depth):
        histogram_keys = (bin_ids + (nodes * n_features * NUM_BINS)[:, None]).ravel()
        left_grad, left_hess = (
            np.bincount(
                histogram_keys,
                np.repeat(weights, n_features),
                n_features * NUM_BINS << level,
            )
            .reshape(-1, n_features, NUM_BINS)
            .cumsum(axis=2)
            for weights in (gradients, hessians)
        )
        right_gain = (left_grad[..., -1:] - left_grad) ** 2 / (
            left_hess[..., -1:] - left_hess + l2_penalty
        )
        best_splits = (
            (left_grad**2 / (left_hess + l2_penalty) + right_gain)
            .reshape(1 << level, -1)
            .argmax(axis=1)
        )
        nodes = 2 * nodes + (
            bin_ids[np.arange(len(bin_ids)), best_splits[nodes] // NUM_BINS]
            > best_splits[nodes]
        )
        splits.append(best_splits)
    return np.concatenate(splits)
