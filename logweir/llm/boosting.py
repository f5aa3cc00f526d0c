"""Histogram-based gradient-boosted trees for binary classification, grown level by level."""

from typing import NamedTuple

import numpy as np

from logweir.llm.learning import sigmoid

_BINS = 24
_L2_PENALTY = 1.0

# Fraction of features sampled for each tree, so that no single feature dominates.
_FEATURE_FRACTION = 0.5

# Rows with a gradient magnitude below this are sampled in proportion to it, then inverse-probability weighted.
_LARGE_GRADIENT_THRESHOLD = 0.2


class Forest(NamedTuple):
    """An ensemble of complete binary trees in heap order: the root is 1, and node n has children 2n and 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def logits(self, rows: np.ndarray) -> np.ndarray:
        n_leaves = self.leaves.shape[1]
        flat_values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        total = np.zeros(len(rows))
        for features, thresholds, leaves in zip(*self):
            nodes = np.ones(len(rows), np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    flat_values[row_offsets + features[nodes]] > thresholds[nodes]
                )
            total += leaves[nodes - n_leaves]
        return total


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Fit one tree, returning each internal node's split column and last left bin, and each leaf's Newton step.

    ``bins`` is stored by column, so that each histogram reads contiguous memory.
    """
    n_rows = bins.shape[1]
    split_cols = np.zeros(1 << depth, np.intp)
    split_bins = np.zeros(1 << depth, np.intp)
    nodes = np.ones(n_rows, np.intp)
    for n_nodes in (1 << level for level in range(depth)):
        node_offsets = (nodes - n_nodes) * _BINS
        bin_ids = (node_offsets + column for column in bins)
        hists = np.array(
            [
                [np.bincount(ids, w, n_nodes * _BINS) for w in (gradients, hessians)]
                for ids in bin_ids
            ]
        )
        left_g, left_h = (
            hists.reshape(-1, 2, n_nodes, _BINS).transpose(1, 2, 0, 3).cumsum(axis=3)
        )
        right_g = left_g[..., -1:] - left_g
        right_h = left_h[..., -1:] - left_h
        gains = left_g**2 / (left_h + _L2_PENALTY) + right_g**2 / (
            right_h + _L2_PENALTY
        )
        level = slice(n_nodes, 2 * n_nodes)
        split_cols[level], split_bins[level] = np.divmod(
            gains.reshape(n_nodes, -1).argmax(axis=1), _BINS
        )
        nodes = 2 * nodes + (
            bins[split_cols[nodes], np.arange(n_rows)] > split_bins[nodes]
        )
    leaf_g, leaf_h = (
        np.bincount(nodes - (1 << depth), w, 1 << depth) for w in (gradients, hessians)
    )
    return split_cols, split_bins, -leaf_g / (leaf_h + _L2_PENALTY)


def fit_forest(
    rows: np.ndarray,
    targets: np.ndarray,
    n_trees: int = 100,
    depth: int = 6,
    learning_rate: float = 0.3,
    seed: int = 0,
) -> Forest:
    """Fit boosted trees to the feature matrix ``rows`` by minimizing the logistic loss on ``targets``."""
    rng = np.random.default_rng(seed)
    edges = np.full((rows.shape[1], _BINS), np.inf, rows.dtype)
    bins = np.empty(rows.shape[::-1], np.uint8)
    for column_edges, column_bins, column in zip(
        edges, bins, map(np.ascontiguousarray, rows.T)
    ):
        # Count the minimum only once in the quantiles, so that a sparse binary feature still gets a bin edge.
        values = np.append(column[column > column.min()], column.min())
        column_edges[:-1] = np.quantile(
            values, np.arange(_BINS - 1) / (_BINS - 1), method="lower"
        )
        column_bins[:] = np.searchsorted(column_edges, column)
    logits, trees = np.zeros(len(rows)), []
    for _ in range(n_trees):
        preds = sigmoid(logits)
        sample_probs = np.minimum(
            np.abs(preds - targets) / _LARGE_GRADIENT_THRESHOLD, 1
        )
        row_ids = np.flatnonzero(rng.random(len(rows)) < sample_probs)
        gradients, hessians = (
            x[row_ids] / sample_probs[row_ids]
            for x in (preds - targets, preds * (1 - preds))
        )
        feature_ids = rng.permutation(rows.shape[1])[
            : max(round(_FEATURE_FRACTION * rows.shape[1]), 2)
        ]
        split_cols, split_bins, leaves = _grow_tree(
            bins[feature_ids].take(row_ids, axis=1), gradients, hessians, depth
        )
        trees.append(
            (
                feature_ids[split_cols],
                edges[feature_ids[split_cols], split_bins],
                learning_rate * leaves,
            )
        )
        logits += Forest(*(field[None] for field in trees[-1])).logits(rows)
    return Forest(*map(np.stack, zip(*trees)))
