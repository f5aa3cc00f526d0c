"""Hierarchical softmax for predicting a subword within its class (Morin and Bengio, 2005)."""

from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np


class HuffmanPaths(NamedTuple):
    """Tree paths for a batch of subwords. Each step is a left (-1) or right (1) branch at an internal node.

    Steps are stored level by level from the leaves up. Level ``i`` covers the first ``sizes[i]`` subwords in
    ``order``, so mapping between subwords and steps needs only slicing. Adjacent steps often share an internal
    node: ``runs`` holds the offsets of these runs, and ``forks`` the internal node of each.
    """

    order: np.ndarray
    sizes: list[int]
    sides: np.ndarray
    runs: np.ndarray
    forks: np.ndarray

    def spread(self, subword_values: np.ndarray) -> np.ndarray:
        """Copy each subword's value to every step on its path, along the last axis."""
        ordered_values = subword_values.take(self.order, axis=-1)
        return np.concatenate(
            [ordered_values[..., :size] for size in self.sizes], axis=-1
        )

    def total(self, step_values: np.ndarray) -> np.ndarray:
        """Sum the step values on each subword's path, along the last axis."""
        sums = np.zeros((*step_values.shape[:-1], len(self.order)), step_values.dtype)
        start = 0
        for size in self.sizes:
            sums[..., :size] += step_values[..., start : start + size]
            start += size
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(inverse_order))
        return sums.take(inverse_order, axis=-1)


class SubwordTrees:
    """One Huffman tree per class, with subword ids as leaves, so that frequent subwords have short paths."""

    def __init__(self, counts: np.ndarray, class_ids: np.ndarray):
        n_ids, children = len(counts), []
        for class_id in np.unique(class_ids):
            members = np.flatnonzero(class_ids == class_id)
            heap = sorted(zip((counts[members] + 0.5).tolist(), members.tolist()))
            while len(heap) > 1:
                (left_weight, left), (right_weight, right) = heappop(heap), heappop(
                    heap
                )
                heappush(heap, (left_weight + right_weight, n_ids + len(children)))
                children.append((left, right))
        self.n_forks = len(children)
        self._children = np.array(children, np.int32).reshape(-1, 2)
        self._parents = np.zeros(2 * n_ids, np.intp)
        self._sides = np.ones(2 * n_ids, np.float32)
        depths = np.zeros(2 * n_ids, np.int8)
        for node, (left, right) in reversed(list(enumerate(children, n_ids))):
            self._parents[left] = self._parents[right] = node
            depths[left] = depths[right] = depths[node] + 1
            self._sides[left] = -1
        self._depths = depths[:n_ids]
        deepest_first = np.lexsort((self._parents[:n_ids], class_ids, -self._depths))
        self._ranks = np.argsort(deepest_first).astype(np.min_scalar_type(n_ids))

    def flows(self, counts: np.ndarray) -> np.ndarray:
        """Sum per-subword ``counts`` over the left and right subtrees of each internal node."""
        subtree_counts = counts.tolist()
        for left, right in zip(*self._children.T.tolist()):
            subtree_counts.append(subtree_counts[left] + subtree_counts[right])
        return np.array(subtree_counts)[self._children.T]

    def paths(self, ids: np.ndarray) -> HuffmanPaths:
        order = np.argsort(self._ranks.take(ids), kind="stable")
        sizes = (len(ids) - np.cumsum(np.bincount(self._depths.take(ids)))).tolist()
        levels = [ids.take(order[: sizes[0]])]
        for size in sizes[1:]:
            levels.append(self._parents.take(levels[-1][:size]))
        nodes = np.concatenate(levels)
        internal_nodes = self._parents.take(nodes) - len(self._depths)
        run_offsets = np.flatnonzero(
            np.diff(internal_nodes, prepend=-1, append=-1) != 0
        )
        return HuffmanPaths(
            order,
            sizes,
            self._sides.take(nodes),
            run_offsets,
            internal_nodes[run_offsets[:-1]],
        )
