"""Suffix array and LCP array construction for a single byte shard, and merging of sorted runs."""

from collections import deque
from collections.abc import Sequence

import numpy as np

from logweir.llm.arrays import lengths_to_offsets, run_boundaries

# Seven 9-bit symbols (a byte value or the end-of-text sentinel) fit in one int64 sort key.
_INITIAL_DEPTH = 7
_LANE_LENGTH = 16


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses prefix doubling (Larsson and Sadakane, 2007). A suffix is ranked by the last position of its group of
    ties. Each pass sorts only the groups that still contain several suffixes, keyed on the rank of the suffix that
    starts right after the already sorted prefix, which doubles the sorted prefix length.
    """
    size = len(data)
    symbols = np.concatenate(
        [data.astype(np.int64) + 1, np.zeros(_INITIAL_DEPTH, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for shift in range(_INITIAL_DEPTH):
        keys <<= 9
        keys |= symbols[shift : shift + size]
    suffixes = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    positions = active_suffixes = np.arange(size)
    order = np.argsort(keys)
    sorted_depth = _INITIAL_DEPTH
    while True:
        active_suffixes = active_suffixes[order]
        suffixes[positions] = active_suffixes
        if sorted_depth >= depth or not len(positions):
            return suffixes
        boundaries = run_boundaries(keys[order])
        group_sizes = np.diff(boundaries)
        group_ranks = np.repeat(positions[boundaries[1:] - 1] + 1, group_sizes)
        ranks[active_suffixes] = group_ranks
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        positions = positions[is_tied]
        active_suffixes = active_suffixes[is_tied]
        keys = group_ranks[is_tied] << 32 | ranks[active_suffixes + sorted_depth]
        order = np.argsort(keys, kind="stable")
        sorted_depth = 2 * sorted_depth


def lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each sorted suffix's longest common prefix (LCP) length with its predecessor, capped at ``depth``.

    Uses the algorithm of Kasai et al. (2001): in text order, the LCP drops by at most one byte from one suffix to
    the next, so comparison resumes there. The text is split into lanes that advance in lockstep for vectorization.
    """
    size = len(data)
    padded = np.concatenate([data, np.zeros(depth + _LANE_LENGTH + 8, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def count_matching_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        diff_bits = uint64_view[left] ^ uint64_view[right]
        return np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3

    starts = np.arange(0, size, _LANE_LENGTH)
    predecessors = np.full(len(starts) * _LANE_LENGTH, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    lcp = np.zeros(len(starts), np.int64)
    last_pred_starts = starts
    lcp_by_step = []
    for pred_starts in predecessors.reshape(-1, _LANE_LENGTH).T.copy():
        # Suffixes tied at full depth are in arbitrary order, so a capped LCP is reused only if the same pair advances.
        lcp = np.maximum(lcp - 1, 0) * (
            (lcp < depth) | (pred_starts == last_pred_starts + 1)
        )
        matched = count_matching_bytes(starts + lcp, pred_starts + lcp)
        lcp += matched
        active_lanes = np.flatnonzero((matched == 8) & (lcp < depth))
        while len(active_lanes):
            active_lcp = lcp[active_lanes]
            matched = count_matching_bytes(
                starts[active_lanes] + active_lcp,
                pred_starts[active_lanes] + active_lcp,
            )
            lcp[active_lanes] = active_lcp = active_lcp + matched
            active_lanes = active_lanes[(matched == 8) & (active_lcp < depth)]
        lcp = np.minimum(lcp, (size - np.maximum(starts, pred_starts)).clip(0, depth))
        lcp_by_step.append(lcp.astype(np.min_scalar_type(depth)))
        starts, last_pred_starts = starts + 1, pred_starts
    return np.stack(lcp_by_step, axis=1).take(suffixes)


def merge_runs(keys: np.ndarray, run_lengths: Sequence[int]) -> np.ndarray:
    """Return the indices that sort ``keys`` by merging its sorted runs pairwise with binary search."""
    runs = deque(np.split(np.arange(len(keys)), lengths_to_offsets(run_lengths)[1:-1]))
    while len(runs) > 1:
        left, right = runs.popleft(), runs.popleft()
        runs.append(np.insert(left, np.searchsorted(keys[left], keys[right]), right))
    return runs[0]
