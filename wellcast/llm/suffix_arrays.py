"""Longest previous factor (LPF) computation for a bounded set of suffixes, using a suffix array.

Among suffixes that occur earlier in the corpus, the one with the longest common prefix (LCP) with a
given suffix is the nearest one to its left or right in the suffix array (Crochemore and Ilie,
"Computing longest previous factor in linear time and applications", 2008).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def longest_previous_factors(
    data: np.ndarray,
    starts: np.ndarray,
    positions: np.ndarray,
    depth: int,
    shortest: int = 1,
) -> np.ndarray:
    """Return each suffix's maximum LCP length with any suffix at a strictly smaller position.

    Suffixes begin at ``starts`` and must have at least ``depth`` bytes. Only the first ``depth``
    bytes are compared. Matches shorter than ``shortest`` bytes are reported as 0.
    """
    if not len(starts):
        return np.zeros(0, np.int64)
    order, lcp = build_suffix_array(data, starts, depth)
    positions = positions[order]
    left_lcp = _lcp_with_previous_smaller(positions, lcp[:-1], shortest)
    right_lcp = _lcp_with_previous_smaller(positions[::-1], lcp[:0:-1], shortest)[::-1]
    factors = np.empty(len(starts), np.int64)
    factors[order] = np.maximum(left_lcp, right_lcp)
    return factors


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix sort order and the LCP array, which is padded with 0 at both ends."""
    windows = sliding_window_view(data, depth)
    buffers = [None, pa.py_buffer(np.ascontiguousarray(windows[starts]))]
    prefixes = pa.Array.from_buffers(pa.binary(depth), len(starts), buffers)
    order = pc.array_sort_indices(prefixes).to_numpy().view(np.int64)
    sorted_prefixes = windows[starts[order]]
    mismatches = sorted_prefixes[1:] != sorted_prefixes[:-1]
    lcp = mismatches.argmax(axis=1)
    lcp[(lcp == 0) & ~mismatches[:, 0]] = depth
    return order, np.concatenate([[0], lcp, [0]])


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, shortest: int
) -> np.ndarray:
    """Return each sorted suffix's LCP length with the nearest preceding one at a smaller position.

    Uses vectorized pointer jumping: if a candidate's position is not smaller, the search jumps to
    that candidate's own candidate, tracking the minimum LCP along the way.
    """
    candidates = np.arange(-1, len(positions) - 1)
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= shortest)
    while len(active):
        active = active[positions[candidates[active]] >= positions[active]]
        skipped = candidates[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        candidates[active] = candidates[skipped]
        active = active[match_lengths[active] >= shortest]
    return np.where(match_lengths >= shortest, match_lengths, 0)
