"""Task-local operations on runs of fixed-length byte windows, stored as Arrow tables.

A run has the columns ``doc_id``, ``start`` and ``count``, and represents ``count`` windows starting
at consecutive byte offsets in a document. The optional ``content`` column holds the bytes covered.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from wellcast.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    to_binary_array,
    sliding_uint64,
    flatten_to_bytes,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
)

MAX_SEGMENT_LENGTH = 32
HASH_CHUNK_BYTES = 2**16


def build_run_table(
    doc_ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build a table of runs without a ``content`` column."""
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "count": counts.astype(np.int32),
        }
    )


def get_run_columns(runs: pa.Table) -> list[np.ndarray]:
    """Return the ``doc_id``, ``start`` and ``count`` columns as NumPy arrays."""
    return [runs[name].to_numpy() for name in ("doc_id", "start", "count")]


def merge_runs(runs: pa.Table, padding: int = 0) -> pa.Table:
    """Extend each run by ``padding``, merge overlapping or adjacent runs, and sort by position."""
    doc_ids, starts, counts = get_run_columns(runs)
    unique_doc_ids, doc_idx = np.unique(doc_ids, return_inverse=True)
    start_keys = (doc_idx << 32) + starts
    start_keys, end_keys = np.sort(start_keys), np.sort(start_keys + counts + padding)
    is_run_start = np.concatenate([[True], start_keys[1:] > end_keys[:-1]])[
        : len(start_keys)
    ]
    start_keys = start_keys[is_run_start]
    end_keys = end_keys[np.roll(is_run_start, -1)]
    return build_run_table(
        unique_doc_ids[start_keys >> 32], start_keys & 0xFFFFFFFF, end_keys - start_keys
    )


def select_runs(runs: pa.Table, mask: np.ndarray) -> pa.Table:
    """Return the runs of selected windows. ``mask`` has one flag per input window, in order."""
    doc_ids, starts, counts = get_run_columns(runs)
    offsets = lengths_to_offsets(counts)
    is_edge = np.append(changes(mask), True)
    is_edge[offsets] = True
    edges = np.flatnonzero(is_edge)
    run_starts = edges[:-1][mask[edges[:-1]]]
    lengths = np.diff(edges)[mask[edges[:-1]]]
    run_idx = np.searchsorted(offsets, run_starts, "right") - 1
    return build_run_table(
        doc_ids[run_idx], starts[run_idx] + run_starts - offsets[run_idx], lengths
    )


def select_windows(runs: pa.Table, mask: np.ndarray, length: int) -> pa.Table:
    """Return one row per selected window, with its content and full-window hash as ``anchor``."""
    doc_ids, starts, counts = get_run_columns(runs)
    data, offsets = flatten_to_bytes(runs["content"].combine_chunks())
    positions = concat_ranges(offsets[:-1], counts)[mask]
    ones = np.ones_like(positions)
    return (
        build_run_table(
            np.repeat(doc_ids, counts)[mask], concat_ranges(starts, counts)[mask], ones
        )
        .append_column("anchor", [_hash_windows(data, length)[positions]])
        .append_column("content", _extract_slices(data, positions, ones * length))
    )


def segments(texts: pa.Table, length: int, with_content: bool = False) -> pa.Table:
    """Group the windows of each text span into short runs that share an ``anchor``.

    A window's anchor is its minimizer: the minimum hash over its substrings of about half the
    window length. It depends only on the window's bytes, so identical windows have the same anchor
    regardless of position, and adjacent windows usually share one too.
    """
    data, offsets = flatten_to_bytes(texts["content"].combine_chunks())
    doc_ids = texts["doc_id"].to_numpy()
    starts = texts["start"].to_numpy()
    run_tables = []
    for chunk in chunk_slices(offsets, HASH_CHUNK_BYTES):
        bounds = offsets[chunk.start : chunk.stop + 1]
        chunk_data = data[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        run_starts, counts, anchors = _segment_by_anchor(chunk_data, bounds, length)
        text_idx = np.searchsorted(bounds, run_starts, "right") - 1
        runs = build_run_table(
            doc_ids[chunk][text_idx],
            starts[chunk][text_idx] + run_starts - bounds[text_idx],
            counts,
        )
        runs = runs.append_column("anchor", [anchors])
        if with_content:
            runs = runs.append_column(
                "content", _extract_slices(chunk_data, run_starts, counts + length - 1)
            )
        run_tables.append(runs)
    return pa.concat_tables(run_tables).combine_chunks()


def _segment_by_anchor(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's start, window count and anchor. Segments never cross ``bounds``."""
    anchor_length = max(8, length // 16 * 8)
    anchors = _hash_windows(data, anchor_length)
    covered = anchor_length
    while covered < length:
        step = min(covered - anchor_length + 1, length - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step

    window_ends = np.maximum(bounds[:-1], bounds[1:] - length + 1)
    is_edge = np.zeros(len(data) + 1, bool)
    is_edge[: len(anchors)] = changes(anchors)
    is_edge[bounds] = is_edge[window_ends] = True
    edges = np.flatnonzero(is_edge)
    n_splits = (np.diff(edges) - 1) // MAX_SEGMENT_LENGTH
    is_edge[
        np.repeat(edges[:-1], n_splits)
        + MAX_SEGMENT_LENGTH * concat_ranges(1, n_splits)
    ] = True
    edges = np.flatnonzero(is_edge)
    in_bounds = (
        edges[:-1] < window_ends[np.searchsorted(bounds, edges[:-1], "right") - 1]
    )
    return (
        edges[:-1][in_bounds],
        np.diff(edges)[in_bounds],
        anchors[edges[:-1][in_bounds]],
    )


def _hash_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every full ``length``-byte window. ``length`` must be at least 8."""
    words = sliding_uint64(data) * GOLDEN_GAMMA
    words ^= words >> 32
    count = max(len(data) - length + 1, 0)
    hashes = words[length - 8 : length - 8 + count] * GOLDEN_GAMMA
    for shift in range(0, length - 8, 8):
        hashes += words[shift : shift + count]
        hashes *= GOLDEN_GAMMA
    return hashes


def _extract_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Copy short slices of ``data`` into an Arrow binary array."""
    width = int(lengths.max(initial=1))
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    return to_binary_array(
        rows[np.arange(width) < lengths[:, None]], lengths_to_offsets(lengths)
    )
