"""NumPy routines for growing and traversing regression trees inside Spark tasks.

Samples are encoded as integer *levels*, with one array row per feature. The root is node 1, and
the children of node n are 2n and 2n + 1. A split's *route* is a bitmask with one bit per level,
set for the levels that go to the right child.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Gains below this fraction of a node's weighted squared mean are treated as rounding error.
NOISE_TOLERANCE = 1e-20

# Maximum size of the dense bin lookup table. Larger key ranges use binary search.
TABLE_BINS = 2**22


class Growth(NamedTuple):
    """Number of levels per feature and constraints on tree growth.

    The first ``numbers`` features are ordinal. The rest are categorical, with the last level
    reserved for unseen labels. With ``one_hot``, categorical splits are one-vs-rest.
    """

    sizes: list[int]
    numbers: int
    depth: int
    min_leaf: int
    one_hot: bool


def histogram(bins: np.ndarray, keys: np.ndarray, amounts: np.ndarray) -> np.ndarray:
    """Sum each row of ``amounts`` by key. ``bins`` must be ascending and contain every key."""
    if bins[-1] < TABLE_BINS:
        lookup = np.empty(bins[-1] + 1, np.intp)
        lookup[bins] = np.arange(len(bins))
        bin_idx = lookup.take(keys)
    else:
        bin_idx = np.searchsorted(bins, keys)
    return np.array([np.bincount(bin_idx, amount, len(bins)) for amount in amounts])


def split_nodes(nodes: np.ndarray, histograms: list[tuple], params: Growth) -> pa.Table:
    """Compute each node's mean and best split from the per-feature histograms.

    Each histogram holds arrays of (index into ``nodes``, level, weight, target sum), sorted by
    index and level. Ties go to the first split. Leaf nodes get feature -1.
    """
    splits = [
        _find_best_splits(*hist, feature, params)
        for feature, hist in enumerate(histograms)
    ]
    gains = np.array([gain for gain, *_ in splits])
    gain = np.where(nodes < 2**params.depth, gains.max(axis=0), 0.0)
    feature = np.where(gain > 0, gains.argmax(axis=0), -1).astype(np.int32)
    byte_widths = (np.array([*params.sizes, 0]) + 7) // 8
    offsets = np.append(0, np.cumsum(byte_widths[feature])).astype(np.int32)
    routes = np.empty(offsets[-1], np.uint8)
    thresholds = np.zeros(len(nodes), np.int32)
    for feature_idx in np.unique(feature[feature >= 0]):
        _, split_level, node_idx, level = splits[feature_idx]
        selected = np.flatnonzero(feature == feature_idx)
        size = params.sizes[feature_idx]
        thresholds[selected] = split_level[selected]
        if feature_idx < params.numbers:
            goes_right = np.arange(size) > thresholds[selected, None]
        else:
            goes_right = np.ones((len(selected), size), bool)
            mask = feature[node_idx] == feature_idx
            goes_right[np.searchsorted(selected, node_idx[mask]), level[mask]] = False
            if not params.one_hot:
                goes_right[:, -1] = size - goes_right.sum(axis=1) <= (size - 1) // 2
        routes[offsets[selected, None] + np.arange(byte_widths[feature_idx])] = (
            np.packbits(goes_right, 1, "little")
        )
    node_idx, _, weight, target_sum = histograms[0]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(routes)]
    return pa.table(
        {
            "node": nodes,
            "feature": feature,
            "level": thresholds,
            "gain": gain,
            "value": np.bincount(node_idx, target_sum) / np.bincount(node_idx, weight),
            "route": pa.Array.from_buffers(pa.binary(), len(nodes), buffers),
        }
    )


def grow_subtree(
    root: int,
    levels: np.ndarray,
    weight: np.ndarray,
    target_sum: np.ndarray,
    params: Growth,
) -> Iterator[pa.Table]:
    """Grow the subtree at ``root`` from all samples that reach it, yielding one layer at a time.

    Uses histogram subtraction: only the smaller child of each split is aggregated, and its
    sibling's histogram is derived from the parent's.
    """
    nodes = np.array([root])
    node_idx = np.zeros(len(weight), np.intp)
    amounts = np.array([weight, *_split_for_exact_sum(target_sum)])
    feature_bins = [np.flatnonzero(np.bincount(level)) for level in levels]
    histograms = [
        (0 * bins, bins, histogram(bins, level, amounts))
        for bins, level in zip(feature_bins, levels)
    ]
    while True:
        combined_histograms = [
            (*keys, sums[0], sums[1] + sums[2]) for *keys, sums in histograms
        ]
        yield (layer := split_nodes(nodes, combined_histograms, params)).sort_by("node")
        feature = layer["feature"].to_numpy().astype(np.intp)
        if not len(parents := np.flatnonzero(feature >= 0)):
            return
        # Samples already at a leaf map to a sentinel index past the last node, in either direction.
        offsets, routes = unpack_routes(layer)
        child_idx = (
            get_split_directions(
                levels, node_idx, np.append(feature, 0), np.append(offsets, 0), routes
            )
            + 2 * node_idx
        )
        child_counts = np.bincount(child_idx, minlength=2 * len(nodes) + 2)
        smaller_children = 2 * parents + (
            child_counts[2 * parents + 1] < child_counts[2 * parents]
        )
        children = np.append(smaller_children, smaller_children ^ 1)
        next_node_idx = np.full(len(child_counts), len(children))
        next_node_idx[children] = np.arange(len(children))
        nodes = _child_ids(nodes)[children]
        node_idx = next_node_idx.take(child_idx)
        sample_idx = np.flatnonzero(node_idx < len(parents))
        samples = (
            node_idx.take(sample_idx),
            levels.take(sample_idx, 1),
            amounts.take(sample_idx, 1),
        )
        parent_histograms = (
            histograms[:1] if nodes[0] >= 2**params.depth else histograms
        )
        histograms = list(
            _build_child_histograms(parent_histograms, feature >= 0, *samples, params)
        )


def flatten_tree(table: pa.Table, params: Growth) -> tuple[np.ndarray, tuple]:
    """Return a tree's sorted node IDs and the flat arrays used by :func:`traverse_tree`."""
    splits = table.filter(pc.greater_equal(table["feature"], 0)).sort_by("node")
    parents = splits["node"].to_numpy()
    nodes = np.append(1, _child_ids(parents))
    parent_idx = np.searchsorted(nodes, parents)
    split_offsets, routes = unpack_routes(splits)
    # Each leaf is its own left child and points to an all-zero route appended at the end.
    left_child = np.arange(len(nodes), dtype=np.int32)
    left_child[parent_idx] = 1 + 2 * np.arange(len(parents))
    feature = np.zeros(len(nodes), np.int16)
    offsets = np.full(len(nodes), len(routes), np.int32)
    feature[parent_idx], offsets[parent_idx] = (
        splits["feature"].to_numpy(),
        split_offsets,
    )
    routes = np.append(routes, np.zeros(params.sizes[0] // 8 + 1, np.uint8))
    return nodes, (
        int(nodes[-1]).bit_length() - 1,
        left_child,
        feature,
        offsets,
        routes,
    )


def traverse_tree(tree: tuple, levels: np.ndarray) -> np.ndarray:
    """Return each sample's leaf as an index into the tree's nodes."""
    depth, left_child, feature, offsets, routes = tree
    left_child, feature, offsets = (
        arr.astype(np.intp) for arr in (left_child, feature, offsets)
    )
    node_idx = np.zeros(levels.shape[1], np.intp)
    for _ in range(depth):
        node_idx = left_child.take(node_idx) + get_split_directions(
            levels, node_idx, feature, offsets, routes
        )
    return node_idx


def get_split_directions(
    levels: np.ndarray, place: np.ndarray, feature, start, routes
) -> np.ndarray:
    """Return 1 (right) or 0 (left) for each sample, given its node index in ``place``.

    The direction is arbitrary for nodes without a route.
    """
    level = levels.take(feature.take(place) * len(place) + np.arange(len(place)))
    return routes.take(start.take(place) + (level >> 3), mode="clip") >> (level & 7) & 1


def unpack_routes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset of each node's route and the buffer holding all routes."""
    if not table.num_rows:
        return np.zeros(0, np.intp), np.zeros(0, np.uint8)
    column = table["route"].combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(column), 4 * column.offset)
    return offsets.astype(np.intp), np.frombuffer(data_buffer or b"", np.uint8)


def group_indices_by_value(numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group small non-negative integers into (value, indices) pairs, sorted by value."""
    counts = np.bincount(numbers)
    order = np.argsort(numbers.astype(np.min_scalar_type(len(counts))), kind="stable")
    values = np.flatnonzero(counts)
    return zip(values.tolist(), np.split(order, np.cumsum(counts[values])))


def _build_child_histograms(
    histograms: list[tuple], is_split, node_idx, levels, amounts, params: Growth
) -> Iterator:
    """Yield the next layer's histograms from parent histograms and the smaller children's samples.

    Each histogram lists the smaller children first, followed by their siblings.
    """
    split_rank = np.cumsum(is_split) - 1
    for (parent, level, sums), sample_levels, size in zip(
        histograms, levels, params.sizes
    ):
        split_bins = np.flatnonzero(is_split.take(parent))
        parent = split_rank.take(parent.take(split_bins))
        level = level.take(split_bins)
        smaller_sums = histogram(
            parent * size + level, node_idx * size + sample_levels, amounts
        )
        sums = np.hstack([smaller_sums, sums.take(split_bins, 1) - smaller_sums])
        child_hist = (
            np.append(parent, parent + split_rank[-1] + 1),
            np.append(level, level),
            sums,
        )
        nonempty_bins = np.flatnonzero(sums[0] > 0)
        yield tuple(column.take(nonempty_bins, -1) for column in child_hist)


def _split_for_exact_sum(numbers: np.ndarray) -> Iterator[np.ndarray]:
    """Yield high- and low-order parts, each quantized so that sums and differences are exact."""
    for _ in range(2):
        step = 4 * np.spacing(np.abs(numbers).sum())
        yield (part := np.rint(numbers / step) * step)
        numbers = numbers - part


def _find_best_splits(
    node_idx, level, weight, target_sum, feature: int, params: Growth
) -> tuple:
    """Find each node's best split on one feature.

    Returns the gain and last left-hand level per node, followed by the node indices and levels of
    all bins that go left.
    """
    is_categorical = feature >= params.numbers
    is_one_hot = is_categorical and params.one_hot
    if is_categorical and not is_one_hot:
        # For squared error, the best categorical split is a threshold on labels sorted by mean.
        order = np.lexsort((_round_significant(target_sum / weight), node_idx))
        level = level[order]
        weight = weight[order]
        target_sum = target_sum[order]
    node_starts = np.flatnonzero(np.diff(node_idx, prepend=-1))
    node_weight = np.add.reduceat(weight, node_starts)[node_idx]
    mean = np.add.reduceat(target_sum, node_starts)[node_idx] / node_weight
    left_stats = np.array([weight, target_sum - weight * mean])
    if not is_one_hot:
        cumulative = np.cumsum(left_stats, axis=1)
        left_stats = cumulative - (cumulative - left_stats).take(
            node_starts[node_idx], 1
        )
    left_weight, left_residual = left_stats
    right_weight = node_weight - left_weight
    gain = left_residual**2 * node_weight / (left_weight * np.maximum(right_weight, 1))
    is_valid = (np.minimum(left_weight, right_weight) >= params.min_leaf) & (
        gain > NOISE_TOLERANCE * node_weight * mean**2
    )
    gain = _round_significant(np.where(is_valid, gain, 0.0))
    best_gain = np.maximum.reduceat(gain, node_starts)
    bin_idx = np.arange(len(node_idx))
    best_bin = np.minimum.reduceat(
        np.where(gain == best_gain[node_idx], bin_idx, len(node_idx)), node_starts
    )
    goes_left = (
        bin_idx == best_bin[node_idx] if is_one_hot else bin_idx <= best_bin[node_idx]
    )
    return best_gain, level[best_bin], node_idx[goes_left], level[goes_left]


def _round_significant(numbers: np.ndarray) -> np.ndarray:
    """Round doubles to about eight significant digits so summation order does not break ties."""
    return ((numbers.view(np.int64) + 2**25) >> 26 << 26).view(np.float64)


def _child_ids(nodes: np.ndarray) -> np.ndarray:
    return (2 * nodes[:, None] + np.arange(2)).ravel()
