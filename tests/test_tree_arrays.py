"""Tests that histogram subtraction scans few rows and yields exact sums when growing a subtree."""

import numpy as np
import pyarrow as pa
import pytest

from wellcast.models import tree_arrays
from wellcast.models.tree_arrays import Growth

TREE_PARAMS = Growth([10, 7], numbers=2, depth=15, min_leaf=1, one_hot=False)


def fit_and_predict(bins, target):
    """Fit a tree and return its node count and its predictions for the training rows."""
    nodes = pa.concat_tables(
        tree_arrays.grow_subtree(1, bins, np.ones(len(target)), target, TREE_PARAMS)
    )
    leaf_indices = tree_arrays.traverse_tree(
        tree_arrays.flatten_tree(nodes, TREE_PARAMS)[1], bins
    )
    return nodes.num_rows, nodes["value"].to_numpy()[leaf_indices]


def test_builds_histogram_only_for_smaller_child(monkeypatch):
    row_counts = []
    original_histogram = tree_arrays.histogram

    def histogram_spy(*args):
        row_counts.append(args[-1].shape[-1])
        return original_histogram(*args)

    monkeypatch.setattr(tree_arrays, "histogram", histogram_spy)
    exponents = np.append(np.zeros(991, int), np.arange(1, 10))
    bins = np.array([exponents, np.zeros_like(exponents)])
    target = 10.0**exponents
    assert fit_and_predict(bins, target)[1] == pytest.approx(target)
    assert sum(row_counts) == 2 * (1000 + 9)


@pytest.mark.parametrize("table_bins", [2**22, 0])
@pytest.mark.parametrize("scale", [0.0, 1e-9, 1e12])
def test_large_targets_cause_no_rounding_error_in_zero_leaves(
    monkeypatch, table_bins, scale
):
    monkeypatch.setattr(tree_arrays, "TABLE_BINS", table_bins)
    row_ids = np.arange(1000)
    is_large = row_ids % 10 == 0
    bins = np.array([9 * is_large, row_ids % 7])
    target = is_large * scale * (100 + bins[1]) / 3
    node_count, predictions = fit_and_predict(bins, target)
    assert node_count == (2 * 8 - 1 if scale else 1)
    assert predictions == pytest.approx(target, rel=1e-12, abs=0)
