"""Tests for splitting small forest nodes without building histograms."""

import numpy as np
import pytest

from rentlens.features.vectors import ColumnMajorMatrix
from rentlens.models.binning import Bins
from rentlens.models.histograms import (
    find_best_splits,
    concat_histograms,
    split_small_nodes,
    build_node_histogram,
    build_node_histograms,
)


@pytest.mark.parametrize(
    ("weights", "labels"), [((1, 3), (-4, 4)), ((16, 17), (2**24 - 900, 2**24 + 1))]
)
@pytest.mark.parametrize("min_leaf", [1, 5])
def test_sort_based_splits_match_histogram_splits(weights, labels, min_leaf):
    rng = np.random.default_rng(3)
    edge_counts = np.array([255, 1, 0, 1, 7, 0, 0])
    node_sizes = np.array([999, 60, 11, 2, 1])
    bins = Bins(
        [np.arange(num_edges, dtype=np.float32) for num_edges in edge_counts], 0
    )
    num_rows = node_sizes.sum()
    codes = rng.integers(0, edge_counts + 1, (num_rows, 7)).astype(np.uint8)
    nodes = np.array([4, 1, 9, 3, 2])
    features = np.array([[0, 1, 4], [2, 5, 6], [1, 3, 4], [0, 2, 3], [0, 1, 2]])
    sample_weights = rng.integers(*weights, num_rows).astype(float)
    sample = (
        rng.permutation(num_rows),
        sample_weights,
        sample_weights * rng.integers(*labels, num_rows) / 8,
    )
    node_args = zip(
        nodes,
        features,
        *(np.split(values, np.cumsum(node_sizes)[:-1]) for values in sample),
        strict=True
    )
    histogram = concat_histograms(
        build_node_histogram(ColumnMajorMatrix(codes), bins, *args)
        for args in node_args
    )
    np.testing.assert_array_equal(
        build_node_histograms(codes, bins, nodes, features, node_sizes, *sample),
        histogram,
    )

    expected = find_best_splits(histogram, bins, min_leaf)
    actual = split_small_nodes(
        codes, 1 / 8, min_leaf, nodes, features, node_sizes, *sample
    )
    is_split = expected["gain"] > 0
    assert is_split.any() and actual[is_split].tobytes() == expected[is_split].tobytes()
    for name in ("node", "rows", "value", "gain"):
        np.testing.assert_array_equal(actual[name], expected[name])
