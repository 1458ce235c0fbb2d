"""Tests for the number of histograms exchanged in forest training and for node batching within a task."""

from dataclasses import replace

import numpy as np

from rentlens.models import forest
from rentlens.models.binning import NO_FOLD, BinnedRows, Block
from rentlens.models.trees import make_leaves
from tests.helpers import make_matrix_df


def make_binned_data_and_grower(spark):
    rng = np.random.default_rng(21)
    features = rng.integers(0, [2, 3, 40, 40, 2], (3000, 5)).astype(float)
    data = BinnedRows.of(
        make_matrix_df(spark, features, features.sum(axis=1) + rng.normal(size=3000))
    )
    return data, forest._TreeBuilder(
        0, 0, forest.ForestSettings(features="all"), NO_FOLD, data.bins, data.label_step
    )


def test_local_node_row_limit_grows_with_table_size(spark, monkeypatch):
    data, builder = make_binned_data_and_grower(spark)
    monkeypatch.setattr(forest, "TASK_ROWS", 200)
    blocks = forest._build_column_blocks(data)
    (small_table_tree,), (large_table_tree,) = (
        forest._grow_top_trees(dataset, blocks, [builder])
        for dataset in (data, replace(data, rows=1_500_000))
    )
    blocks.unpersist()
    assert 3 * len(large_table_tree) < len(small_table_tree)
    assert (
        forest._max_local_node_rows(replace(data, rows=10**10)) == forest.MAX_TASK_ROWS
    )


def test_subtree_is_independent_of_histogram_batching(spark, monkeypatch):
    data, builder = make_binned_data_and_grower(spark)
    args = (
        make_leaves(1, rows=data.rows),
        Block(data.frame.toArrow(), data.bins),
        np.arange(data.rows),
    )
    expected = builder.subtree(*args)
    monkeypatch.setattr(forest, "VALUES_AT_ONCE", 200)
    for row_threshold in (5, data.rows):
        monkeypatch.setattr(forest, "LONE_NODE_ROWS", row_threshold)
        assert builder.subtree(*args).tobytes() == expected.tobytes()
