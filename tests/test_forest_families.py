"""Tests for deriving the predictions of smaller forests in a grid search from the largest forest."""

import numpy as np

from rentlens.models import forest, selection
from rentlens.models.binning import NO_FOLD, BinnedRows, Block
from rentlens.models.trees import make_leaves, predict_tree
from tests.helpers import make_matrix_df


class CountingMatrix:
    def __init__(self, values):
        self.values = values
        self.shape = values.shape
        self.reads = 0

    def __len__(self):
        return len(self.values)

    def take(self, indices):
        self.reads += len(indices)
        return self.values.take(indices)


def test_single_traversal_of_largest_tree_yields_predictions_of_all_smaller_trees(
    spark,
):
    rng = np.random.default_rng(8)
    data = BinnedRows.of(
        make_matrix_df(spark, rng.random((5000, 4)), rng.normal(size=5000))
    )
    block = Block(data.frame.toArrow(), data.bins)
    param_grid = selection.build_param_grid(
        forest.ForestSettings(trees=1), max_depth=(14, 8, 3), min_split=(5, 60)
    )
    builders = [
        forest._TreeBuilder(0, 0, settings, NO_FOLD, data.bins, data.label_step)
        for settings in param_grid
    ]
    trees = [
        builder.subtree(make_leaves(1, rows=data.rows), block, np.arange(data.rows))
        for builder in builders
    ]
    matrix = CountingMatrix(block.codes)
    predictions = selection._predict_subforests(param_grid, {0: trees[0]}, matrix)
    np.testing.assert_array_equal(
        predictions.T, [predict_tree(tree, block.codes) for tree in trees]
    )
    assert matrix.reads <= 14 * data.rows
