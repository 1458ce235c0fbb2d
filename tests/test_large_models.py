"""Tests for scoring with models that are too large to broadcast."""

import numpy as np
import pyarrow as pa
import pytest
from pyarrow.fs import FileSystem

from rentlens.features import vectors
from rentlens.models import ensemble
from rentlens.models.trees import make_leaves
from rentlens.operators.batches import to_list_array
from rentlens.operators.frames import derive_columns


@pytest.fixture
def large_model(spark, monkeypatch):
    rng = np.random.default_rng(6)
    internal_nodes = np.arange(4095)
    batches = []
    for part_id in (ensemble.TOP_PART_ID, 5000):
        tree = make_leaves(
            8191, level=np.log2(np.arange(1, 8192)), value=rng.normal(9, 2, 8191)
        )
        tree["rows"], tree["tag"] = rng.integers(2, 30, 8191), rng.integers(
            0, 2**32, 8191
        )
        tree["left"][internal_nodes], tree["feature"][internal_nodes] = (
            2 * internal_nodes + 1,
            rng.integers(0, 3, 4095),
        )
        tree["threshold"][internal_nodes], tree["gain"][internal_nodes] = rng.integers(
            0, 200, 4095
        ), rng.random(4095)
        batches.append(ensemble.serialize_trees(0, enumerate([tree] * 4), 3, part_id))
    monkeypatch.setattr(ensemble, "BUNDLE_BYTES", 4 * tree.nbytes)
    trees_df = spark.createDataFrame(
        pa.Table.from_batches(batches), ensemble.TREE_SCHEMA
    )
    return ensemble.TreeEnsemble(trees_df, [2 * tree.nbytes] * 4)


def test_model_reads_do_not_scale_with_partition_count(spark, large_model):
    cores = spark.sparkContext.defaultParallelism
    trees_read = spark.sparkContext.accumulator(0)

    def count_trees(trees, features):
        trees_read.add(len(trees))
        return np.full((len(features), 1), float(len(trees)))

    df = derive_columns(
        spark.range(50 * cores, numPartitions=10 * cores),
        features=vectors.vector(["id"] * 3),
    )
    summed_df = large_model.sum_over_trees(df, count_trees, "features")
    assert [row.sums for row in summed_df.collect()] == [[4]] * 50 * cores
    assert trees_read.value <= 2 * cores * 4


def test_scoring_files_preserve_trees_with_4x_compression(large_model):
    stored_bytes = sum(
        fs.get_file_info(path).size
        for fs, path in map(FileSystem.from_uri, large_model._files)
    )
    assert stored_bytes < sum(large_model.sizes) / 4
    loaded_trees = {
        tree_id: tree
        for trees in large_model.bundles()()
        for tree_id, tree in trees.items()
    }
    for tree_id, tree in ensemble.assemble_trees(large_model.trees.toArrow()).items():
        for field in ("feature", "level", "left", "threshold", "value", "rows"):
            np.testing.assert_array_equal(loaded_trees[tree_id][field], tree[field])


def test_float32_matrix_preserves_threshold_comparisons():
    float32_max = np.finfo(np.float32).max
    thresholds = np.float32(
        [-float32_max, -0.1, -1e-45, 0, 1e-45, 0.1, 42.3601, float32_max, np.inf]
    )
    boundary_values = [
        np.nextafter(thresholds.astype(float), direction)
        for direction in (-np.inf, thresholds, np.inf)
    ]
    values = np.append(boundary_values, [-1e300, 1e300, np.nan])[:, None]
    columns = [
        to_list_array(values),
        to_list_array(np.full(values.shape, -1)),
        pa.array([0] * len(values)),
    ]
    matrix = vectors.to_matrix(
        pa.StructArray.from_arrays(columns, ["numbers", "active", "indicators"])
    )
    assert matrix.nbytes == 4 * values.size
    np.testing.assert_array_equal(matrix > thresholds, values > thresholds)
