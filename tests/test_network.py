"""Tests for distributing neural network training across tasks."""

import pickle

import numpy as np
import pytest

from rentlens.models import network
from rentlens.operators import partitions
from tests.helpers import make_matrix_df


def test_weights_are_independent_of_task_count(spark, monkeypatch):
    def record_partition_count(shards):
        partition_counts.append(shards.getNumPartitions())
        return partitions.for_many_passes(shards)

    features = np.random.default_rng(1).random((600, 3))
    partition_counts = []
    weights = []
    df = make_matrix_df(spark, features, features.sum(axis=1))
    monkeypatch.setattr(network, "SHARD_GROWTH", 6)
    monkeypatch.setattr(network, "for_many_passes", record_partition_count)
    for cores in (10, 2):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        weights.append(
            network.fit_network(df, network.NetworkSettings(max_passes=2))[0].weights
        )
    assert partition_counts == [10, 2]
    np.testing.assert_allclose(*weights, atol=1e-6)


@pytest.mark.parametrize("rows", [0, 1, 500])
def test_binary_inputs_are_bit_packed_losslessly(rows):
    matrix = np.random.default_rng(2).random((rows, 40), np.float32)
    matrix[:, 3:38] = np.where(matrix[:, 3:38] < 0.3, 1.7, -0.4)
    inputs = network._PackedInputs(matrix)
    np.testing.assert_array_equal(inputs[np.arange(rows)[::-2]], matrix[::-2])
    assert len(pickle.dumps(inputs)) < 2000 + matrix.nbytes / 5


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_summaries_are_reduced_in_bounded_batches(spark, monkeypatch, parts):
    def merge_summaries(summaries):
        partial_sums, max_batch_sizes = zip(*summaries, strict=True)
        return sum(partial_sums), max(len(partial_sums), *max_batch_sizes)

    monkeypatch.setattr(partitions, "SUMMARIES_AT_ONCE", 3)
    summaries = spark.sparkContext.parallelize(
        [(2**part, 0) for part in range(parts)], parts
    )
    assert partitions.reduce_single_stage(summaries, merge_summaries) == (
        2**parts - 1,
        min(parts, 3),
    )
