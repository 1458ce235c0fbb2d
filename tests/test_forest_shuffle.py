"""Tests for shuffle volume and row serialization in forest training."""

import numpy as np
import pyarrow as pa
import pytest

from rentlens.models import forest
from rentlens.models.binning import NO_FOLD, BinnedRows
from rentlens.operators.batches import (
    compress_records,
    decompress_records,
    pack_rows,
    unpack_rows,
)
from tests.helpers import make_matrix_df


def test_rows_are_shuffled_in_few_compact_packets(spark, monkeypatch):
    features = np.random.default_rng(4).integers(0, 2, (2000, 64)).astype(float)
    shuffle_stats = []
    original_in_packets = forest._in_packets

    def pack_and_measure(assigned_df):
        shuffle_stats.extend(
            original_in_packets(assigned_df)
            .selectExpr("count(*)", "sum(rows)", "sum(length(packet))")
            .collect()
        )
        return original_in_packets(assigned_df)

    monkeypatch.setattr(forest, "_in_packets", pack_and_measure)
    data = BinnedRows.of(make_matrix_df(spark, features, features[:, 0]))
    forest.fit_forests(data, [(forest.ForestSettings(trees=10, max_depth=2), NO_FOLD)])
    ((num_packets, num_rows, total_bytes),) = shuffle_stats
    assert num_packets <= 10 and num_rows > data.rows
    assert total_bytes < 20 * num_rows


@pytest.mark.parametrize("count", [1, 300])
def test_record_compression_round_trip(count):
    record_type = np.dtype([("key", "<i8"), ("codes", "u1", (3,))])
    records = np.frombuffer(
        np.random.default_rng(5).bytes(count * record_type.itemsize), record_type
    )
    np.testing.assert_array_equal(
        decompress_records(compress_records(records), count, record_type), records
    )


def test_unpack_rows_handles_sliced_and_chunked_arrays():
    matrix = np.arange(30, dtype=np.uint8).reshape(10, 3)
    packed = pack_rows(matrix)
    np.testing.assert_array_equal(unpack_rows(packed[4:9], np.uint8), matrix[4:9])
    np.testing.assert_array_equal(
        unpack_rows(pa.chunked_array([packed[1:4], packed[4:]]), np.uint8), matrix[1:]
    )


def test_jointly_trained_forests_share_shuffled_rows(spark, monkeypatch):
    features = np.random.default_rng(6).integers(0, 30, (4000, 3)).astype(float)
    data = BinnedRows.of(make_matrix_df(spark, features, features.sum(axis=1)))
    row_counts = []
    original_deal_rows = forest._deal_rows

    def count_and_distribute_rows(*args):
        row_counts.append(original_deal_rows(*args).count())
        return original_deal_rows(*args)

    monkeypatch.setattr(forest, "_deal_rows", count_and_distribute_rows)
    monkeypatch.setattr(forest, "TASK_ROWS", 400)
    monkeypatch.setattr(forest, "DRAWS_PER_TASK", 650)
    configs = [
        (forest.ForestSettings(trees=1, max_depth=6, min_leaf=min_leaf), NO_FOLD)
        for min_leaf in (1, 2, 3, 4)
    ]
    for forests in (configs[:1], configs):
        forest.fit_forests(data, forests)
    single_count, joint_count = row_counts
    assert joint_count < 0.6 * len(configs) * single_count
