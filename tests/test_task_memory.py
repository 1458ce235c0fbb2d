"""Tests for peak task memory while unpacking the training rows for tree models."""

import tracemalloc

import numpy as np
import pyarrow as pa

from rentlens.features.vectors import matrix_of
from rentlens.models import forest
from rentlens.operators.batches import compress_records


def run_with_peak_memory(func, *args):
    tracemalloc.start()
    result = func(*args)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    return result, peak_bytes


def test_unpacking_packets_avoids_extra_copy_of_records():
    record_dtype = np.dtype([("key", "<i8"), ("codes", "u1", (50,))])
    records = np.frombuffer(
        np.random.default_rng(1).bytes(20_000 * record_dtype.itemsize), record_dtype
    )
    chunks = np.array_split(records, 30)
    packets = pa.table(
        {"rows": list(map(len, chunks)), "packet": list(map(compress_records, chunks))}
    )
    unpacked, peak_bytes = run_with_peak_memory(
        forest._unpack_packets, packets, record_dtype
    )
    assert unpacked.tobytes() == records.tobytes()
    assert peak_bytes < 1.2 * records.nbytes


def test_one_hot_features_are_expanded_in_place():
    rng = np.random.default_rng(2)
    numeric_features = rng.integers(0, 256, (50_000, 20), np.uint8)
    active_indices = rng.integers(-1, 120, (50_000, 3), np.int8)
    matrix, peak_bytes = run_with_peak_memory(
        matrix_of, numeric_features, active_indices, 120
    )
    np.testing.assert_array_equal(
        matrix,
        np.hstack(
            [
                numeric_features,
                (active_indices[:, :, None] == np.arange(120)).any(axis=1),
            ]
        ),
    )
    assert peak_bytes < 1.2 * matrix.nbytes
