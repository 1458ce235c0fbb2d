"""Utilities for converting data between Spark's Arrow batches and NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column without nulls to a 1-D array, or a column of equal-length lists to a 2-D array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize matrix rows into a binary column, which Spark transfers much faster than an array column."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    data = pa.py_buffer(np.ascontiguousarray(matrix).tobytes())
    return pa.Array.from_buffers(pa.binary(row_bytes), len(matrix), [None, data]).cast(
        pa.binary()
    )


def unpack_rows(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize a binary column produced by ``pack_rows`` into a matrix."""
    row_bytes = column[0].as_buffer().size
    packed = column.cast(pa.binary(row_bytes))
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    data = packed.buffers()[1].slice(packed.offset * row_bytes, len(packed) * row_bytes)
    return np.frombuffer(data, dtype).reshape(len(column), -1)


def compress_records(records: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress fixed-size records.

    Grouping bytes by their position in the record compresses much better than a row-major layout.
    """
    byte_planes = np.ascontiguousarray(
        records.view(np.uint8).reshape(len(records), -1).T
    )
    return pa.compress(byte_planes.data, "zstd", asbytes=True)


def decompress_records(
    payload: bytes | pa.Buffer, count: int, dtype: np.dtype
) -> np.ndarray:
    """Decompress ``count`` records from a payload produced by ``compress_records``."""
    byte_planes = np.frombuffer(
        pa.decompress(payload, count * dtype.itemsize, "zstd"), np.uint8
    )
    return byte_planes.reshape(-1, count).T.ravel().view(dtype)


def releases_memory[Given, Made](
    task: Callable[[Given], Iterator[Made]],
) -> Callable[[Given], Iterator[Made]]:
    """Decorate a task to release unused memory to the OS before it starts (for earlier tasks) and after it ends.

    Allocators retain freed memory, and an executor keeps more Python workers than it has cores. Without this, each
    worker would stay at its peak memory usage, even when idle.
    """

    def release_unused_memory() -> None:
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    @wraps(task)
    def wrapper(batches: Given) -> Iterator[Made]:
        release_unused_memory()
        yield from task(batches)
        release_unused_memory()

    return wrapper


def partition_to_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a partition as a single table, or nothing if it is empty. The caller must bound the partition size."""
    collected = list(batches)
    if collected:
        yield pa.Table.from_batches(collected)


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand half-open ranges into ``(range_indices, values)`` arrays, in batches of roughly ``batch_size`` values."""
    lengths = stops - starts
    offsets = np.cumsum(lengths) - lengths
    for first, stop in pairwise(
        [*np.flatnonzero(np.diff(offsets // batch_size, prepend=-1)), len(starts)]
    ):
        range_indices = np.repeat(np.arange(first, stop), lengths[first:stop])
        shifts = np.repeat(
            starts[first:stop] - offsets[first:stop] + offsets[first],
            lengths[first:stop],
        )
        yield range_indices, np.arange(len(range_indices)) + shifts


def coalesce_batches(batches: Iterable[pa.Array], min_bytes: int) -> Iterator[pa.Array]:
    """Concatenate consecutive batches so that each output batch except the last has at least ``min_bytes`` bytes."""
    buffer, buffered_bytes = [], 0

    def flush() -> pa.Array:
        combined = pa.concat_arrays(buffer)
        buffer.clear()
        return combined

    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield flush()
            buffered_bytes = 0
    if buffer:
        yield flush()
