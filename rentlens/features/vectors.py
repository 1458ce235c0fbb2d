"""The ``features`` column: numeric values (``numbers``) followed by ``indicators`` one-hot slots, set at ``active``.

``active`` has one index per categorical column, or -1 if none of that column's indicators is set, so row size doesn't
depend on cardinality. Trees train and predict on this sparse form; code that needs every feature uses
``DENSE_FEATURES_SQL``.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from rentlens.functions.sql import array
from rentlens.operators.batches import to_numpy

# Matrices up to this width are densified inside tasks, because dense indexing is faster.
MAX_DENSE_WIDTH = 512
_TRANSPOSE_BATCH_ROWS = 256
_INDICATOR_BATCH_ROWS = 1024
DENSE_FEATURES_SQL = (
    "concat(features.numbers, transform(array_repeat(0, features.indicators),"
    " (zero, place) -> double(array_contains(features.active, place))))"
)


def vector(
    numbers: Iterable[str], active: Iterable[str] = (), indicators: int = 0
) -> str:
    """Return the SQL expression that builds a ``features`` struct."""
    return (
        f"named_struct('numbers', CAST({array(numbers)} AS array<double>),"
        f" 'active', CAST({array(active)} AS array<int>), 'indicators', {indicators})"
    )


def element(index: object) -> str:
    """Return the SQL expression for the feature value at ``index``."""
    indicator_expr = (
        f"double(array_contains(features.active, {index} - size(features.numbers)))"
    )
    return f"IF({index} < size(features.numbers), features.numbers[{index}], {indicator_expr})"


class SparseMatrix:
    """A sparse matrix of numeric and one-hot features that supports ``take``, ``shape``, ``dtype`` and ``len``."""

    def __init__(self, numbers: np.ndarray, active: np.ndarray, indicators: int):
        self._first_indicator = numbers.shape[1]
        self._values = np.hstack([numbers, active])
        self.shape, self.dtype = (
            len(numbers),
            self._first_indicator + indicators,
        ), self._values.dtype
        # Map each feature to its storage column. An indicator that is never set can map to any categorical column.
        self._columns = np.minimum(np.arange(self.shape[1]), self._first_indicator)
        rows, cat_cols = np.nonzero(active >= 0)
        self._columns[self._first_indicator + active[rows, cat_cols]] = (
            self._first_indicator + cat_cols
        )

    def __len__(self) -> int:
        return self.shape[0]

    def take(self, indices: np.ndarray, mode: str = "raise") -> np.ndarray:
        """Return the values at the given flat, row-major indices."""
        rows, features = np.divmod(indices, self.shape[1])
        stored = self._values.take(
            rows * self._values.shape[1] + self._columns[features], mode=mode
        )
        return np.where(
            features < self._first_indicator,
            stored,
            stored == features - self._first_indicator,
        )


Matrix = np.ndarray | SparseMatrix


class ColumnMajorMatrix:
    """A matrix wrapper optimized for reading one feature at a time."""

    def __init__(self, matrix: Matrix):
        if isinstance(matrix, SparseMatrix):
            self._values = matrix
            return
        self._values = np.empty(matrix.shape[::-1], matrix.dtype)
        for start in range(0, len(matrix), _TRANSPOSE_BATCH_ROWS):
            row_slice = slice(start, start + _TRANSPOSE_BATCH_ROWS)
            self._values[:, row_slice] = matrix[row_slice].T

    def of(self, rows: np.ndarray, feature: int) -> np.ndarray:
        """Return one feature's values for the given rows."""
        if isinstance(self._values, np.ndarray):
            return self._values[feature].take(rows, mode="clip")
        return self._values.take(rows * self._values.shape[1] + feature)


def gather_feature_values(
    matrix: Matrix, rows: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return a features-by-rows array of values for a small set of rows."""
    if isinstance(matrix, np.ndarray):
        return matrix.take(rows, axis=0).T[features]
    return matrix.take(features[:, None] + rows * matrix.shape[1])


def matrix_of(numbers: np.ndarray, active: np.ndarray, indicators: int) -> Matrix:
    """Build the feature matrix from ``numbers`` and ``active``; it is sparse if wider than ``MAX_DENSE_WIDTH``."""
    if numbers.shape[1] + indicators > MAX_DENSE_WIDTH:
        return SparseMatrix(numbers, active.astype(np.int32), indicators)
    matrix = np.zeros((len(numbers), numbers.shape[1] + indicators), numbers.dtype)
    matrix[:, : numbers.shape[1]] = numbers
    for start in range(0, len(matrix), _INDICATOR_BATCH_ROWS):
        batch, batch_active = (
            values[start : start + _INDICATOR_BATCH_ROWS] for values in (matrix, active)
        )
        flat_idx = (
            np.arange(numbers.shape[1], batch.size + numbers.shape[1], matrix.shape[1])[
                :, None
            ]
            + batch_active
        )
        batch.ravel()[flat_idx[batch_active >= 0]] = 1
    return matrix


def to_matrix(column: pa.Array) -> Matrix:
    """Convert an Arrow column like ``to_numpy``, with added support for ``features`` structs.

    Struct values are rounded up to float32, so that result is only suitable for evaluating tree splits.
    """
    if not pa.types.is_struct(column.type):
        return to_numpy(column)
    numbers, active, indicators = map(to_numpy, column.flatten())
    return matrix_of(round_up_to_float32(numbers), active, int(indicators[0]))


def round_up_to_float32(values: np.ndarray) -> np.ndarray:
    """Round each value up to the nearest float32, which preserves ``>`` comparisons with float32 thresholds."""
    rounded = np.empty(values.shape, np.float32)
    for start in range(0, len(values), _TRANSPOSE_BATCH_ROWS):
        row_slice = slice(start, start + _TRANSPOSE_BATCH_ROWS)
        with np.errstate(over="ignore"):
            nearest = values[row_slice].astype(np.float32)
        # To get the next larger float, increment the bit pattern, or decrement it for a negative value.
        bits = nearest.view(np.int32)
        bits += (nearest < values[row_slice]) * (bits >> 31 | 1)
        rounded[row_slice] = nearest
    return rounded
