"""Discretize numeric features into one-byte bin codes for training tree models."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.features.vectors import ColumnMajorMatrix, matrix_of
from rentlens.operators.batches import pack_rows, to_numpy, unpack_rows
from rentlens.operators.frames import aggregate, derive_columns, project, totals
from rentlens.operators.joins import ROW_BYTES
from rentlens.operators.partitions import choose_task_count
from rentlens.operators.ranking import over
from rentlens.storage import materialize

# Count values in log-scale buckets about 0.002% wide, so the histogram size is bounded regardless of row count.
STEPS_PER_OCTAVE = 1 << 15
MIN_PARTITION_ROWS = 3000
MAX_PARTITION_ROWS = 250_000
MAX_PARTITION_BYTES = 48 << 20
NO_FOLD = 0


class Bins:
    """Bin edges for all features. A value's bin code is the number of its feature's edges below that value.

    Each nonzero code maps to a histogram cell index that is unique across features: the feature's ``first_cell``
    plus the code. Cell 0 represents all rows, so the zeros of sparse indicator features never need to be counted.
    ``sizes`` holds the cell count per feature, and ``varying`` holds the indices of potentially non-constant features.
    """

    def __init__(self, numeric_edges: list[np.ndarray], indicators: int):
        edges_by_feature = [*numeric_edges, *[np.float32([0.5])] * indicators]
        self.numbers = len(numeric_edges)
        self.indicators = indicators
        sizes = np.array([len(edges) for edges in edges_by_feature])
        self.edges = np.concatenate(edges_by_feature)
        self.sizes = sizes
        self.varying = np.flatnonzero(sizes)
        self.width = len(sizes)
        self.cells = len(self.edges) + 1
        self.first_cell = np.cumsum(sizes) - sizes
        self.cell_feature = np.concatenate(
            [[-1], np.repeat(np.arange(self.width), sizes)]
        ).astype(np.int32)

    @classmethod
    def learn(cls, train_df: DataFrame, indicators: int, max_bins: int) -> "Bins":
        """Fit bin edges on the full training set in a single aggregation.

        Low-cardinality features get an edge between each pair of adjacent values. Other features get edges at
        evenly spaced quantiles, next to the minimum and maximum, and on both sides of any value that spans
        two or more quantiles.
        """
        values_df = train_df.selectExpr("posexplode(features.numbers) AS (slot, value)")
        bucket_expr = f"floor(log2(abs(value)) * {STEPS_PER_OCTAVE})"
        histogram_df = aggregate(
            derive_columns(
                values_df, sign="signum(value)", step=f"IF(value = 0, 0, {bucket_expr})"
            ),
            ["slot", "sign", "step"],
            n="count(*)",
            low="min(value)",
            high="max(value)",
        )
        window = over(["slot"], ["low"])
        num_quantiles = max_bins - 2
        candidate_edges_df = project(
            histogram_df,
            "slot",
            "n",
            edge=f"high / 2 + lead(low) {window} / 2",
            place=f"row_number() {window}",
            reached=f"sum(n) {window}",
            rows=f"sum(n) {over(['slot'])}",
            steps=f"count(*) {over(['slot'])}",
            next_n=f"lead(n) {window}",
        )
        # A feature's last bucket has a null edge, but is kept so that every feature appears in the result.
        selected_edges_df = candidate_edges_df.filter(
            f"steps <= {max_bins} OR place IN (1, steps - 1, steps) OR next_n * {num_quantiles} >= 2 * rows"
            f" OR reached * {num_quantiles} DIV rows > (reached - n) * {num_quantiles} DIV rows"
        )
        slots, edges = map(
            to_numpy,
            selected_edges_df.select("slot", "edge").toArrow().sort_by("slot").columns,
        )
        edges_by_feature = np.split(edges, np.flatnonzero(np.diff(slots)) + 1)
        return cls(
            [
                np.unique(to_finite_float32(feature_edges[~np.isnan(feature_edges)]))
                for feature_edges in edges_by_feature
            ],
            indicators,
        )

    def encode(self, numeric_features: np.ndarray) -> np.ndarray:
        """Map numeric feature values to bin codes. Indicators need no encoding, as their value is their code."""
        numeric_edges = np.split(
            self.edges[: len(self.edges) - self.indicators],
            self.first_cell[1 : self.numbers],
        )
        codes = [
            np.searchsorted(edges, values)
            for edges, values in zip(numeric_edges, numeric_features.T, strict=True)
        ]
        return np.column_stack(codes).astype(np.uint8)

    def record_type(self, label_columns: int) -> np.dtype:
        """Return the fixed-size structured dtype for a row of ``BinnedRows.frame``."""
        return np.dtype(
            [
                ("key", "<i8"),
                ("label", "<f8"),
                ("fold", "<i4"),
                ("codes", "u1", (self.numbers,)),
                ("active", np.min_scalar_type(-1 - self.indicators), (label_columns,)),
            ]
        )

    def records(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Convert rows of ``BinnedRows.frame`` to a structured array with the ``record_type`` dtype."""
        records = np.empty(len(rows), self.record_type(len(rows["active"][0])))
        for name in records.dtype.names:
            records[name] = (
                unpack_rows(rows[name], np.uint8)
                if name == "codes"
                else to_numpy(rows[name])
            )
        return records


class Block:
    """A task-local batch of ``BinnedRows.frame`` rows as arrays. ``codes`` is a ``ColumnMajorMatrix`` if ``by_column``."""

    def __init__(
        self,
        rows: pa.RecordBatch | pa.Table | np.ndarray,
        bins: Bins,
        by_column: bool = False,
    ):
        records = rows if isinstance(rows, np.ndarray) else bins.records(rows)
        self.keys, self.folds, self.labels = (
            records[name].copy() for name in ("key", "fold", "label")
        )
        codes = matrix_of(records["codes"], records["active"], bins.indicators)
        self.codes = ColumnMajorMatrix(codes) if by_column else codes


@dataclass(frozen=True)
class BinnedRows:
    """A binned training set.

    ``frame`` is materialized, with columns ``key``, ``fold``, ``label``, ``codes`` and ``active``.
    ``size`` is its estimated size in bytes.
    """

    frame: DataFrame
    bins: Bins
    rows: int
    size: int
    partitions: int
    lowest_label: float
    highest_label: float
    label_columns: int

    @classmethod
    def of(cls, train_df: DataFrame, max_bins: int = 256) -> "BinnedRows":
        """Bin a feature matrix and repartition it into partitions of bounded size. The ``fold`` column is optional."""
        stats = totals(
            train_df,
            rows="count(*)",
            lowest="min(label)",
            highest="max(label)",
            indicators="max(features.indicators)",
            row_bytes=f"max({ROW_BYTES} + size(features.numbers) + 4 * size(features.active))",
            label_columns="max(size(features.active))",
        )
        if not stats["rows"]:
            raise ValueError("There are no labeled train rows to learn from.")
        row_count = stats["rows"]
        bins = Bins.learn(train_df, stats["indicators"], max_bins)

        @F.arrow_udf("binary")
        def encode(numeric_features: pa.Array) -> pa.Array:
            return pack_rows(bins.encode(to_numpy(numeric_features)))

        encoded_df = project(
            train_df.withColumn("codes", encode("features.numbers")),
            "label",
            "codes",
            active="features.active",
            key="property_id",
            fold="fold" if "fold" in train_df.columns else str(NO_FOLD),
        )
        max_rows_per_partition = min(
            MAX_PARTITION_ROWS, MAX_PARTITION_BYTES // stats["row_bytes"]
        )
        num_partitions = choose_task_count(
            train_df.sparkSession, row_count, MIN_PARTITION_ROWS, max_rows_per_partition
        )
        binned_df = materialize(encoded_df.repartition(num_partitions, "key"))
        size_bytes = row_count * stats["row_bytes"]
        return cls(
            binned_df,
            bins,
            row_count,
            size_bytes,
            num_partitions,
            stats["lowest"],
            stats["highest"],
            stats["label_columns"],
        )

    @property
    def label_step(self) -> float:
        """Power-of-two step for quantizing labels, so that floating-point sums are independent of summation order."""
        _, exponent = math.frexp(max(abs(self.lowest_label), abs(self.highest_label)))
        return math.ldexp(1.0, exponent - 24)


def round_to_step(values: np.ndarray, step: float) -> np.ndarray:
    """Round values to the nearest multiple of ``step``."""
    return np.round(values / step) * step


def to_finite_float32(values: np.ndarray) -> np.ndarray:
    """Clip values to the finite range of float32 and cast to it, matching the dtype of tree thresholds."""
    float32_max = float(np.finfo(np.float32).max)
    return np.clip(values, -float32_max, float32_max).astype(np.float32)
