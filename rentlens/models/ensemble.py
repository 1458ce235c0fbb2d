"""Store tree ensembles as DataFrames and run distributed inference with them."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain
from operator import iadd

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.features.vectors import Matrix, to_matrix
from rentlens.functions.numeric import clip
from rentlens.functions.sql import literal
from rentlens.models.trees import NODE_DTYPE, Tree, attach_subtrees, predict_tree
from rentlens.operators.batches import (
    compress_records,
    decompress_records,
    coalesce_batches,
    releases_memory,
    to_list_array,
)
from rentlens.operators.frames import aggregate, derive_columns, project
from rentlens.operators.ranking import over
from rentlens.storage import new_temp_path

Trees = Mapping[int, Tree]
# Each row stores one part of a tree: either the top levels, or the subtree that replaces leaf ``graft`` of the top part.
# ``gains`` holds the part's total split gain per feature.
TREE_SCHEMA = "model bigint, tree bigint, graft bigint, size bigint, nodes binary, gains array<double>"
TOP_PART_ID = -1
BUNDLE_BYTES = 64 << 20
# Tasks that load trees from files reload them for each block of rows. Sizing blocks as a fraction of the model size
# keeps the I/O cost per row constant as the model grows, until the block size reaches the BLOCK_BYTES cap.
BLOCK_FRACTION = 1 / 16
BLOCK_BYTES = 96 << 20
# Every task reads all model files, so the task count scales with cluster size rather than input size.
TASKS_PER_CORE = 2
_SUMS_PER_BATCH = 1 << 18
# Node fields required for inference. Each is stored as a contiguous array that tasks can use without copying.
_INFERENCE_FIELDS = ("feature", "level", "left", "threshold", "value", "rows")
_INFERENCE_SCHEMA = ", ".join(
    ["tree bigint", *(f"`{name}` binary" for name in _INFERENCE_FIELDS)]
)


def serialize_trees(
    model: int,
    trees: Iterable[tuple[int, np.ndarray]],
    width: int,
    graft: int = TOP_PART_ID,
) -> pa.RecordBatch:
    """Serialize ``(tree_id, nodes)`` pairs, either whole trees or tree parts, to ``TREE_SCHEMA`` rows."""
    return pa.RecordBatch.from_pylist(
        [
            {
                "model": model,
                "tree": tree_id,
                "graft": graft,
                "size": nodes.nbytes,
                "nodes": nodes.tobytes(),
                "gains": np.bincount(nodes["feature"], nodes["gain"], width),
            }
            for tree_id, nodes in trees
        ]
    )


def assemble_trees(parts: pa.Table) -> Trees:
    """Assemble complete trees from ``TREE_SCHEMA`` rows, ordered by tree ID."""
    parts_by_tree: dict[int, dict[int, np.ndarray]] = {}
    for tree_id, part_id, nodes in zip(
        parts["tree"].to_pylist(),
        parts["graft"].to_pylist(),
        parts["nodes"],
        strict=True,
    ):
        parts_by_tree.setdefault(tree_id, {})[part_id] = np.frombuffer(
            nodes.as_buffer(), NODE_DTYPE
        )
    return {
        tree_id: attach_subtrees(
            parts_by_tree[tree_id].pop(TOP_PART_ID), parts_by_tree[tree_id]
        )
        for tree_id in sorted(parts_by_tree)
    }


def tree_sizes(trees: DataFrame) -> dict[int, list[int]]:
    """Return each model's tree sizes in bytes, ordered by tree ID."""
    sizes_by_model: dict[int, list[int]] = {}
    for model_id, _, size in sorted(
        aggregate(trees, ["model", "tree"], size="sum(size)").collect()
    ):
        sizes_by_model.setdefault(model_id, []).append(size)
    return sizes_by_model


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive tree model that predicts ``offset + scale * sum(tree outputs)``, optionally clipped to ``limits``.

    Model size grows with the training data, so only models up to ``BUNDLE_BYTES`` are broadcast. Larger models are
    written to shared storage as Parquet, and tasks load them one bundle of trees at a time. In both cases the input
    is scanned once.
    """

    trees: DataFrame
    sizes: Sequence[int]
    scale: float = 1.0
    offset: float = 0.0
    limits: Sequence[float] | None = None

    def predict(self, frame: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Score each row's ``features`` and add the prediction as ``output_col``."""
        sums_df = self.sum_over_trees(frame, _output_moments, "features")
        return project(
            sums_df, *frame.columns, **{output_col: self.prediction("sums[0]")}
        )

    def predict_with_spread(self, frame: DataFrame) -> DataFrame:
        """Add a forest's ``predicted`` column and ``tree_std``, the population standard deviation of its tree outputs."""
        mean, mean_square = (f"(sums[{index}] / {len(self.sizes)})" for index in (0, 1))
        return project(
            self.sum_over_trees(frame, _output_moments, "features"),
            *frame.columns,
            predicted=self.prediction("sums[0]"),
            tree_std=f"sqrt(greatest(0D, {mean_square} - {mean} * {mean}))",
        )

    def prediction(self, tree_sum_expr: str) -> str:
        """Build the SQL expression that converts the sum of all tree outputs to a prediction."""
        prediction_expr = (
            f"({literal(self.offset)} + {literal(self.scale)} * {tree_sum_expr})"
        )
        return clip(prediction_expr, *self.limits) if self.limits else prediction_expr

    def importances(self, feature_names: Sequence[str]) -> DataFrame:
        """Rank features by their share of each tree's gain, averaged over trees with at least one split."""
        exploded_df = self.trees.selectExpr("tree", "posexplode(gains) AS (slot, gain)")
        gains_df = aggregate(exploded_df, ["tree", "slot"], gain="sum(gain)")
        shares_df = derive_columns(
            gains_df, share=f"try_divide(gain, sum(gain) {over(['tree'])})"
        )
        importances_df = project(
            aggregate(shares_df, ["slot"], total="sum(share)"),
            feature=f"{literal(feature_names)}[slot]",
            importance="coalesce(try_divide(total, sum(total) OVER ()), 0)",
        )
        return derive_columns(
            importances_df,
            rank=f"row_number() {over([], ['importance DESC', 'feature'])}",
        )

    def sum_over_trees(
        self,
        frame: DataFrame,
        kernel: Callable[..., np.ndarray],
        *input_exprs: str,
        min_block_bytes: int = 0,
    ) -> DataFrame:
        """Add a ``sums`` column holding the corresponding row of ``kernel(trees, *inputs)``.

        The kernel receives the values of ``input_exprs`` and must return a matrix that is additive over trees.
        Each call gets at least ``min_block_bytes`` of input, provided the task has that much left.
        """
        load_bundles, block_bytes = self.bundles(), 0
        if not self._is_small:
            block_bytes = min(int(BLOCK_FRACTION * sum(self.sizes)), BLOCK_BYTES)
            frame = frame.coalesce(
                TASKS_PER_CORE * frame.sparkSession.sparkContext.defaultParallelism
            )

        def sum_block(block: pa.Array) -> Iterator[pa.Array]:
            inputs = list(map(to_matrix, block.flatten()))
            sums = reduce(iadd, (kernel(trees, *inputs) for trees in load_bundles()))
            batch_size = max(1, _SUMS_PER_BATCH // sums.shape[1])
            return (
                to_list_array(sums[start : start + batch_size])
                for start in range(0, len(sums), batch_size)
            )

        @releases_memory
        def apply_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from chain.from_iterable(
                map(
                    sum_block,
                    coalesce_batches(batches, max(block_bytes, min_block_bytes)),
                )
            )

        # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each reference to its result.
        apply_trees_udf = F.arrow_udf(apply_trees, "array<double>").asNondeterministic()
        return frame.withColumn(
            "sums", apply_trees_udf(F.struct(*map(F.expr, input_exprs)))
        )

    def bundles(self) -> Callable[[], Iterable[Trees]]:
        """Return a loader that tasks call to iterate over all trees, up to about ``BUNDLE_BYTES`` at a time."""
        if self._is_small:
            broadcast_trees = self._broadcast
            return lambda: [broadcast_trees.value]
        files = self._files
        return lambda: map(_read_bundle, files)

    def release(self) -> None:
        """Destroy the cached broadcast variable, if any. DataFrames scored with it can no longer be evaluated."""
        if broadcast_trees := vars(self).pop("_broadcast", None):
            broadcast_trees.destroy()

    @property
    def _is_small(self) -> bool:
        return sum(self.sizes) <= BUNDLE_BYTES

    @cached_property
    def _broadcast(self) -> Broadcast:
        parts = project(self.trees, "tree", "graft", "nodes").toArrow()
        return self.trees.sparkSession.sparkContext.broadcast(assemble_trees(parts))

    @cached_property
    def _files(self) -> list[str]:
        """Write one Parquet file per bundle and return the URIs in order.

        Bundles target half of ``BUNDLE_BYTES`` because a task holds two in memory while loading the next one.
        """
        spark = self.trees.sparkSession
        output_dir = new_temp_path(spark, "trees")
        bundle_keys, bundle_ids = np.unique(
            2 * (np.cumsum(self.sizes) - self.sizes) // BUNDLE_BYTES,
            return_inverse=True,
        )
        parts_df = project(
            self.trees,
            "tree",
            "graft",
            "size",
            "nodes",
            bundle=f"int({literal(bundle_ids.tolist())}[tree])",
        )
        partitioned_df = parts_df.mapInArrow(
            _compress_parts, parts_df.schema
        ).repartitionById(len(bundle_keys), "bundle")
        partitioned_df.groupBy("bundle").applyInArrow(
            _build_inference_table, _INFERENCE_SCHEMA
        ).write.parquet(output_dir, compression="zstd")
        return sorted(
            spark.read.schema(_INFERENCE_SCHEMA).parquet(output_dir).inputFiles()
        )


def _compress_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the ``nodes`` of each tree part, zeroing the fields that are not in ``_INFERENCE_FIELDS``."""

    def compress_nodes(serialized_nodes: pa.Scalar) -> bytes:
        nodes = np.frombuffer(bytearray(serialized_nodes.as_buffer()), NODE_DTYPE)
        nodes["gain"] = nodes["tag"] = 0
        return compress_records(nodes)

    for batch in batches:
        compressed_nodes = pa.array(
            map(compress_nodes, batch["nodes"]), batch["nodes"].type
        )
        yield batch.set_column(
            batch.schema.get_field_index("nodes"), "nodes", compressed_nodes
        )


def _build_inference_table(parts: pa.Table) -> pa.Table:
    """Decompress a bundle's tree parts and assemble them into one ``_INFERENCE_SCHEMA`` row per tree."""
    decompressed_nodes = [
        decompress_records(
            compressed.as_buffer(), size // NODE_DTYPE.itemsize, NODE_DTYPE
        ).tobytes()
        for compressed, size in zip(
            parts["nodes"], parts["size"].to_pylist(), strict=True
        )
    ]
    trees = assemble_trees(
        parts.select(["tree", "graft"]).append_column(
            "nodes", pa.array(decompressed_nodes)
        )
    )
    columns = {
        name: [tree[name].copy().tobytes() for tree in trees.values()]
        for name in _INFERENCE_FIELDS
    }
    return pa.table({"tree": list(trees), **columns})


def _read_bundle(uri: str) -> Trees:
    filesystem, path = FileSystem.from_uri(uri)
    with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
        table = parquet_file.read(use_threads=False)
    return {
        tree_id: {
            name: np.frombuffer(table[name][row_index].as_buffer(), NODE_DTYPE[name])
            for name in _INFERENCE_FIELDS
        }
        for row_index, tree_id in enumerate(table["tree"].to_pylist())
    }


def _output_moments(trees: Trees, features: Matrix) -> np.ndarray:
    """Return the sum and sum of squares of the tree outputs for each row."""
    sums = np.zeros((2, len(features)))
    for tree in trees.values():
        predictions = predict_tree(tree, features)
        sums += predictions, predictions * predictions
    return sums.T
