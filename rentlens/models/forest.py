"""Random forests, trained on Spark in two phases (Panda et al., PLANET, 2009).

Nodes with too many rows for one task are split using histograms aggregated across all partitions; these
nodes form the top tree. The rows of the smaller nodes are then shuffled once, to tasks that build the
remaining subtrees locally. MLlib instead keeps shuffling histograms down to the last level, where there is
a node for every few rows. Multiple forests, such as cross-validation folds, are trained together in batches
of trees with a bounded shuffle size. A tree is stored as its top tree and subtrees, never as a single value.

Every random choice is a hash of the row key or node path, so a forest doesn't depend on row order,
partitioning or the cutoff between phases, and a shallower or smaller forest is a subset of a larger one.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame

from rentlens.columns import SEED
from rentlens.features.vectors import Matrix
from rentlens.models.binning import (
    MAX_PARTITION_ROWS,
    NO_FOLD,
    BinnedRows,
    Bins,
    Block,
    round_to_step,
)
from rentlens.models.ensemble import (
    BUNDLE_BYTES,
    TOP_PART_ID,
    TREE_SCHEMA,
    TreeEnsemble,
    serialize_trees,
    tree_sizes,
)
from rentlens.models.histograms import (
    SPLIT_DTYPE,
    Histogram,
    add_wired,
    find_best_splits,
    concat_histograms,
    deserialize_histogram,
    split_small_nodes,
    build_node_histogram,
    build_node_histograms,
    serialize_histogram,
)
from rentlens.models.trees import (
    NODE_DTYPE,
    decode_thresholds,
    is_leaf,
    make_leaves,
    find_leaf_indices,
    group_rows_by_leaf,
    apply_splits,
)
from rentlens.operators.batches import (
    compress_records,
    decompress_records,
    pack_rows,
    releases_memory,
    to_numpy,
    unpack_rows,
    partition_to_table,
)
from rentlens.operators.hashing import hash64, uniform
from rentlens.operators.partitions import partition_tables, choose_task_count
from rentlens.storage import materialize

# The row limit for building a subtree in one task is ``TASK_ROWS`` per full partition, capped at ``MAX_TASK_ROWS``.
TASK_ROWS = 50_000
MAX_TASK_ROWS = 300_000
MIN_SAMPLES_PER_TASK = 5000
DRAWS_PER_TASK = 600_000
# Maximum shuffle size per batch of trees, unless a single copy of the data is larger.
WAVE_BYTES = 16 << 30
# Number of nodes whose histograms are merged together, which bounds the cost of one merge.
NODES_PER_MERGE = 64
# Nodes with at least this many rows use a histogram instead of being sorted with the rest of their level.
LONE_NODE_ROWS = 1000
# Smaller nodes are split in chunks of about this many values, to fit in the CPU cache.
VALUES_AT_ONCE = 1 << 17
FEATURES_PER_SPLIT = {
    "sqrt": math.sqrt,
    "log2": math.log2,
    "third": lambda num_features: num_features / 3,
    "all": float,
}
# CDF of Poisson(1), which determines how many times the bootstrap samples each row.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    ``min_leaf`` and ``min_split`` count distinct rows; ``features`` is a key of ``FEATURES_PER_SPLIT``.
    """

    trees: int = 200
    max_depth: int = 20
    min_split: int = 2
    min_leaf: int = 2
    features: str = "sqrt"
    seed: int = SEED


def fit_forest(train: DataFrame, settings: ForestSettings) -> TreeEnsemble:
    """Fit a single random forest on all rows of the training matrix."""
    return fit_forests(BinnedRows.of(train), [(settings, NO_FOLD)])[0]


def fit_forests(
    data: BinnedRows, configs: Sequence[tuple[ForestSettings, int]]
) -> list[TreeEnsemble]:
    """Fit one random forest per (settings, held-out fold) pair."""
    growers = [
        _TreeBuilder(
            model_id, tree_id, settings, held_out_fold, data.bins, data.label_step
        )
        for tree_id in range(max(settings.trees for settings, _ in configs))
        for model_id, (settings, held_out_fold) in enumerate(configs)
        if tree_id < settings.trees
    ]
    batches = batched(
        growers,
        _trees_per_batch(data, max(settings.max_depth for settings, _ in configs)),
    )
    blocks = _build_column_blocks(data)
    trees_df = reduce(
        DataFrame.union,
        (
            _grow_subtrees(data, batch, _grow_top_trees(data, blocks, batch))
            for batch in batches
        ),
    )
    blocks.unpersist()
    sizes = tree_sizes(trees_df)
    label_range = (data.lowest_label, data.highest_label)
    return [
        TreeEnsemble(
            trees_df.filter(f"model = {model_id}"),
            sizes[model_id],
            scale=1 / settings.trees,
            limits=label_range,
        )
        for model_id, (settings, _) in enumerate(configs)
    ]


@dataclass(frozen=True)
class _TreeBuilder:
    """Row sampling, feature sampling and split selection for a single tree of a forest."""

    model: int
    number: int
    settings: ForestSettings
    held_out: int
    bins: Bins
    label_step: float

    def draws(self, block: Block, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``rows`` in this tree's bootstrap sample and the number of times each was sampled."""
        if self.held_out != NO_FOLD:
            rows = rows.compress(block.folds[rows] != self.held_out)
        random_values = uniform(block.keys[rows], self.settings.seed, self.number)
        in_bag = np.flatnonzero(random_values > _POISSON_CDF[0])
        return rows[in_bag], np.searchsorted(
            _POISSON_CDF, random_values[in_bag]
        ).astype(float)

    def sample(
        self, block: Block, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bootstrap sample's rows, weights and weighted labels."""
        rows, weights = self.draws(block, rows)
        return (
            rows,
            weights,
            weights * round_to_step(block.labels[rows], self.label_step),
        )

    def can_split(self, tree: np.ndarray) -> np.ndarray:
        """Return a mask of the leaves that the depth and size limits allow to be split."""
        min_rows = max(self.settings.min_split, 2 * self.settings.min_leaf)
        return (
            is_leaf(tree)
            & (tree["level"] < self.settings.max_depth)
            & (tree["rows"] >= min_rows)
        )

    def heavy_histograms(
        self, top: np.ndarray, is_large: np.ndarray, block: Block
    ) -> Iterator[tuple[int, Histogram]]:
        """Yield the block's partial histograms for the large nodes, keyed by node group."""
        nodes = np.flatnonzero(is_large)
        features_by_node = dict(
            zip(nodes.tolist(), self._features_to_try(top["tag"][nodes]), strict=True)
        )
        rows_by_leaf = group_rows_by_leaf(
            top, block.codes, np.arange(len(block.keys)), is_large
        )
        for group_id, entries in groupby(
            rows_by_leaf, lambda entry: entry[0] // NODES_PER_MERGE
        ):
            yield group_id, concat_histograms(
                build_node_histogram(
                    block.codes,
                    self.bins,
                    node,
                    features_by_node[node],
                    *self.sample(block, rows),
                )
                for node, rows in entries
            )

    def choose(self, histogram: Histogram) -> np.ndarray:
        """Return the best split for each node in the histogram."""
        splits = find_best_splits(histogram, self.bins, self.settings.min_leaf)
        splits["gain"][splits["rows"] < self.settings.min_split] = 0
        return splits

    def stored(self, nodes: np.ndarray, graft: int) -> pa.RecordBatch:
        """Serialize the top tree or a subtree as a ``TREE_SCHEMA`` row."""
        return serialize_trees(
            self.model,
            [(self.number, decode_thresholds(nodes, self.bins))],
            self.bins.width,
            graft,
        )

    def subtree(
        self, root: np.ndarray, block: Block, root_rows: np.ndarray
    ) -> np.ndarray:
        """Build the full subtree under ``root``, level by level, from the block's rows that reach it."""
        rows, weights, sums = self.sample(block, root_rows)
        codes = block.codes
        tree = root.copy()
        nodes = np.zeros(1, np.intp)
        counts = np.array([len(rows)])
        tree["left"] = 0
        # Active nodes are kept in descending order of size, with their rows grouped in the same order.
        while len(rows):
            prev_size = len(tree)
            tree = _extend_tree(
                tree,
                self._level_splits(tree, nodes, counts, codes, rows, weights, sums),
            )
            parents = tree.take(nodes)
            children = prev_size + np.flatnonzero(self.can_split(tree[prev_size:]))
            split_codes = codes.take(
                rows * codes.shape[1] + parents["feature"].repeat(counts), mode="clip"
            )
            child_ids = parents["left"].astype(np.intp).repeat(counts) + (
                split_codes > parents["threshold"].repeat(counts)
            )
            nodes = children[np.argsort(-tree["rows"][children])]
            counts = tree["rows"][nodes].astype(np.intp)
            node_ranks = np.full(len(tree), len(nodes), np.min_scalar_type(len(nodes)))
            node_ranks[nodes] = np.arange(len(nodes))
            active_indices = np.argsort(node_ranks[child_ids], kind="stable")[
                : counts.sum()
            ]
            rows = rows[active_indices]
            weights = weights[active_indices]
            sums = sums[active_indices]
        return tree

    def _level_splits(
        self,
        tree: np.ndarray,
        nodes: np.ndarray,
        counts: np.ndarray,
        codes: Matrix,
        *sample: np.ndarray,
    ) -> np.ndarray:
        """Return the splits for one level, sorted by node. ``nodes`` must be ordered by descending row ``counts``."""
        features = self._features_to_try(tree["tag"][nodes])
        num_large = np.count_nonzero(counts >= LONE_NODE_ROWS)
        offsets = np.append(0, np.cumsum(counts))
        split_chunks = []

        def slice_inputs(start: int, stop: int) -> Iterator[np.ndarray]:
            yield from (values[start:stop] for values in (nodes, features, counts))
            yield from (values[offsets[start] : offsets[stop]] for values in sample)

        for start, stop in pairwise([*range(0, num_large, NODES_PER_MERGE), num_large]):
            split_chunks.append(
                self.choose(
                    build_node_histograms(codes, self.bins, *slice_inputs(start, stop))
                )
            )
        chunk_ids = offsets[num_large:-1] * features.shape[1] // VALUES_AT_ONCE
        for start, stop in pairwise(
            [*(num_large + np.flatnonzero(np.diff(chunk_ids, prepend=-1))), len(nodes)]
        ):
            split_chunks.append(
                split_small_nodes(
                    codes,
                    self.label_step,
                    self.settings.min_leaf,
                    *slice_inputs(start, stop),
                )
            )
        splits = np.concatenate([chunk.view(np.uint8) for chunk in split_chunks]).view(
            SPLIT_DTYPE
        )
        splits["gain"][splits["rows"] < self.settings.min_split] = 0
        return splits.take(np.argsort(splits["node"]))

    def _features_to_try(self, tags: np.ndarray) -> np.ndarray:
        """Sample distinct candidate features for each node tag, in ascending order.

        Each node steps through the tree's feature permutation from a random start, with a random stride
        coprime to the feature count, so the cost per node depends only on the number of features sampled.
        """
        num_features = self.bins.width
        non_constant = self.bins.varying
        num_candidates = max(
            1, int(FEATURES_PER_SPLIT[self.settings.features](num_features))
        )
        permutation = np.argsort(
            hash64(np.arange(num_features), self.settings.seed, self.number)
        )
        strides = np.flatnonzero(np.gcd(np.arange(num_features), num_features) == 1)
        start, stride, fallback = (
            hash64(tags, salt).view(np.int64) for salt in range(3)
        )
        candidates = permutation[
            (
                start[:, None] % num_features
                + np.outer(strides[stride % len(strides)], np.arange(num_candidates))
            )
            % num_features
        ]
        if len(non_constant):
            # A node that sampled only constant features would stop prematurely, so swap in a non-constant one.
            all_constant = ~self.bins.sizes[candidates].any(axis=1)
            candidates[all_constant, 0] = non_constant[
                fallback[all_constant] % len(non_constant)
            ]
        return np.sort(candidates)


def _max_local_node_rows(data: BinnedRows) -> int:
    """Return the maximum row count of a node whose subtree is built in a single task.

    Every partition shuffles a histogram for every larger node, so the limit grows with the partition count.
    """
    return min(TASK_ROWS * math.ceil(data.rows / MAX_PARTITION_ROWS), MAX_TASK_ROWS)


def _trees_per_batch(data: BinnedRows, max_depth: int) -> int:
    """Return the batch size at which the top trees fit in one broadcast and the shuffle fits in ``WAVE_BYTES``."""
    # Each level has at most about rows / TASK_ROWS large nodes.
    max_top_nodes = 1 + 2 * sum(
        min(2**level, math.ceil(data.rows / TASK_ROWS)) for level in range(max_depth)
    )
    return max(
        1,
        min(
            BUNDLE_BYTES // (max_top_nodes * NODE_DTYPE.itemsize),
            WAVE_BYTES // data.size,
        ),
    )


def _extend_tree(tree: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Apply the splits and tag each new node with a hash of its path."""
    extended = apply_splits(tree, splits)
    parents = splits["node"][splits["gain"] > 0]
    extended["tag"][len(tree) :] = hash64(
        tree["tag"][parents, None], np.array([-2, -1])
    ).ravel()
    return extended


def _build_column_blocks(data: BinnedRows) -> RDD[Block]:
    """Convert each partition to a column-major block, cached on first use."""
    bins = data.bins
    blocks = partition_tables(data.frame).map(
        lambda table: Block(table, bins, by_column=True)
    )
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)


def _grow_top_trees(
    data: BinnedRows, blocks: RDD[Block], growers: Sequence[_TreeBuilder]
) -> list[np.ndarray]:
    """Split the nodes that are too large for one task, processing one level of all trees per pass."""
    label_midpoint = (data.lowest_label + data.highest_label) / 2
    top_trees = [
        make_leaves(
            1,
            rows=data.rows,
            value=label_midpoint,
            tag=hash64(grower.number, grower.settings.seed),
        )
        for grower in growers
    ]
    for level in range(max(grower.settings.max_depth for grower in growers)):
        large_masks = [
            grower.can_split(top)
            & (top["rows"] > _max_local_node_rows(data))
            & (top["level"] == level)
            for grower, top in zip(growers, top_trees, strict=True)
        ]
        if not any(map(np.any, large_masks)):
            break
        splits = [[np.zeros(0, SPLIT_DTYPE)] for _ in top_trees]
        for (tree_idx, _), group_splits in sorted(
            _split_large_nodes(blocks, growers, top_trees, large_masks).items()
        ):
            splits[tree_idx].append(group_splits)
        top_trees = [
            _extend_tree(top, np.concatenate(tree_splits))
            for top, tree_splits in zip(top_trees, splits, strict=True)
        ]
    return top_trees


def _split_large_nodes(
    blocks: RDD[Block],
    growers: Sequence[_TreeBuilder],
    top_trees: list[np.ndarray],
    large_masks: list[np.ndarray],
) -> dict[tuple[int, int], np.ndarray]:
    """Find the best splits for large nodes in one pass, keyed by (tree index in the batch, node group)."""
    broadcast = blocks.context.broadcast((top_trees, large_masks))

    def build_partial_histograms(
        block: Block,
    ) -> Iterator[tuple[tuple[int, int], tuple]]:
        for tree_idx, (grower, top, is_large) in enumerate(
            zip(growers, *broadcast.value, strict=True)
        ):
            if is_large.any():
                for group_id, histogram in grower.heavy_histograms(
                    top, is_large, block
                ):
                    yield (tree_idx, group_id), serialize_histogram(histogram)

    def select_splits(
        entry: tuple[tuple[int, int], tuple],
    ) -> tuple[tuple[int, int], np.ndarray]:
        (tree_idx, group_id), merged_histogram = entry
        return (tree_idx, group_id), growers[tree_idx].choose(
            deserialize_histogram(merged_histogram)
        )

    splits = (
        blocks.flatMap(build_partial_histograms)
        .reduceByKey(add_wired)
        .map(select_splits)
        .collectAsMap()
    )
    broadcast.unpersist()
    return splits


def _grow_subtrees(
    data: BinnedRows, growers: Sequence[_TreeBuilder], top_trees: list[np.ndarray]
) -> DataFrame:
    """Shuffle each small node's rows to one task and build its subtree there. Return the top trees and subtrees."""
    spark = data.frame.sparkSession
    num_tasks, assignments = _assign_tasks(data, growers, top_trees)
    broadcast = spark.sparkContext.broadcast((top_trees, assignments))
    record_type = data.bins.record_type(data.label_columns)

    def build_task_subtrees(packets: pa.Table) -> pa.Table:
        block = Block(_unpack_packets(packets, record_type), growers[0].bins)
        task_id = packets["task"][0].as_py()
        subtrees = []
        for tree_idx, (grower, top, node_tasks) in enumerate(
            zip(growers, *broadcast.value, strict=True)
        ):
            if task_id in node_tasks:
                leaf_indices = find_leaf_indices(top, block.codes)
                for node in np.flatnonzero(node_tasks == task_id).tolist():
                    subtree = grower.subtree(
                        top[node : node + 1],
                        block,
                        np.flatnonzero(leaf_indices == node),
                    )
                    subtrees.append(grower.stored(subtree, node))
        return pa.Table.from_batches(subtrees)

    packets_df = _in_packets(_deal_rows(data, growers, broadcast)).repartitionById(
        num_tasks, "task"
    )
    top_trees_table = pa.Table.from_batches(
        grower.stored(top, TOP_PART_ID)
        for grower, top in zip(growers, top_trees, strict=True)
    )
    subtrees_df = packets_df.groupBy("task").applyInArrow(
        build_task_subtrees, TREE_SCHEMA
    )
    trees_df = materialize(
        subtrees_df.union(
            spark.createDataFrame(
                top_trees_table.combine_chunks(), TREE_SCHEMA
            ).coalesce(1)
        )
    )
    broadcast.unpersist()
    return trees_df


def _assign_tasks(
    data: BinnedRows, growers: Sequence[_TreeBuilder], top_trees: Sequence[np.ndarray]
) -> tuple[int, list[np.ndarray]]:
    """Balance the small nodes across tasks. Return the task count and, per tree, each node's task ID or -1.

    Trees with the same number sample the same rows and features, so their nodes at the same position mostly contain
    the same rows. Such nodes are colocated so that a task receives those rows only once.
    """
    loads = np.concatenate(
        [
            # A small root is always assigned, since its value can only be computed from its rows.
            top["rows"]
            * (
                (grower.can_split(top) | (len(top) == 1))
                & (top["rows"] <= _max_local_node_rows(data))
            )
            for grower, top in zip(growers, top_trees, strict=True)
        ]
    ).astype(float)
    # A task receives each row only once, so on small datasets it can handle more samples without a larger input.
    max_samples_per_task = DRAWS_PER_TASK * (4 if data.rows <= DRAWS_PER_TASK else 1)
    num_tasks = choose_task_count(
        data.frame.sparkSession,
        int(loads.sum()),
        MIN_SAMPLES_PER_TASK,
        max_samples_per_task,
    )
    positions = np.concatenate(
        [
            grower.number + _node_start_offsets(top)
            for grower, top in zip(growers, top_trees, strict=True)
        ]
    )
    order = np.argsort(positions, kind="stable")
    load_offsets = np.cumsum(loads[order])[np.argsort(order)] - loads
    assignments = np.where(
        loads > 0, load_offsets * num_tasks // max(loads.sum(), 1), -1
    ).astype(np.int64)
    return num_tasks, np.split(
        assignments, np.cumsum([len(top) for top in top_trees])[:-1]
    )


def _node_start_offsets(top: np.ndarray) -> np.ndarray:
    """Return each node's start offset, where the root spans [0, 1) and every split halves the interval."""
    offsets = np.zeros(len(top))
    for node in np.flatnonzero(~is_leaf(top)).tolist():
        left = top["left"][node]
        offsets[left : left + 2] = (
            offsets[node],
            offsets[node] + 0.5 ** top["level"][left],
        )
    return offsets


def _deal_rows(
    data: BinnedRows, growers: Sequence[_TreeBuilder], tops_and_owners: Broadcast
) -> DataFrame:
    """Emit each row as a binary ``record`` once per ``task`` that needs it, deduplicated across the task's trees."""
    bins, label_step = data.bins, data.label_step

    def iter_task_rows(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the task ID and sampled rows of each small node, in ascending task order."""
        trees = zip(growers, *tops_and_owners.value, strict=True)
        for _, tree_group in groupby(trees, lambda tree: tree[0].number):
            entries = []
            for grower, top, node_tasks in tree_group:
                sampled_rows, _ = grower.draws(block, np.arange(len(block.keys)))
                entries += [
                    (node_tasks[node], rows)
                    for node, rows in group_rows_by_leaf(
                        top, block.codes, sampled_rows, node_tasks >= 0
                    )
                ]
            yield from sorted(entries, key=itemgetter(0))

    @releases_memory
    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in map(bins.records, partition_to_table(batches)):
            block = Block(records, bins, by_column=True)
            # Trees only use the rounded labels, which also compress better.
            records["label"] = round_to_step(records["label"], label_step)
            record_bytes = records.view(np.uint8).reshape(len(records), -1)
            for task_id, entries in groupby(iter_task_rows(block), itemgetter(0)):
                is_needed = np.zeros(len(records), bool)
                for _, rows in entries:
                    is_needed[rows] = True
                if len(task_records := record_bytes.compress(is_needed, axis=0)):
                    yield pa.record_batch(
                        {
                            "task": np.full(len(task_records), task_id, np.int32),
                            "record": pack_rows(task_records),
                        }
                    )

    return data.frame.mapInArrow(route_rows, "task int, record binary")


def _in_packets(dealt: DataFrame) -> DataFrame:
    """Compress consecutive records for the same ``task`` into one ``packet`` to reduce shuffle and sort costs."""

    @releases_memory
    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            task_ids = to_numpy(batch["task"])
            starts = np.flatnonzero(np.diff(task_ids, prepend=-1))
            chunks = np.split(unpack_rows(batch["record"], np.uint8), starts[1:])
            yield pa.record_batch(
                {
                    "task": task_ids[starts],
                    "rows": list(map(len, chunks)),
                    "packet": list(map(compress_records, chunks)),
                }
            )

    return dealt.mapInArrow(compress_batches, "task int, rows bigint, packet binary")


def _unpack_packets(packets: pa.Table, record_type: np.dtype) -> np.ndarray:
    """Decompress all packets into a single record array."""
    counts = packets["rows"].to_pylist()
    records = np.empty(sum(counts), record_type)
    for packet, dest in zip(
        packets["packet"], np.split(records, np.cumsum(counts)[:-1]), strict=True
    ):
        dest.view(np.uint8)[:] = decompress_records(
            packet.as_buffer(), len(dest), record_type
        ).view(np.uint8)
    return records
