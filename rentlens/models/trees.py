"""Regression trees stored as arrays of nodes."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from rentlens.features.vectors import ColumnMajorMatrix, Matrix
from rentlens.models.binning import Bins

# A row goes to ``left + 1`` if its feature exceeds the threshold, otherwise to ``left``. A leaf is its own
# left child and has an infinite threshold, so all rows can take the same number of steps. ``rows`` counts
# the node's distinct training rows, and ``tag`` is its random seed.
NODE_DTYPE = np.dtype(
    [
        ("feature", "<i4"),
        ("level", "<i4"),
        ("left", "<i4"),
        ("threshold", "<f4"),
        ("value", "<f4"),
        ("rows", "<f4"),
        ("gain", "<f4"),
        ("tag", "<u4"),
    ]
)
# For inference, a tree may also be a mapping with one array per field.
Tree = np.ndarray | Mapping[str, np.ndarray]
# Rows per traversal chunk, small enough to fit in the CPU cache.
_CHUNK_ROWS = 4096


class RoutingTable(NamedTuple):
    """The fields needed to traverse a tree, as plain arrays with one element per node."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    depth: int


def make_leaves(count: int, start_idx: int = 0, **fields: object) -> np.ndarray:
    """Create leaf nodes numbered from ``start_idx``."""
    nodes = np.zeros(count, NODE_DTYPE)
    for name, values in {
        "left": start_idx + np.arange(count),
        "threshold": np.inf,
        **fields,
    }.items():
        nodes[name] = values
    return nodes


def is_leaf(tree: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the leaf nodes."""
    return np.isinf(tree["threshold"])


def apply_splits(tree: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return a copy of the tree with the nodes in ``splits`` updated and two new leaves per positive-gain split."""
    accepted_splits = splits[splits["gain"] > 0]
    parents = accepted_splits["node"]
    children = make_leaves(
        2 * len(accepted_splits),
        len(tree),
        level=np.repeat(tree["level"][parents] + 1, 2),
        value=accepted_splits["child_values"].ravel(),
        rows=accepted_splits["child_rows"].ravel(),
    )
    new_tree = _concat_nodes(tree, children)
    new_tree["value"][splits["node"]] = splits["value"]
    new_tree["rows"][splits["node"]] = splits["rows"]
    new_tree["feature"][parents] = accepted_splits["feature"]
    new_tree["threshold"][parents] = accepted_splits["code"]
    new_tree["gain"][parents] = accepted_splits["gain"]
    new_tree["left"][parents] = children["left"][::2]
    return new_tree


def attach_subtrees(
    base_tree: np.ndarray, subtrees: Mapping[int, np.ndarray]
) -> np.ndarray:
    """Return a merged tree: each subtree's root replaces its node in ``base_tree`` and its other nodes are appended."""
    tree = _concat_nodes(base_tree, *(subtrees[node][1:] for node in sorted(subtrees)))
    size = len(base_tree)
    for node in sorted(subtrees):
        root = subtrees[node][0]
        num_added = len(subtrees[node]) - 1
        tree[node] = root
        tree["left"][node] = root["left"] + size - 1 if num_added else node
        tree["left"][size : size + num_added] += size - 1
        size += num_added
    return tree


def decode_thresholds(tree: np.ndarray, bins: Bins) -> np.ndarray:
    """Return a copy of the tree with its thresholds converted from bin codes to feature values."""
    result, is_internal = tree.copy(), ~is_leaf(tree)
    edge_indices = bins.first_cell[tree["feature"][is_internal]] + tree["threshold"][
        is_internal
    ].astype(int)
    result["threshold"][is_internal] = bins.edges[edge_indices]
    return result


def build_routing_table(
    tree: Tree, threshold_dtype: np.dtype | type = float
) -> RoutingTable:
    """Extract the tree's split conditions in the dtypes that NumPy indexes and compares fastest."""
    feature = tree["feature"].astype(np.intp)
    left = tree["left"].astype(np.intp)
    return RoutingTable(
        feature,
        tree["threshold"].astype(threshold_dtype),
        left,
        int(tree["level"].max()),
    )


def find_leaf_indices(
    tree: Tree, matrix: Matrix, rows: np.ndarray | None = None
) -> np.ndarray:
    """Return the leaf index for each row of the matrix, or only for the given ``rows``."""
    feature, threshold, left, depth = build_routing_table(
        tree, np.result_type(np.float32, matrix.dtype)
    )
    row_offsets = (np.arange(len(matrix)) if rows is None else rows) * matrix.shape[1]
    leaf_indices = np.zeros(len(row_offsets), np.intp)
    for start in range(0, len(leaf_indices), _CHUNK_ROWS):
        offsets = row_offsets[start : start + _CHUNK_ROWS]
        nodes = np.zeros(1, np.intp)
        for _ in range(depth):
            nodes = left[nodes] + (
                matrix.take(offsets + feature[nodes], mode="clip") > threshold[nodes]
            )
        leaf_indices[start : start + _CHUNK_ROWS] = nodes
    return leaf_indices


def group_rows_by_leaf(
    tree: np.ndarray,
    columns: ColumnMajorMatrix,
    rows: np.ndarray,
    is_selected: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each selected leaf of a small tree, in order, with the ``rows`` it contains. Other branches are skipped."""
    left_children = tree["left"].tolist()
    is_internal = ~is_leaf(tree)
    has_selected_leaf = is_selected.tolist()
    for node in np.flatnonzero(is_internal)[::-1].tolist():
        has_selected_leaf[node] = (
            has_selected_leaf[left_children[node]]
            or has_selected_leaf[left_children[node] + 1]
        )
    pending_rows = {0: rows}
    for node in np.flatnonzero(has_selected_leaf).tolist():
        node_rows = pending_rows.pop(node)
        if not is_internal[node]:
            yield node, node_rows
            continue
        goes_right = (
            columns.of(node_rows, tree["feature"][node]) > tree["threshold"][node]
        )
        for child, child_mask in enumerate(
            (~goes_right, goes_right), left_children[node]
        ):
            if has_selected_leaf[child]:
                pending_rows[child] = node_rows.compress(child_mask)


def predict_tree(
    tree: Tree, matrix: Matrix, rows: np.ndarray | None = None
) -> np.ndarray:
    """Return the tree's prediction for each row of the matrix, or only for the given ``rows``."""
    return tree["value"][find_leaf_indices(tree, matrix, rows)].astype(float)


def predict_pruned(
    tree: Tree, matrix: Matrix, limits: Sequence[tuple[int, int]]
) -> np.ndarray:
    """Return the predictions of the tree as if trained with each stricter ``(max_depth, min_split)`` in ``limits``.

    Rows traverse the full tree once; each pair of limits only truncates their decision paths.
    """
    (feature, threshold, left, depth), node_sizes = (
        build_routing_table(tree),
        tree["rows"].copy(),
    )
    predictions = np.empty((len(limits), len(matrix)))
    for start in range(0, len(matrix), _CHUNK_ROWS):
        rows = np.arange(min(_CHUNK_ROWS, len(matrix) - start))
        offsets = (start + rows) * matrix.shape[1]
        paths = np.zeros((depth + 1, len(rows)), np.intp)
        for nodes, children in pairwise(paths):
            np.add(
                left[nodes],
                matrix.take(offsets + feature[nodes]) > threshold[nodes],
                out=children,
            )
        visited_sizes = node_sizes[paths[:-1]]
        path_lengths = {
            min_split: np.count_nonzero(visited_sizes >= min_split, axis=0)
            for min_split in {min_split for _, min_split in limits}
        }
        for output, (max_depth, min_split) in zip(predictions, limits, strict=True):
            output[start + rows] = tree["value"][
                paths[np.minimum(path_lengths[min_split], max_depth), rows]
            ]
    return predictions


def _concat_nodes(*parts: np.ndarray) -> np.ndarray:
    """Concatenate node arrays as raw bytes, which is much faster than copying field by field."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(NODE_DTYPE)
