"""Label histograms and split finding for tree nodes.

Histograms are additive over rows, so each partition builds a partial histogram and Spark merges them.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from rentlens.features.vectors import ColumnMajorMatrix, Matrix, gather_feature_values
from rentlens.models.binning import Bins

# Rows go to the right child if their bin code for ``feature`` exceeds ``code``. A gain of 0 means no split.
SPLIT_DTYPE = np.dtype(
    [
        ("node", "<i8"),
        ("rows", "<f8"),
        ("value", "<f8"),
        ("gain", "<f8"),
        ("feature", "<i8"),
        ("code", "<i8"),
        ("child_rows", "<f8", 2),
        ("child_values", "<f8", 2),
    ]
)
# Added to each row's integer weight so that one exact sum encodes both the row count and the total weight.
_ROW_COUNT_MULTIPLIER = 2.0**28
# A small node's row count, weight and label sum are packed into one integer, low bits first. Any 1,000 sampled rows fit.
_ROW_BITS, _WEIGHT_BITS = 11, 14
_CODE_BITS = 8
_CHUNK_ROWS = 2048


class Histogram(NamedTuple):
    """Sparse histogram of row counts, weights and weighted label sums, with sorted ``keys`` of node * cells + cell."""

    keys: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    sums: np.ndarray


def aggregate_histogram(
    keys: np.ndarray, row_counts: np.ndarray, weights: np.ndarray, sums: np.ndarray
) -> Histogram:
    """Sum the entries by key and drop keys with a row count of zero."""
    return Histogram(*_sum_by_key(keys, row_counts, weights, sums))


def build_node_histogram(
    codes: ColumnMajorMatrix,
    bins: Bins,
    node: int,
    features: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray,
    sums: np.ndarray,
) -> Histogram:
    """Build the histogram of one large node, loading one feature at a time. ``features`` must be sorted ascending."""
    features = features[bins.sizes[features] > 0]
    sizes = np.append(1, bins.sizes[features])
    ends = np.cumsum(sizes)
    # Pack the statistics as complex numbers so that one addition updates both the count and the label sum.
    row_stats = (
        np.column_stack([weights + _ROW_COUNT_MULTIPLIER, sums]).view(complex).ravel()
    )
    totals = np.zeros(ends[-1], complex)
    # Code 0 spills into the preceding feature's last counter, so iterate in reverse and reset that counter first.
    for feature, size, end in np.column_stack([features, sizes[1:], ends[1:]])[
        ::-1
    ].tolist():
        values, totals[end - 1] = codes.of(rows, feature), 0
        if size == 1:
            totals[end - 1] = np.add.reduce(row_stats.compress(values > 0))
        else:
            np.add.at(totals[end - size - 1 : end], values.astype(np.intp), row_stats)
    totals[0] = row_stats.sum()
    cells = np.arange(len(totals)) + np.repeat(
        np.append(0, bins.first_cell[features] + 1) - ends + sizes, sizes
    )
    nonempty = np.flatnonzero(totals.real > 0)
    return _unpack_histogram(
        node * bins.cells + cells[nonempty],
        totals.real[nonempty],
        totals.imag[nonempty],
    )


def build_node_histograms(
    codes: Matrix,
    bins: Bins,
    nodes: np.ndarray,
    features: np.ndarray,
    node_sizes: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray,
    sums: np.ndarray,
) -> Histogram:
    """Build histograms for several large nodes, each with a sorted row of ``features`` and a contiguous slice of ``rows``.

    Counters are allocated only for the candidate features. Binary features are aggregated in one matrix product.
    """
    sizes = np.pad(bins.sizes[features], ((0, 0), (1, 0))) + 1
    offsets = np.cumsum(sizes).reshape(sizes.shape) - sizes
    row_ends = np.cumsum(node_sizes)
    stat_pairs = np.column_stack([weights + _ROW_COUNT_MULTIPLIER, sums])
    totals = np.zeros(sizes.sum(), complex)
    row_stats = stat_pairs.view(complex).ravel()
    totals[offsets[:, 0]] = np.add.reduceat(row_stats, row_ends - node_sizes)
    for node_features, offset, size, row_start, row_end in zip(
        features,
        offsets[:, 1:],
        sizes[:, 1:],
        row_ends - node_sizes,
        row_ends,
        strict=True,
    ):
        non_constant = np.concatenate(
            [node_features[size == 2], node_features[size > 2]]
        )
        binary_indices = offset[size == 2] + 1
        multi_bin_offsets = offset[size > 2, None]
        for chunk_start in range(row_start, row_end, _CHUNK_ROWS):
            chunk = slice(chunk_start, min(chunk_start + _CHUNK_ROWS, row_end))
            values = gather_feature_values(codes, rows[chunk], non_constant)
            totals[binary_indices] += (
                (values[: len(binary_indices)].astype(float) @ stat_pairs[chunk])
                .view(complex)
                .ravel()
            )
            for bin_indices in values[len(binary_indices) :] + multi_bin_offsets:
                np.add.at(totals, bin_indices, row_stats[chunk])
    totals[offsets[:, 1:]] = 0
    bin_indices = np.flatnonzero(totals.real > 0)
    base_keys = nodes[:, None] * bins.cells + np.pad(
        bins.first_cell[features], ((0, 0), (1, 0))
    )
    nonempty_counts = np.diff(
        np.searchsorted(bin_indices, offsets.ravel()), append=len(bin_indices)
    )
    keys = bin_indices + np.repeat((base_keys - offsets).ravel(), nonempty_counts)
    return _unpack_histogram(keys, totals.real[bin_indices], totals.imag[bin_indices])


def split_small_nodes(
    codes: Matrix,
    label_step: float,
    min_leaf: int,
    nodes: np.ndarray,
    features: np.ndarray,
    node_sizes: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray,
    sums: np.ndarray,
) -> np.ndarray:
    """Find the best splits for nodes too small for a histogram, with inputs laid out as in ``build_node_histograms``.

    The non-zero codes are sorted instead, and one cumulative sum gives both sides of every candidate split. ``sums``
    must be multiples of ``label_step``.
    """
    num_features = features.shape[1]
    index_bits = len(rows).bit_length()
    row_positions = np.arange(len(rows))
    row_stats = (
        (sums / label_step).astype(np.int64) << _WEIGHT_BITS | weights.astype(np.int64)
    ) << _ROW_BITS | 1
    flat_indices = features.repeat(node_sizes, axis=0)
    flat_indices += (rows * codes.shape[1])[:, None]
    values = codes.take(flat_indices.ravel(), mode="clip")
    nonzero = np.flatnonzero(values > 0)
    # Each sort key packs a (node, feature) pair ID, a code and a row. Each node starts with a sentinel of code 0.
    sentinels = np.arange(len(nodes)) * num_features << _CODE_BITS + index_bits
    key_offsets = (
        sentinels.repeat(node_sizes)
        - (row_positions * num_features << _CODE_BITS + index_bits)
        + row_positions
    )
    sort_keys = np.append(
        ((nonzero << _CODE_BITS | values[nonzero]) << index_bits)
        + key_offsets[nonzero // num_features],
        sentinels,
    )
    sort_keys.sort()
    prefix_sums = np.cumsum(row_stats[sort_keys & (1 << index_bits) - 1])
    ends = _run_ends(np.right_shift(sort_keys, index_bits, out=sort_keys))
    candidates = sort_keys[ends]
    prefix_sums = prefix_sums[ends]
    pair_ids = candidates >> _CODE_BITS
    split_codes = candidates & (1 << _CODE_BITS) - 1
    node_starts = np.flatnonzero(split_codes == 0)
    pair_ends = _run_ends(pair_ids)
    pair_end_sums = np.empty(features.size, np.int64)
    pair_end_sums[pair_ids[pair_ends]] = prefix_sums[pair_ends]
    # The cumulative sum may overflow, but its differences remain exact.
    right_stats, totals = pair_end_sums[pair_ids], np.add.reduceat(
        row_stats, np.cumsum(node_sizes) - node_sizes
    )
    right_stats[1:] -= prefix_sums[:-1]

    scores = np.zeros(len(pair_ids))
    is_valid = split_codes > 0
    for child_stats in (totals[pair_ids // num_features] - right_stats, right_stats):
        count, weight, total = _unpack_totals(child_stats)
        scores += np.square(total.astype(float)) / np.maximum(weight, 1)
        is_valid &= count >= max(min_leaf, 1)
    best = _segment_argmax(np.multiply(scores, is_valid, out=scores), node_starts)
    max_left_code = np.where(
        pair_ids[best - 1] == pair_ids[best], split_codes[best - 1], 0
    )
    parent_stats, right_stats = (
        (count, weight, total * label_step)
        for count, weight, total in map(_unpack_totals, (totals, right_stats[best]))
    )
    return _build_splits(
        nodes,
        parent_stats,
        right_stats,
        scores[best] * label_step * label_step,
        features.take(pair_ids[best]),
        max_left_code,
        split_codes[best],
    )


def concat_histograms(histograms: Iterable[Sequence[np.ndarray]]) -> Histogram:
    """Concatenate histograms without merging duplicate keys."""
    return Histogram(*map(np.concatenate, zip(*histograms, strict=True)))


def serialize_histogram(histogram: Histogram) -> tuple[np.ndarray, ...]:
    """Convert a histogram with integer weights to plain arrays of the smallest dtypes, for shuffling."""
    downcast = (
        values.astype(np.min_scalar_type(int(values.max(initial=0))))
        for values in histogram[:-1]
    )
    return *downcast, histogram.sums


def deserialize_histogram(arrays: Sequence[np.ndarray]) -> Histogram:
    """Restore a histogram from the output of ``serialize_histogram``."""
    keys, row_counts, weights, sums = arrays
    return Histogram(
        keys.astype(np.int64), row_counts.astype(float), weights.astype(float), sums
    )


def add_wired(
    ours: Sequence[np.ndarray], theirs: Sequence[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Merge two serialized histograms and return the serialized sum."""
    return serialize_histogram(
        aggregate_histogram(*deserialize_histogram(concat_histograms([ours, theirs])))
    )


def find_best_splits(
    histogram: Histogram,
    bins: Bins,
    min_leaf: int,
    l1: float = 0,
    l2: float = 0,
    feature_mask: np.ndarray | None = None,
) -> np.ndarray:
    """Return each node's value and the split that most reduces the regularized squared error.

    Every non-empty cell is a candidate split that sends its code and the feature's higher codes to the right.
    If given, ``feature_mask`` restricts which features are considered.
    """
    if not len(histogram.keys):
        return np.zeros(0, SPLIT_DTYPE)

    nodes = histogram.keys // bins.cells
    cells = histogram.keys - nodes * bins.cells
    features = bins.cell_feature[cells]
    node_starts = np.flatnonzero(cells == 0)
    feature_ends = _run_ends(features)
    left_rows, right_rows = _left_right_totals(
        histogram.rows, node_starts, feature_ends
    )
    left_weights, right_weights = _left_right_totals(
        histogram.weights, node_starts, feature_ends
    )
    left_sums, right_sums = _left_right_totals(
        histogram.sums, node_starts, feature_ends
    )

    is_valid = (cells > 0) & (left_rows >= min_leaf) & (right_rows >= min_leaf)
    if feature_mask is not None:
        is_valid &= feature_mask[features]
    with np.errstate(divide="ignore", invalid="ignore"):
        scores = _leaf_gain(left_weights, left_sums, l1, l2) + _leaf_gain(
            right_weights, right_sums, l1, l2
        )
    scores = np.where(is_valid, scores, 0)
    best = _segment_argmax(scores, node_starts)

    cell_offsets = bins.first_cell[features[best]]
    max_left_code = np.where(
        features[best - 1] == features[best], cells[best - 1] - cell_offsets, 0
    )
    parent_stats = [values[node_starts] for values in histogram[1:]]
    right_stats = [values[best] for values in (right_rows, right_weights, right_sums)]
    return _build_splits(
        nodes[node_starts],
        parent_stats,
        right_stats,
        scores[best],
        features[best],
        max_left_code,
        cells[best] - cell_offsets,
        l1,
        l2,
    )


def _build_splits(
    nodes: np.ndarray,
    parent_stats: Sequence[np.ndarray],
    right_stats: Sequence[np.ndarray],
    scores: np.ndarray,
    features: np.ndarray,
    max_left_code: np.ndarray,
    min_right_code: np.ndarray,
    l1: float = 0,
    l2: float = 0,
) -> np.ndarray:
    """Build ``SPLIT_DTYPE`` records from the row counts, weights and label sums of the parents and right children."""
    (row_counts, weights, sums), splits = parent_stats, np.zeros(
        len(nodes), SPLIT_DTYPE
    )
    parent_scores = _leaf_gain(weights, sums, l1, l2)
    splits["node"], splits["rows"], splits["feature"] = nodes, row_counts, features
    splits["value"] = _soft_threshold(sums, l1) / (weights + l2)
    splits["gain"] = np.where(
        scores > parent_scores * (1 + 1e-12), scores - parent_scores, 0
    )
    # The threshold is the midpoint between the highest code on the left and the lowest on the right.
    splits["code"] = (max_left_code + min_right_code - 1) // 2
    splits["child_rows"], child_weights, child_sums = (
        np.column_stack([parent - right, right])
        for parent, right in zip(parent_stats, right_stats, strict=True)
    )
    splits["child_values"] = _soft_threshold(child_sums, l1) / (
        child_weights.clip(1) + l2
    )
    return splits


def _soft_threshold(total: np.ndarray, l1: float) -> np.ndarray:
    return total - np.clip(total, -l1, l1) if l1 else total


def _leaf_gain(
    weight: np.ndarray, total: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    """Return the reduction in squared error from a leaf's prediction."""
    return np.square(_soft_threshold(total, l1)) / (weight + l2)


def _unpack_totals(amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack the row count, weight and label sum from each bit-packed integer."""
    high_bits = amounts >> _ROW_BITS
    return (
        amounts & (1 << _ROW_BITS) - 1,
        high_bits & (1 << _WEIGHT_BITS) - 1,
        high_bits >> _WEIGHT_BITS,
    )


def _sum_by_key(keys: np.ndarray, *amounts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sum each of ``amounts`` by key. Return the sorted keys and their totals where the first total is positive."""
    if not len(keys):
        return keys, *amounts
    if keys.max() < 4 * len(keys):
        totals = [np.bincount(keys, values) for values in amounts]
        nonempty = np.flatnonzero(totals[0] > 0)
        return nonempty, *(values[nonempty] for values in totals)

    # Sparse keys are sorted instead. Packing each key's index into its low bits is faster than an argsort.
    index_bits = len(keys).bit_length()
    packed = np.sort(
        keys.astype(np.int64, copy=False) << index_bits | np.arange(len(keys))
    )
    order, keys = packed & ((1 << index_bits) - 1), packed >> index_bits
    ends = _run_ends(keys)
    group_ids = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
    totals = [np.bincount(group_ids, values[order]) for values in amounts]
    return tuple(values[totals[0] > 0] for values in (keys[ends], *totals))


def _unpack_histogram(
    keys: np.ndarray, packed_counts: np.ndarray, sums: np.ndarray
) -> Histogram:
    row_counts = np.floor(packed_counts / _ROW_COUNT_MULTIPLIER)
    return Histogram(
        keys, row_counts, packed_counts - row_counts * _ROW_COUNT_MULTIPLIER, sums
    )


def _run_ends(values: np.ndarray) -> np.ndarray:
    """Return the last index of each run of equal values."""
    return np.flatnonzero(np.append(values[1:] != values[:-1], True))


def _left_right_totals(
    values: np.ndarray, node_starts: np.ndarray, feature_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right totals for each candidate split. ``node_starts`` indexes the per-node totals."""
    prefix_sums = np.cumsum(values)
    right = np.repeat(prefix_sums[feature_ends], np.diff(feature_ends, prepend=-1))
    right -= prefix_sums
    right += values
    left = np.repeat(values[node_starts], np.diff(node_starts, append=len(values)))
    left -= right
    return left, right


def _segment_argmax(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each segment delimited by ``starts``."""
    maxima = np.repeat(
        np.maximum.reduceat(values, starts), np.diff(starts, append=len(values))
    )
    max_indices = np.flatnonzero(values == maxima)
    return max_indices[np.searchsorted(max_indices, starts)]
