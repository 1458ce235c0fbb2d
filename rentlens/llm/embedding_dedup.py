"""Find near-duplicate embeddings by exact cosine similarity, using tiled comparisons along the principal axes.

Rotating unit vectors onto their principal axes preserves cosine similarity and concentrates most of each dot product
in the leading dimensions, which are accumulated first. The remaining dimensions contribute at most the product of the
two suffix norms, so a vector is pruned from a tile comparison as soon as none of its pairs can reach the threshold.

Identical vectors are deduplicated first. The distinct vectors are sorted along the first axis and split into blocks,
and each task compares two blocks that are close enough on that axis to contain a match. The search is exact, so its
cost is quadratic in the number of vectors when they are spread uniformly in all directions.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rentlens.functions.sql import literal
from rentlens.llm.components import contract_edges, label_components
from rentlens.operators.batches import to_numpy
from rentlens.operators.frames import aggregate, derive_columns, project
from rentlens.operators.ranking import with_rank
from rentlens.storage import materialize_as_parquet

COSINE_THRESHOLD = 0.9
BLOCK_ROWS = 16_384
TILE_ROWS = 512
# Upper bounds are computed in single precision, so a pair is pruned only if it misses the threshold by this margin.
_COSINE_TOLERANCE = 1e-3
_IS_VALID_EMBEDDING = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
_MATCHES_SCHEMA = pa.schema(
    {"node": pa.int64(), "other": pa.int64(), "partners": pa.int64()}
)


class PrincipalAxes(NamedTuple):
    """Orthonormal axes (as columns) and the fraction of the vectors' energy along each, in descending order."""

    rotation: np.ndarray
    energy: np.ndarray

    def stops(self, threshold: float) -> list[int]:
        """Return the dimension counts at which the upper bound is checked.

        The first is where unrelated pairs fall well below the threshold, and each later one doubles the previous.
        """
        stops = [int(np.searchsorted(np.cumsum(self.energy), 4 * (1 - threshold))) + 1]
        while 2 * stops[-1] < len(self.energy):
            stops.append(2 * stops[-1])
        return stops


class Tile(NamedTuple):
    """A batch of vectors. Each of the ``stages`` holds a slice of rotated dimensions followed by the suffix norm."""

    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    stages: list[np.ndarray]


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows it matches), ``component_id``
    (the minimum id in its connected component) and ``kept`` (whether it has that id).

    Vectors that are null, empty or zero, or that contain a null or non-finite value, match nothing. Vectors of
    different lengths never match each other. Duplicate rows match each other. A row with a null id counts as a match
    but is never kept. Other columns are ignored. Each task holds at most twice ``block_rows`` vectors and emits a
    match count and one edge per vector instead of every matching pair.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    flagged_df = project(
        embeddings,
        "embedding",
        vec_id="bigint(vec_id)",
        is_usable=f"coalesce({_IS_VALID_EMBEDDING}, false)",
    )
    valid_df = flagged_df.where("is_usable")
    distinct_df = aggregate(
        valid_df, ["embedding"], label="min(vec_id)", copies="count(*)"
    )
    distinct_df = materialize_as_parquet(
        derive_columns(
            distinct_df, width="size(embedding)", node="monotonically_increasing_id()"
        )
    )
    matches_df = materialize_as_parquet(
        _compare_blocks(
            distinct_df, _principal_axes(distinct_df), threshold, block_rows
        )
    )

    degrees_df = aggregate(matches_df, ["node"], partners="sum(partners)")
    components_df = label_components(
        distinct_df.select("node", "label").join(degrees_df, "node", "left"), matches_df
    )
    labeled_df = distinct_df.select("node", "embedding", "copies").join(
        components_df, "node"
    )
    clustered_df = project(
        valid_df.join(labeled_df, "embedding"),
        "vec_id",
        n_links="copies - 1 + coalesce(partners, 0)",
        component_id="first_label",
    )
    invalid_df = project(
        flagged_df.where("NOT is_usable"), "vec_id", n_links="0L", component_id="vec_id"
    )
    return derive_columns(
        clustered_df.unionByName(invalid_df),
        kept="coalesce(vec_id = component_id, false)",
    )


def make_tile(
    nodes: np.ndarray,
    copies: np.ndarray,
    vectors: np.ndarray,
    axes: PrincipalAxes,
    threshold: float,
) -> Tile:
    """Build a tile for ``find_similar_pairs``. Vectors whose length differs from that of the axes are not rotated."""
    vectors, norms = _rescale_vectors(vectors)
    unit_vectors = vectors / norms[:, None]
    rotated = (
        unit_vectors @ axes.rotation
        if unit_vectors.shape[1] == len(axes.rotation)
        else unit_vectors
    ).astype(np.float32)
    stops = axes.stops(threshold)
    stages = [
        np.column_stack(
            [rotated[:, start:stop], np.linalg.norm(rotated[:, stop:], axis=1)]
        )
        for start, stop in zip([0, *stops], stops)
    ]
    return Tile(nodes, copies, vectors, norms, stages)


def find_similar_pairs(
    left: Tile, right: Tile, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices of all pairs whose cosine similarity is at least ``threshold``."""
    rows = np.arange(len(left.nodes))
    columns = np.arange(len(right.nodes))
    partial_dots = None
    for left_stage, right_stage in zip(left.stages, right.stages):
        upper_bounds = left_stage[rows] @ right_stage[columns].T
        if partial_dots is not None:
            upper_bounds += partial_dots
        row_mask = upper_bounds.max(axis=1) >= threshold - _COSINE_TOLERANCE
        if not row_mask.any():
            return rows[:0], columns[:0]
        upper_bounds = upper_bounds[row_mask]
        column_mask = upper_bounds.max(axis=0) >= threshold - _COSINE_TOLERANCE
        rows = rows[row_mask]
        columns = columns[column_mask]
        partial_dots = upper_bounds[:, column_mask] - np.outer(
            left_stage[rows, -1], right_stage[columns, -1]
        )
    cosines = (
        left.vectors[rows]
        @ right.vectors[columns].T
        / np.outer(left.norms[rows], right.norms[columns])
    )
    match_rows, match_columns = np.nonzero(cosines >= threshold)
    return rows[match_rows], columns[match_columns]


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors in double precision and their norms, scaled by powers of two so the norms cannot overflow."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _principal_axes(distinct_df: DataFrame) -> PrincipalAxes:
    """Compute the principal axes of the normalized vectors, using only those of the most common length."""
    most_common = (
        distinct_df.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    )
    if most_common is None:
        return PrincipalAxes(np.eye(1), np.ones(1))
    width = most_common["width"]

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((width, width))
        for batch in batches:
            vectors, norms = _rescale_vectors(to_numpy(batch["embedding"]))
            moments += (vectors / norms[:, None] ** 2).T @ vectors
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "moment": moments.ravel()}
        )

    vectors_df = distinct_df.where(F.col("width") == width).select("embedding")
    moments_df = aggregate(
        vectors_df.mapInArrow(compute_second_moments, "cell bigint, moment double"),
        ["cell"],
        moment="sum(moment)",
    )
    energy, rotation = np.linalg.eigh(
        to_numpy(moments_df.toArrow().sort_by("cell")["moment"]).reshape(width, width)
    )
    return PrincipalAxes(
        np.ascontiguousarray(rotation[:, ::-1]), energy[::-1] / energy.sum()
    )


def _assign_blocks(
    distinct_df: DataFrame, axes: PrincipalAxes, block_rows: int
) -> DataFrame:
    """Add each vector's projection onto the first axis (``lead``) and assign it a ``block`` in that sort order."""
    first_axis = axes.rotation[:, 0].tolist()
    with_peak_df = derive_columns(
        distinct_df, peak="double(array_max(transform(embedding, x -> abs(x))))"
    )
    dot_expr = f"aggregate(zip_with(embedding, {literal(first_axis)}, (x, a) -> x / peak * a), 0D, (s, x) -> s + x)"
    norm_expr = "sqrt(aggregate(embedding, 0D, (s, x) -> s + (x / peak) * (x / peak)))"
    projected_df = derive_columns(
        with_peak_df,
        lead=f"IF(width = {len(first_axis)}, {dot_expr} / {norm_expr}, 0D)",
    )
    ranked_df = with_rank(
        projected_df.select("node", "embedding", "copies", "width", "lead"),
        ["width"],
        ["lead", "node"],
    )
    return derive_columns(
        ranked_df,
        block=f"(rank - 1) DIV {block_rows}",
        last_block=f"(group_rows - 1) DIV {block_rows}",
    )


def _compare_blocks(
    distinct_df: DataFrame, axes: PrincipalAxes, threshold: float, block_rows: int
) -> DataFrame:
    """Compare candidate block pairs and return one row per block pair and matched ``node``.

    ``partners`` is the node's match count within the block pair, and ``other`` is a node in its connected component.
    """
    broadcast_axes = distinct_df.sparkSession.sparkContext.broadcast(tuple(axes))
    blocks_df = _assign_blocks(distinct_df, axes, block_rows)
    ranges_df = aggregate(
        blocks_df,
        ["width", "block"],
        low="min(lead)",
        high="max(lead)",
        last_block="max(last_block)",
    )
    # Matching unit vectors are at most this far apart, and so are their projections onto any axis.
    max_distance = math.sqrt(2 - 2 * threshold) + _COSINE_TOLERANCE
    partner_ranges_df = project(
        ranges_df, "width", partner="block", partner_low="low", partner_high="high"
    )
    block_pairs_df = derive_columns(
        ranges_df, partner="explode(sequence(0, last_block))"
    ).join(partner_ranges_df, ["width", "partner"])
    block_pairs_df = block_pairs_df.where(
        f"greatest(partner_low - high, low - partner_high) <= {max_distance}"
    )

    def build_tiles(table: pa.Table, block: pa.Scalar) -> list[Tile]:
        block_table = (
            table.filter(pc.equal(table["block"], block))
            .select(["node", "copies", "embedding"])
            .combine_chunks()
        )
        local_axes = PrincipalAxes(*broadcast_axes.value)
        return [
            make_tile(*map(to_numpy, batch.columns), local_axes, threshold)
            for batch in block_table.to_batches(TILE_ROWS)
        ]

    def compare_block_pair(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, lower, upper = key
        left = build_tiles(table, lower)
        return _compare_tiles(
            left, left if lower == upper else build_tiles(table, upper), threshold
        )

    replicated_df = project(
        blocks_df.join(
            block_pairs_df.select("width", "block", "partner"), ["width", "block"]
        ),
        "width",
        "block",
        "node",
        "copies",
        "embedding",
        lower="least(block, partner)",
        upper="greatest(block, partner)",
    )
    return replicated_df.groupBy("width", "lower", "upper").applyInArrow(
        compare_block_pair, from_arrow_schema(_MATCHES_SCHEMA)
    )


def _compare_tiles(left: list[Tile], right: list[Tile], threshold: float) -> pa.Table:
    nodes = np.unique(np.concatenate([tile.nodes for tile in (*left, *right)]))
    match_counts = np.zeros(len(nodes), np.int64)
    forest = np.empty((2, 0), np.int64)
    for index, left_tile in enumerate(left):
        edges = [forest]
        for right_tile in right[index:] if left is right else right:
            rows, columns = find_similar_pairs(left_tile, right_tile, threshold)
            if left_tile is right_tile:
                rows, columns = rows[rows < columns], columns[rows < columns]
            if len(rows):
                endpoints = (
                    np.searchsorted(nodes, left_tile.nodes)[rows],
                    np.searchsorted(nodes, right_tile.nodes)[columns],
                )
                np.add.at(match_counts, endpoints[0], right_tile.copies[columns])
                np.add.at(match_counts, endpoints[1], left_tile.copies[rows])
                edges.append(np.stack(contract_edges(*endpoints)))
        forest = np.stack(contract_edges(*np.hstack(edges)))
    parents = nodes.copy()
    parents[forest[0]] = nodes[forest[1]]
    return pa.table([nodes, parents, match_counts], schema=_MATCHES_SCHEMA).filter(
        match_counts > 0
    )
