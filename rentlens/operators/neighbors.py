"""Exact radius counts and k-nearest-neighbor joins over a spatial tiling."""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentlens.functions.sql import literal
from rentlens.operators.batches import expand_ranges, to_numpy
from rentlens.operators.frames import aggregate, derive_columns, project
from rentlens.operators.partitions import choose_task_count
from rentlens.operators.ranking import top_per_group
from rentlens.operators.tiles import TILE_POINTS, Tiling, root_region
from rentlens.storage import materialize_as_parquet

# Approximate maximum number of (probe, neighbor) pairs that one task produces or ranks.
MOST_TASK_PAIRS = 2_000_000
# Probes per batch, small enough for the distance matrix to fit in the CPU cache.
_PROBE_STEP = 32
# For radius counts, tile capacity grows by one default tile size per this many points, up to MAX_TILE_SCALE.
POINTS_PER_TILE_SCALE = 32_768
MAX_TILE_SCALE = 64
# Approximate batch size for (circle, strip) and (circle, point) pairs within a tile.
_PAIRS_AT_ONCE = 1 << 13


def build_radius_tiling(points: DataFrame, axes: Sequence[str]) -> Tiling:
    """Build a tiling for ``sum_weights_within_radii``.

    Each circle is shuffled to every tile on its boundary, and denser points produce smaller tiles. Tile capacity
    therefore scales with the point count to limit shuffle volume.
    """
    points = materialize_as_parquet(points)
    return Tiling.build(
        points,
        axes,
        scale=min(1 + points.count() // POINTS_PER_TILE_SCALE, MAX_TILE_SCALE),
    )


def sum_weights_within_radii(
    tiling: Tiling, probes: DataFrame, keys: Sequence[str], radii: Mapping[str, float]
) -> DataFrame:
    """For each probe, sum the weights of the points strictly within each named radius.

    ``probes`` must have unique ``keys`` and the tiling's axis columns. Probes with no nearby points may be omitted.
    """
    axes = list(tiling.axes)
    circle_keys = [*keys, "radius"]

    def sum_weights_in_tile(circles: pa.Table, points: pa.Table) -> pa.Table:
        centers, coords = (
            np.stack([to_numpy(table[axis]) for axis in axes])
            for table in (circles, points)
        )
        weight_sums = _sum_weights_in_circles(
            centers, to_numpy(circles["radius"]), coords, to_numpy(points["weight"])
        )
        return circles.select(circle_keys).append_column(
            "enclosed", pa.array(weight_sums)
        )

    circles = derive_columns(
        probes, region=root_region(), radius=f"explode({literal(list(radii.values()))})"
    )
    coverage = tiling.cover(circles, "radius")
    interior = project(
        coverage.filter("enclosed IS NOT NULL"), *circle_keys, "enclosed"
    )
    boundary = tiling.compare(
        coverage.filter("region IS NOT NULL").drop("enclosed"),
        sum_weights_in_tile,
        interior.schema,
    )
    sum_exprs = {
        name: f"sum(IF(radius = {literal(radius)}, enclosed, 0))"
        for name, radius in radii.items()
    }
    return aggregate(interior.union(boundary), keys, **sum_exprs)


def nearest_neighbors(
    probes: DataFrame, points: DataFrame, group: str, axes: Sequence[str], count: int
) -> DataFrame:
    """Return the ``count`` nearest points in the same ``group`` for each ``probe_id``, with ``distance`` and ``rank``.

    The result is exact, with ties broken by lowest ``point_id``. One nearby tile gives an upper bound on each
    probe's search radius; only tiles within that radius are then searched. Null groups match nothing.
    """
    if count >= TILE_POINTS:
        raise ValueError(f"Ask for fewer neighbors than a tile holds ({TILE_POINTS}).")
    axes = list(axes)

    def compute_search_radii(tile_probes: pa.Table, tile_points: pa.Table) -> pa.Table:
        search_radii = np.full(len(tile_probes), np.inf)
        for batch, sq_distances in _squared_distances(tile_probes, tile_points, axes):
            search_radii[batch] = np.sqrt(_kth_smallest(sq_distances, count))
        return tile_probes.select(["probe_id", "root", *axes]).append_column(
            "reach", pa.array(search_radii)
        )

    def find_nearest_in_tile(tile_probes: pa.Table, tile_points: pa.Table) -> pa.Table:
        probe_ids = to_numpy(tile_probes["probe_id"])
        point_ids = to_numpy(tile_points["point_id"])
        search_radii = to_numpy(tile_probes["reach"])
        matches = [(probe_ids[:0], point_ids[:0], np.zeros(0))]
        for batch, sq_distances in _squared_distances(tile_probes, tile_points, axes):
            distances = np.sqrt(sq_distances, out=sq_distances)
            max_distances = np.minimum(
                search_radii[batch], _kth_smallest(distances, count)
            )
            probe_idx, point_idx = np.nonzero(distances <= max_distances[:, None])
            matches.append(
                (
                    probe_ids[batch][probe_idx],
                    point_ids[point_idx],
                    distances[probe_idx, point_idx],
                )
            )
        columns = [np.concatenate(parts) for parts in zip(*matches, strict=True)]
        return pa.table(columns, ["probe_id", "point_id", "distance"])

    # Among points with identical coordinates, only the lowest ids can appear in any probe's top k.
    candidates = top_per_group(
        points.filter(f"{group} IS NOT NULL"), [group, *axes], ["point_id"], count
    )
    tiling = Tiling.build(
        project(candidates, "point_id", group, *axes, weight="1L"), axes, group
    )
    root_probes = project(
        derive_columns(probes.filter(f"{group} IS NOT NULL"), root=root_region(group)),
        "probe_id",
        "root",
        *axes,
    )
    bounded_probes = derive_columns(root_probes, reach="double('inf')")
    if tiling.levels:
        initial_tiles = tiling.home_tiles(
            derive_columns(root_probes, region="root"), "probe_id", count
        )
        bounded_probes = tiling.compare(
            initial_tiles, compute_search_radii, bounded_probes.schema
        )
    probe_tiles = tiling.tiles_in_reach(
        bounded_probes.withColumnRenamed("root", "region"), "reach"
    )
    num_tasks = choose_task_count(
        probe_tiles.sparkSession, probe_tiles.count() * count, 1, MOST_TASK_PAIRS
    )
    pairs = tiling.compare(
        probe_tiles,
        find_nearest_in_tile,
        "probe_id bigint, point_id bigint, distance double",
        num_tasks,
    )
    return top_per_group(
        pairs.repartition(num_tasks, "probe_id"),
        ["probe_id"],
        ["distance", "point_id"],
        count,
    )


def _sum_weights_in_circles(
    centers: np.ndarray, radii: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum the weights of the points strictly inside each circle. ``centers`` and ``points`` have one row per axis.

    Points are binned into a grid on their best-fit plane (PCA). In each grid strip, a prefix sum gives the weight
    of the cells fully inside a circle, so exact distances are computed only for points in boundary cells.
    """
    totals = np.zeros(len(radii), np.int64)
    if not (len(weights) and len(radii)):
        return totals
    centroid = points.mean(axis=1, keepdims=True)
    principal_axes = np.linalg.eigh(
        (points - centroid) @ (points - centroid).T
    ).eigenvectors.T[::-1]
    pca_points, pca_centers = (
        np.pad(principal_axes @ (coords - centroid), ((0, 1), (0, 0)))
        for coords in (points, centers)
    )
    # The tolerance sends any point that rounding could misclassify to the exact distance check.
    tolerance = 1e-9 * max(np.abs(points).max(), np.abs(centers).max(), radii.max(), 1)
    max_residual = np.linalg.norm(pca_points[2:], axis=0).max()
    center_residuals = np.linalg.norm(pca_centers[2:], axis=0)
    inner_sq_radii = np.square((radii - tolerance).clip(0)) - np.square(
        center_residuals + max_residual
    )
    outer_sq_radii = np.square(radii + tolerance) - np.square(
        (center_residuals - max_residual).clip(0)
    )

    num_strips = 2 * math.isqrt(len(weights))
    num_cols = 4 * num_strips
    origin = pca_points[:2].min(axis=1, keepdims=True)
    cell_size = (np.ptp(pca_points[:2], axis=1) + tolerance) / (num_cols, num_strips)
    grid_x, grid_y = ((pca_points[:2] - origin) / cell_size[:, None]).astype(np.intp)
    cell_ids = grid_y * num_cols + grid_x
    order = np.argsort(cell_ids)
    cell_offsets = np.append(
        0, np.cumsum(np.bincount(cell_ids, minlength=num_strips * num_cols))
    )
    points, weights = points.take(order, axis=1), weights[order]
    prefix_sums, (grid_x, grid_y) = (
        np.append(0, np.cumsum(weights)),
        (pca_centers[:2] - origin) / cell_size[:, None],
    )

    y_radii = np.sqrt(outer_sq_radii.clip(0)) / cell_size[1]
    strip_starts, strip_stops = (
        (grid_y + shift).clip(0, num_strips).astype(np.intp)
        for shift in (-y_radii, y_radii + 1)
    )
    for circle_idx, strip_idx in expand_ranges(
        strip_starts, strip_stops, _PAIRS_AT_ONCE
    ):
        dy, center_x = np.abs(strip_idx + 0.5 - grid_y[circle_idx]), grid_x[circle_idx]
        outer_half_width, inner_half_width = (
            np.sqrt((sq_radii[circle_idx] - np.square(distance * cell_size[1])).clip(0))
            / cell_size[0]
            for sq_radii, distance in (
                (outer_sq_radii, (dy - 0.5).clip(0)),
                (inner_sq_radii, dy + 0.5),
            )
        )
        outer_start, inner_start, inner_stop, outer_stop = (
            cell_offsets[
                strip_idx * num_cols
                + (center_x + shift).clip(0, num_cols).astype(np.intp)
            ]
            for shift in (
                -outer_half_width,
                1 - inner_half_width,
                inner_half_width,
                outer_half_width + 1,
            )
        )
        inner_stop = np.maximum(inner_start, inner_stop)
        strip_sums, boundaries = prefix_sums[inner_stop] - prefix_sums[inner_start], (
            (outer_start, inner_start),
            (inner_stop, outer_stop),
        )
        for range_idx, point_idx in (
            pairs
            for boundary in boundaries
            for pairs in expand_ranges(*boundary, _PAIRS_AT_ONCE)
        ):
            center_idx = circle_idx[range_idx]
            sq_distances = sum(
                np.square(c[center_idx] - p[point_idx])
                for c, p in zip(centers, points, strict=True)
            )
            np.add.at(
                strip_sums,
                range_idx,
                weights[point_idx] * (sq_distances < np.square(radii[center_idx])),
            )
        np.add.at(totals, circle_idx, strip_sums)
    return totals


def _squared_distances(
    probes: pa.Table, points: pa.Table, axes: Sequence[str]
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice and squared Euclidean distance matrix of each probe batch, with one column per point."""
    coordinates = [
        (to_numpy(probes[axis])[:, None], to_numpy(points[axis])) for axis in axes
    ]
    for start in range(0, len(probes), _PROBE_STEP):
        batch = slice(start, min(start + _PROBE_STEP, len(probes)))
        sq_distances = np.zeros((batch.stop - start, len(points)))
        for probe_coords, point_coords in coordinates:
            deltas = probe_coords[batch] - point_coords
            sq_distances += np.square(deltas, out=deltas)
        yield batch, sq_distances


def _kth_smallest(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the k-th smallest value of each row, or infinity if the matrix has fewer than ``k`` columns."""
    if matrix.shape[1] < k:
        return np.full(len(matrix), np.inf)
    return np.partition(matrix, k - 1)[:, k - 1]
