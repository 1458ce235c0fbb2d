"""Tests for radius neighbor counts in densely built areas."""

import numpy as np
import pyarrow as pa
import pytest

from rentlens.features.geospatial import NeighborCounts
from rentlens.operators import neighbors, tiles
from rentlens.operators.frames import derive_columns, project
from tests.helpers import to_pandas


def brute_force_neighbor_counts(centers, radii, points, weights):
    squared_distances = sum(
        np.square(center_coords[:, None] - point_coords)
        for center_coords, point_coords in zip(centers, points, strict=True)
    )
    return (squared_distances < np.square(radii)[:, None]) @ weights


def test_radius_query_in_dense_area_fans_out_to_few_tiles(spark):
    city_df = derive_columns(
        spark.range(170_000, numPartitions=4),
        latitude="42 + rand(1) / 5",
        longitude="-71 + rand(2) / 4",
    )
    sites = NeighborCounts.learn(city_df).sites
    central_df = sites.points.where(
        "abs(latitude - 42.1) < 0.005 AND abs(longitude + 70.875) < 0.005"
    )
    probes_df = project(central_df, "x", "y", "z", region=tiles.root_region())
    assert (
        sites.cover(probes_df, "5").where("region IS NOT NULL").count()
        < 40 * probes_df.count()
    )


def test_counts_stay_exact_when_tile_capacity_scales_up(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_POINTS", 40)
    monkeypatch.setattr(tiles, "PROBES_PER_GROUP", 40)
    monkeypatch.setattr(neighbors, "POINTS_PER_TILE_SCALE", 300)
    coords = np.random.default_rng(3).normal(size=(2, 1500))
    weights = 1 + np.arange(1500) % 3
    points_df = spark.createDataFrame(
        pa.table(
            {"id": np.arange(1500), "x": coords[0], "y": coords[1], "weight": weights}
        )
    )
    counts_df = neighbors.sum_weights_within_radii(
        neighbors.build_radius_tiling(points_df, "xy"),
        points_df.drop("weight"),
        ["id"],
        {"n": 0.7},
    )
    assert (
        to_pandas(counts_df, "id")["n"].tolist()
        == brute_force_neighbor_counts(
            coords, np.full(1500, 0.7), coords, weights
        ).tolist()
    )


@pytest.mark.parametrize(
    "spreads", [(4,), (4, 0), (0, 0), (4, 4), (4, 3, 0.01), (2, 2, 2), (3, 0, 2, 1)]
)
@pytest.mark.parametrize("count", [1, 3000])
@pytest.mark.parametrize("decimals", [0, 9])
def test_tile_counts_match_brute_force_including_boundary_points(
    spreads, count, decimals
):
    rng = np.random.default_rng(4)
    points = rng.normal(3959, spreads, (count, len(spreads))).T.round(decimals)
    centers = rng.normal(3959, 3, (len(spreads), 200)).round(decimals)
    args = centers, rng.choice([0.0, 1.0, 5.0], 200), points, rng.integers(1, 9, count)
    np.testing.assert_array_equal(
        neighbors._sum_weights_in_circles(*args), brute_force_neighbor_counts(*args)
    )
