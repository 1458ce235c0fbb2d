"""Tests that radius counts and nearest neighbors match brute force on multi-level tilings of edge-case points."""

import numpy as np
import pyarrow as pa
import pytest

from rentlens.features.geospatial import NeighborCounts
from rentlens.operators import tiles
from rentlens.operators.frames import aggregate, project, totals
from rentlens.operators.neighbors import nearest_neighbors
from rentlens.serving.comparables import find_portfolio_comparables
from tests.helpers import column, make_input_df, to_pandas


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(tiles, "TILE_POINTS", 40)
    monkeypatch.setattr(tiles, "SLABS", 8)
    monkeypatch.setattr(tiles, "PROBES_PER_GROUP", 200)


def test_neighbor_counts_equal_brute_force(spark, small_tiles):
    rng = np.random.default_rng(2)
    coordinates = np.vstack(
        [
            rng.normal([42, -71], 0.004, (300, 2)),
            rng.normal([42, -71], 0.08, (300, 2)),
            np.tile([42.001, -71.001], (300, 1)),
            np.column_stack(
                [rng.normal(-17, 0.03, 80), (rng.normal(0, 0.05, 80) % 360) - 180]
            ),
            np.column_stack([rng.uniform(89.93, 90, 80), rng.uniform(-180, 180, 80)]),
            [[0, 0], [0, 0], [-0.0, 0.001]],
        ]
    )
    invalid_rows = [
        {"latitude": 42.0},
        {"latitude": 91.0, "longitude": 0.0},
        {"latitude": 42.0, "longitude": 289.0},
        {},
    ]
    records_df = make_input_df(
        spark,
        "property_records",
        [{"latitude": a, "longitude": b} for a, b in coordinates.tolist()]
        + invalid_rows,
    )
    step = NeighborCounts.learn(records_df)
    result = to_pandas(step.apply(records_df), "property_id")

    lat, lon = np.radians(coordinates).T[:, :, None]
    haversine = (
        np.sin((lat - lat.T) / 2) ** 2
        + np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    )
    miles = 2 * 3959 * np.arcsin(np.sqrt(haversine))
    for radius in (1, 5):
        assert result[f"properties_within_{radius}mi"].tolist() == [
            *((miles < radius).sum(axis=1) - 1),
            0,
            0,
            0,
            0,
        ]
    assert step.sites.levels >= 2
    assert (
        totals(aggregate(step.sites.points, ["region"], n="count(*)"), most="max(n)")[
            "most"
        ]
        <= 40
    )


def test_neighbor_counts_for_new_rows_include_colocated_buildings(spark):
    stored_df = make_input_df(
        spark, "property_records", [{"latitude": 10.0, "longitude": 10.0}] * 2
    )
    new_df = make_input_df(
        spark,
        "property_records",
        [{"latitude": 10.0, "longitude": lon} for lon in (10.0, 10.05, 20.0)],
    )
    counts_df = NeighborCounts.learn(stored_df).for_new_rows().apply(new_df)
    assert column(counts_df, "properties_within_1mi") == [2, 0, 0]
    assert column(counts_df, "properties_within_5mi") == [2, 2, 0]


def test_nearest_neighbors_equal_brute_force(spark, small_tiles):
    rng = np.random.default_rng(3)
    points = np.vstack(
        [
            rng.normal(size=(400, 2)),
            np.zeros((300, 2)),
            rng.integers(0, 4, (200, 2)),
            [[90, 90]],
        ]
    )
    probes = np.vstack(
        [
            rng.normal(size=(150, 2)),
            np.zeros((250, 2)),
            [[-500, 3], [89, 89], [1.5, 1.5]],
        ]
    )
    point_groups = np.array(["rare"] * 3 + ["common"] * (len(points) - 3))
    probe_groups = np.array(["rare", "absent", None] + ["common"] * (len(probes) - 3))

    def make_points_df(id_col, groups, positions):
        return spark.createDataFrame(
            pa.table(
                {
                    id_col: np.arange(len(groups)),
                    "market": groups.tolist(),
                    "x": positions[:, 0],
                    "y": positions[:, 1],
                }
            )
        )

    neighbors_df = nearest_neighbors(
        make_points_df("probe_id", probe_groups, probes),
        make_points_df("point_id", point_groups, points),
        "market",
        "xy",
        5,
    )
    actual = (
        to_pandas(neighbors_df, "probe_id", "rank")
        .groupby("probe_id")["point_id"]
        .agg(list)
        .to_dict()
    )
    expected = {}
    for probe_id, (group, position) in enumerate(
        zip(probe_groups, probes, strict=True)
    ):
        candidate_ids = np.flatnonzero(point_groups == group)
        if len(candidate_ids):
            distances = np.sqrt(np.square(points[candidate_ids] - position).sum(axis=1))
            expected[probe_id] = candidate_ids[
                np.argsort(distances, kind="stable")[:5]
            ].tolist()
    assert actual == expected


def test_outliers_do_not_expand_other_tile_bounds(spark, small_tiles):
    rng = np.random.default_rng(10)
    y_with_outliers = np.where(np.arange(2000) % 20 == 0, 50.0, 0.0)
    points_df = spark.createDataFrame(
        pa.table(
            {"x": rng.random(2000), "y": y_with_outliers, "weight": np.ones(2000, int)}
        )
    )
    tiling = tiles.Tiling.build(points_df, "xy")
    probe_df = project(spark.range(1), x="0.5D", y="50D", region=tiles.root_region())
    candidates_df = tiling.points.join(
        tiling.tiles_in_reach(probe_df, "10"), "region", "left_semi"
    )
    assert totals(candidates_df, n="count(*)", lowest_y="min(y)") == {
        "n": 100,
        "lowest_y": 50,
    }


def test_duplicate_buildings_are_neighbors_of_each_other(spark):
    records_df = make_input_df(
        spark,
        "property_records",
        [{"market_name": "A", "rba": 100.0}] * 6 + [{"market_name": "B"}, {}],
    )
    neighbor_ids = (
        to_pandas(find_portfolio_comparables(records_df, 2), "property_id", "rank")
        .groupby("property_id")["neighbor_id"]
        .agg(list)
    )
    assert neighbor_ids.to_dict() == {
        1: [2, 3],
        2: [1, 3],
        3: [1, 2],
        4: [1, 2],
        5: [1, 2],
        6: [1, 2],
    }
