"""Tests for partitioning a nearest-neighbor join across tasks."""

from rentlens.operators import neighbors


def test_pairs_per_task_stay_bounded(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "MOST_TASK_PAIRS", 100)
    probes_df, points_df = (
        spark.range(600).selectExpr(f"id AS {key}", "'' AS area", "double(id) AS x")
        for key in ("probe_id", "point_id")
    )
    neighbors_df = neighbors.nearest_neighbors(probes_df, points_df, "area", ["x"], 3)
    pairs = (
        neighbors_df.selectExpr("*", "spark_partition_id() AS task")
        .toArrow()
        .to_pandas()
    )
    assert len(pairs) == 1800
    assert pairs["task"].value_counts().max() <= 200
    assert pairs[pairs["probe_id"] == 7].sort_values("rank")["point_id"].tolist() == [
        7,
        6,
        8,
    ]
