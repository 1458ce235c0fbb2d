"""Isolation forests (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentlens.columns import SEED
from rentlens.features.vectors import DENSE_FEATURES_SQL
from rentlens.functions.sql import literal
from rentlens.models.binning import to_finite_float32
from rentlens.models.ensemble import (
    TREE_SCHEMA,
    TreeEnsemble,
    serialize_trees,
    tree_sizes,
)
from rentlens.models.trees import make_leaves
from rentlens.operators.batches import to_numpy
from rentlens.operators.frames import derive_columns, project
from rentlens.operators.quantiles import column_quantiles
from rentlens.operators.sampling import sample_fixed_size
from rentlens.storage import materialize


def flag_anomalies(
    df: DataFrame,
    key_col: str,
    num_trees: int = 100,
    max_samples: int = 256,
    contamination: float = 0.05,
    seed: int = SEED,
) -> DataFrame:
    """Replace ``features`` with ``raw_score`` (0 to 1, higher is more anomalous), ``anomaly_score`` and ``is_anomaly``.

    The anomaly score is the exact ``1 - contamination`` quantile of the raw scores minus the row's raw score,
    so it is negative for flagged rows.
    """
    num_rows = df.count()
    sample_size = min(max_samples, num_rows)
    if sample_size < 2:
        return derive_columns(
            df.drop("features"),
            raw_score="0.5D",
            anomaly_score="0D",
            is_anomaly="false",
        )
    forest = _fit_isolation_forest(
        project(df, key_col, features=DENSE_FEATURES_SQL),
        key_col,
        num_rows,
        num_trees,
        sample_size,
        seed,
    )
    raw_score_sql = (
        f"pow(2, -path_length / {literal(_average_path_length(sample_size))})"
    )
    predictions_df = derive_columns(
        forest.predict(df, "path_length"), raw_score=raw_score_sql
    )
    scored_df = materialize(predictions_df.drop("features", "path_length"))
    threshold = column_quantiles(
        scored_df, ["raw_score"], [1 - contamination], num_rows
    )["raw_score"][0]
    return derive_columns(
        scored_df,
        anomaly_score=f"{literal(threshold)} - raw_score",
        is_anomaly="anomaly_score < 0",
    )


def _fit_isolation_forest(
    df: DataFrame,
    key_col: str,
    num_rows: int,
    num_trees: int,
    sample_size: int,
    seed: int,
) -> TreeEnsemble:
    """Fit an isolation forest. Trees subsample a shared pool of sampled rows, so the table is scanned only once."""
    pool_size = min(num_rows, num_trees * sample_size)
    rng = np.random.default_rng(seed)
    assignments_df = df.sparkSession.createDataFrame(
        pa.table(
            {
                "tree": np.repeat(np.arange(num_trees), sample_size),
                "draw_no": np.concatenate(
                    [
                        rng.choice(pool_size, sample_size, replace=False) + 1
                        for _ in range(num_trees)
                    ]
                ),
            }
        )
    )

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree_id = sample["tree"][0].as_py()
        points = to_numpy(sample.sort_by("draw_no")["features"])
        tree = _build_isolation_tree(points, np.random.default_rng([seed, tree_id]))
        return pa.table(serialize_trees(0, [(tree_id, tree)], points.shape[1]))

    samples_df = sample_fixed_size(
        df, key_col, pool_size, num_rows, "isolation", seed
    ).join(assignments_df, "draw_no")
    num_partitions = min(num_trees, df.sparkSession.sparkContext.defaultParallelism)
    trees_df = materialize(
        samples_df.repartition(num_partitions, "tree")
        .groupBy("tree")
        .applyInArrow(fit_tree, TREE_SCHEMA)
    )
    return TreeEnsemble(trees_df, tree_sizes(trees_df)[0], scale=1 / num_trees)


def _build_isolation_tree(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Build a tree of random splits whose leaves store the path length of the rows that reach them."""
    max_depth = math.ceil(math.log2(len(points)))
    tree = make_leaves(2 ** (max_depth + 1))
    points_by_node = [points]
    # Breadth-first traversal: each split appends its two children's points to the list being iterated.
    for node, node_points in enumerate(points_by_node):
        level = tree["level"][node]
        tree["value"][node] = level + _average_path_length(len(node_points))
        candidate_features = (
            np.flatnonzero(np.ptp(node_points, axis=0))
            if len(node_points) > 1 and level < max_depth
            else ()
        )
        if len(candidate_features):
            feature = candidate_features[rng.integers(len(candidate_features))]
            values = node_points[:, feature]
            threshold = to_finite_float32(rng.uniform(values.min(), values.max()))
            tree[["feature", "threshold", "left"]][node] = (
                feature,
                threshold,
                len(points_by_node),
            )
            tree["level"][len(points_by_node) : len(points_by_node) + 2] = level + 1
            points_by_node += [
                node_points[values <= threshold],
                node_points[values > threshold],
            ]
    return tree[: len(points_by_node)]


def _average_path_length(num_rows: int) -> float:
    """Return the average path length of an unsuccessful search in a binary search tree of ``num_rows`` rows."""
    if num_rows <= 2:
        return float(num_rows == 2)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows
