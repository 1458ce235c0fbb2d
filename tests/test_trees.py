"""Test forests and boosted trees against a brute-force reference and for invariance to partitioning."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from rentlens.features import vectors
from rentlens.models import ensemble, forest
from rentlens.models.binning import NO_FOLD, BinnedRows, Block
from rentlens.models.ensemble import assemble_trees
from rentlens.models.forest import ForestSettings, fit_forest, fit_forests
from rentlens.models.isolation import flag_anomalies
from rentlens.models.selection import (
    assign_folds,
    compute_fold_errors,
    build_param_grid,
    predict_out_of_fold,
    search_forests,
)
from rentlens.models.trees import NODE_DTYPE, is_leaf, make_leaves, find_leaf_indices
from rentlens.operators import partitions
from rentlens.operators.frames import derive_columns
from tests.helpers import make_matrix_df, get_physical_plan, to_pandas

SMALL_FOREST_SETTINGS = ForestSettings(
    trees=6, max_depth=7, min_leaf=2, features="sqrt"
)


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(6)
    features = np.column_stack(
        [rng.integers(0, 30, (600, 3)), rng.random(600) < 0.2, np.ones(600)]
    ).astype(float)
    signal = 3 * (features[:, 0] > 12) + features[:, 1] / 10 + 2 * features[:, 3]
    return features, signal + rng.normal(0, 0.3, 600)


@pytest.fixture(scope="module")
def rows(spark, sample):
    return make_matrix_df(spark, *sample)


@pytest.fixture(scope="module")
def binned(rows):
    return BinnedRows.of(rows)


def predictions(model, rows):
    return to_pandas(model.predict(rows).drop("features"))["predicted"].to_numpy()


def repartition_binned(binned):
    return replace(
        binned, frame=binned.frame.repartition(3, "key").checkpoint(), partitions=3
    )


def reference_tree_predictions(features, targets, depth, l1=0.0, l2=0.0):
    """Return the training-set predictions of a tree fitted by exhaustive split search."""

    def soft_threshold_sum(values):
        return np.sign(values.sum()) * max(abs(values.sum()) - l1, 0)

    def node_score(values):
        return soft_threshold_sum(values) ** 2 / (len(values) + l2)

    fitted = np.full(len(targets), soft_threshold_sum(targets) / (len(targets) + l2))
    split_masks = (
        [
            values > threshold
            for values in features.T
            for threshold in np.unique(values)[:-1]
        ]
        if depth
        else []
    )
    best_mask = max(
        split_masks,
        key=lambda mask: node_score(targets[mask]) + node_score(targets[~mask]),
        default=None,
    )
    if best_mask is not None and node_score(targets[best_mask]) + node_score(
        targets[~best_mask]
    ) > node_score(targets):
        for mask in (best_mask, ~best_mask):
            fitted[mask] = reference_tree_predictions(
                features[mask], targets[mask], depth - 1, l1, l2
            )
    return fitted


def test_binning_separates_dominant_value_from_rare_neighbors(spark):
    values = np.append(np.arange(-200, 201), np.zeros(60_000))
    bins = BinnedRows.of(
        make_matrix_df(spark, np.column_stack([values, np.arange(len(values))]), values)
    ).bins
    assert {-199.5, -0.5, 0.5, 199.5} <= set(bins.edges[: bins.first_cell[1]])
    assert len(bins.edges) - bins.first_cell[1] == 255


@pytest.mark.parametrize("task_rows", [3, 100])
def test_forest_is_invariant_to_partitioning_and_task_size(
    rows, binned, monkeypatch, task_rows
):
    settings = replace(SMALL_FOREST_SETTINGS, max_depth=4)
    expected = predictions(fit_forests(binned, [(settings, NO_FOLD)])[0], rows)
    monkeypatch.setattr(forest, "TASK_ROWS", task_rows)
    monkeypatch.setattr(forest, "DRAWS_PER_TASK", 500)
    monkeypatch.setattr(forest, "NODES_PER_MERGE", 3)
    (model,) = fit_forests(repartition_binned(binned), [(settings, NO_FOLD)])
    np.testing.assert_array_equal(predictions(model, rows), expected)
    assert model.trees.where(
        f"graft >= 0 AND size > {2 * task_rows * NODE_DTYPE.itemsize}"
    ).isEmpty()


def test_top_levels_of_all_tree_batches_share_one_scan(spark, binned, monkeypatch):
    def count_rows(table):
        rows_read.add(len(table))
        return table

    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        forest,
        "partition_tables",
        lambda df: partitions.partition_tables(df).map(count_rows),
    )
    monkeypatch.setattr(forest, "TASK_ROWS", 100)
    monkeypatch.setattr(forest, "WAVE_BYTES", binned.size)
    fit_forests(
        binned, [(replace(SMALL_FOREST_SETTINGS, trees=2, max_depth=2), NO_FOLD)]
    )
    assert rows_read.value == binned.rows


def test_large_node_histogram_does_not_copy_all_feature_values(spark):
    features = np.random.default_rng(3).integers(0, 4, (8000, 100)).astype(float)
    binned_rows = BinnedRows.of(make_matrix_df(spark, features, features[:, 0]))
    builder = forest._TreeBuilder(
        0,
        0,
        ForestSettings(features="all"),
        NO_FOLD,
        binned_rows.bins,
        binned_rows.label_step,
    )
    block = Block(binned_rows.frame.toArrow(), binned_rows.bins, by_column=True)
    tracemalloc.start()
    ((_, histogram),) = builder.heavy_histograms(
        make_leaves(1), np.array([True]), block
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < features.size
    assert builder.choose(histogram)[["feature", "code"]].tolist() == [(0, 1)]


def test_forest_respects_max_depth_and_min_leaf(rows, sample):
    model = fit_forest(rows, replace(SMALL_FOREST_SETTINGS, min_leaf=5, features="all"))
    for tree in assemble_trees(model.trees.toArrow()).values():
        assert tree["level"].max() == 7
        assert tree["rows"].min() >= 5
        assert np.bincount(find_leaf_indices(tree, sample[0]))[is_leaf(tree)].min() >= 5
    importances = to_pandas(model.importances(list("abcde")))
    assert importances["importance"].sum() == pytest.approx(1)
    assert importances["rank"][0] == 1
    assert importances["importance"][4] == 0
    assert np.abs(predictions(model, rows) - sample[1]).mean() < 0.3


def test_constant_features_do_not_prevent_splits(spark):
    features = np.column_stack([np.zeros((200, 60)), np.arange(200) % 4])
    rows = make_matrix_df(spark, features, features[:, -1])
    np.testing.assert_allclose(
        predictions(fit_forest(rows, SMALL_FOREST_SETTINGS), rows), features[:, -1]
    )


def test_model_too_large_to_broadcast_predicts_in_one_scan(rows, binned, monkeypatch):
    (model,) = fit_forests(binned, [(SMALL_FOREST_SETTINGS, NO_FOLD)])
    expected = to_pandas(model.predict_with_spread(rows))[["predicted", "tree_std"]]
    monkeypatch.setattr(ensemble, "BUNDLE_BYTES", 2 * max(model.sizes))
    scored_df = replace(model).predict_with_spread(rows)
    np.testing.assert_allclose(
        to_pandas(scored_df)[["predicted", "tree_std"]], expected
    )
    assert get_physical_plan(scored_df).count("ArrowEvalPython") == 1


def test_rows_buffered_per_task_are_bounded_by_model_size(spark, binned, monkeypatch):
    (model,) = fit_forests(binned, [(SMALL_FOREST_SETTINGS, NO_FOLD)])
    monkeypatch.setattr(ensemble, "BUNDLE_BYTES", 2 * max(model.sizes))
    large_df = derive_columns(
        spark.range(30_000, numPartitions=1), features=vectors.vector(["id"] * 5)
    )
    batch_sizes_df = model.sum_over_trees(
        large_df,
        lambda trees, batch: np.full((len(batch), 1), len(batch) * len(trees) / 6),
        "features",
    )
    assert batch_sizes_df.selectExpr("count(*)", "round(max(sums[0]))").first() == (
        30_000,
        10_000,
    )


def test_forest_fits_single_row_and_rejects_empty_input(spark):
    single_row_df = make_matrix_df(spark, np.ones((1, 2)), np.array([12.3]))
    assert predictions(
        fit_forest(single_row_df, SMALL_FOREST_SETTINGS), single_row_df
    ) == [12.3]
    with pytest.raises(ValueError, match="no labeled train rows"):
        fit_forest(single_row_df.limit(0), SMALL_FOREST_SETTINGS)


def test_held_out_fold_labels_do_not_leak_into_training(rows):
    folds_df = assign_folds(rows, 3)
    perturbed_df = derive_columns(
        folds_df, label="IF(fold = 2 AND label BETWEEN 1 AND 6, 7 - label, label)"
    )
    original_predictions, perturbed_predictions = (
        predictions(
            fit_forests(BinnedRows.of(df), [(SMALL_FOREST_SETTINGS, 2)])[0], rows
        )
        for df in (folds_df, perturbed_df)
    )
    np.testing.assert_array_equal(original_predictions, perturbed_predictions)


def test_grid_search_errors_for_truncated_forest_match_direct_fit(rows):
    folds_df = assign_folds(rows, 2)
    binned_rows = BinnedRows.of(folds_df)
    grid = build_param_grid(
        SMALL_FOREST_SETTINGS, trees=(3, 6), max_depth=(3, 7), min_split=(60, 4)
    )
    expected = compute_fold_errors(
        predict_out_of_fold(
            folds_df, fit_forests(binned_rows, [(grid[0], 1), (grid[0], 2)])
        )
    )
    assert search_forests(folds_df, binned_rows, grid, 2)[
        grid[0]
    ].by_fold == pytest.approx(expected.by_fold)


def test_isolation_forest_flags_injected_outliers(spark):
    rng = np.random.default_rng(7)
    features = np.vstack(
        [rng.normal(0, 12, (10, 4)), rng.normal(size=(590, 4)), np.zeros((300, 4))]
    )
    scored_pdf = to_pandas(
        flag_anomalies(make_matrix_df(spark, features, np.zeros(900)), "property_id")
    )
    assert scored_pdf["is_anomaly"][:10].all()
    assert scored_pdf["is_anomaly"].sum() == 45
    assert scored_pdf["raw_score"].between(0, 1).all()
    assert scored_pdf["raw_score"][600:].nunique() == 1
