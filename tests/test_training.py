"""Tests for training on the sample records: held-out accuracy, saved models and their metadata."""

from dataclasses import replace

import numpy as np
import pytest

from rentlens.columns import PREDICTOR_COLUMNS
from rentlens.models import network, presets, training
from rentlens.models.linear import estimate_feature_effects
from rentlens.models.network import NetworkSettings, fit_network
from rentlens.models.selection import cross_validate_forest, build_param_grid
from rentlens.models.store import load_model
from rentlens.plans.listings import create_splits_job
from tests.helpers import collect_by_key, make_input_df, to_pandas


@pytest.fixture(scope="module")
def standardized(records):
    train = records[(records.split == "train") & records.rent.notna()]
    features = train[list(PREDICTOR_COLUMNS)].astype(float)
    features = features.fillna(features.median())
    return ((features - features.mean()) / features.std(ddof=0)).fillna(
        0
    ).to_numpy(), train.rent.to_numpy()


def compute_val_mae(predictions):
    return (
        (predictions["predicted"] - predictions["actual"])[
            predictions["split"] == "val"
        ]
        .abs()
        .mean()
    )


def test_linear_models_on_degenerate_records(spark):
    rows = [
        {"split": "train", "rent": 2.0 * n, "rba": float(n), "stories": 0.1}
        for n in range(10)
    ]
    terms = collect_by_key(
        estimate_feature_effects(
            make_input_df(spark, "property_records", rows), l2=1.0
        ),
        "term",
    )
    assert terms["rba"]["coefficient"] == pytest.approx(
        2 * np.arange(10).std() * 10 / 11
    )
    assert terms["stories"]["coefficient"] == terms["cranes"]["coefficient"] == 0
    assert estimate_feature_effects(
        make_input_df(spark, "property_records", [{"split": "val", "rent": 1.0}]),
        l2=1.0,
    ).isEmpty()


def test_rent_forest_is_saved_with_metadata(spark, matrix, tmp_path, naive_error):
    predictions = to_pandas(training.train_rent_forest(matrix, str(tmp_path)))
    metadata = load_model(spark, str(tmp_path)).metadata
    assert metadata["validation_metrics"]["mae"] == pytest.approx(
        compute_val_mae(predictions)
    )
    assert compute_val_mae(predictions) < 0.8 * naive_error
    assert metadata["feature_names"] == matrix.names
    assert len(metadata["top_features"]) == 20
    assert metadata["settings"]["trees"] == 200
    assert len(metadata["cross_validation"]["by_fold"]) == 3


def test_network_stops_early_and_reports_val_mae_as_spread(
    spark, matrix, tmp_path, naive_error
):
    predictions = to_pandas(training.train_rent_network(matrix, str(tmp_path)))
    model = load_model(spark, str(tmp_path))
    history = model.metadata["history"]
    best_epoch = min(history, key=lambda entry: entry["val_loss"])
    assert compute_val_mae(predictions) < 0.8 * naive_error
    assert predictions["epochs"][0] == len(history) == min(100, best_epoch["pass"] + 10)
    assert len(history) == 100 or history[-1]["rate"] == best_epoch["rate"] / 2
    valuation = model.predict_with_spread(
        make_input_df(spark, "valuation_requests", [{"rba": 5000}])
    ).first()
    assert np.isfinite(valuation.predicted)
    assert valuation.tree_std == pytest.approx(compute_val_mae(predictions))


def test_network_weights_are_independent_of_parallelism(spark, matrix, monkeypatch):
    expected, _ = fit_network(matrix.rows, NetworkSettings(max_passes=2))
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    actual, _ = fit_network(matrix.rows.repartition(3), NetworkSettings(max_passes=2))
    np.testing.assert_allclose(actual.weights, expected.weights, atol=1e-5)


def test_network_beats_baseline_with_many_shards(matrix, monkeypatch, naive_error):
    monkeypatch.setattr(network, "SHARD_GROWTH", 6)
    model, _ = fit_network(matrix.rows, NetworkSettings(max_passes=25))
    assert compute_val_mae(to_pandas(model.predict(matrix.val))) < 0.8 * naive_error


def test_grid_sizes():
    assert [
        len(set(presets.forest_grid(search))) for search in ("compact", "wide")
    ] == [24, 216]
    sizes = {
        search: len(set(presets.boosting_grid(search)))
        for search in presets.BOOSTING_SEARCH_SPACES
    }
    assert sizes == {"compact": 24, "by_depth": 2187, "by_leaves": 6561}


def test_boosting_error_decreases_over_rounds(matrix, naive_error):
    curve = to_pandas(
        training.compute_boosting_curve(
            matrix, replace(presets.RENT_BOOSTING, rounds=60)
        )
    )
    assert curve["round_no"].tolist() == list(range(1, 61))
    assert curve["train_rmse"].is_monotonic_decreasing
    assert curve["val_mae"].iloc[-1] < 0.7 * naive_error
    assert curve.index[curve["is_best"]] == [curve["val_mae"].idxmin()]


def test_only_best_model_is_evaluated_on_test_split(matrix, output, naive_error):
    forest_grid = build_param_grid(presets.RENT_FOREST, trees=(20,), max_depth=(1, 12))
    ranked = to_pandas(
        training.compare_rent_models(matrix, output, forest_grid=forest_grid), "rank"
    )
    assert "tuned_forest" in set(ranked["model"])
    assert ranked["r2"].is_monotonic_decreasing
    assert (ranked["mae"] < 0.9 * naive_error).all()
    assert (
        ranked["test_mae"].notna().tolist()
        == ranked["overfit_warning"].notna().tolist()
        == [True] + [False] * 6
    )
    assert output.read_json("model_comparison")["best"] == ranked["model"][0]


def test_cross_validation_metrics(matrix):
    predictions = to_pandas(
        cross_validate_forest(matrix.train, replace(presets.AUDIT_FOREST, trees=10))
    )
    mae_by_fold = (
        (predictions["predicted"] - predictions["label"])
        .abs()
        .groupby(predictions["fold"])
        .mean()
    )
    assert len(predictions) == matrix.train.count()
    assert mae_by_fold.index.tolist() == [1, 2, 3, 4, 5]
    np.testing.assert_allclose(
        predictions["fold_mae"], mae_by_fold[predictions["fold"]]
    )
    assert predictions.loc[
        0, ["cv_mean", "cv_std", "cv_range"]
    ].tolist() == pytest.approx(
        [mae_by_fold.mean(), mae_by_fold.std(ddof=0), np.ptp(mae_by_fold)]
    )
