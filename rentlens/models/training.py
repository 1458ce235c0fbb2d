"""Training pipelines that fit, evaluate and save models from a model matrix."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from rentlens.analysis.accuracy import DAYS_ACCURACY, RENT_ACCURACY
from rentlens.columns import IS_HELD_OUT, IS_TRAIN, IS_VAL
from rentlens.features.matrix import ModelMatrix
from rentlens.functions.grading import generalization_grades
from rentlens.functions.metrics import MAE, R2
from rentlens.functions.sql import literal
from rentlens.functions.timing import timing_class
from rentlens.models import presets
from rentlens.models.binning import NO_FOLD, BinnedRows
from rentlens.models.boosting import BoostSettings, fit_boosted, staged_predictions
from rentlens.models.ensemble import TreeEnsemble
from rentlens.models.forest import ForestSettings, fit_forest, fit_forests
from rentlens.models.linear import LASSO_PENALTY, RIDGE_PENALTY, LinearModel
from rentlens.models.network import NetworkSettings, fit_network
from rentlens.models.release import publish_model, release_rent_model, top_features
from rentlens.models.selection import (
    assign_folds,
    compute_fold_errors,
    predict_out_of_fold,
)
from rentlens.models.store import Predictor, save_predictor
from rentlens.models.tuning import best_boosted, best_forest
from rentlens.operators.frames import (
    aggregate,
    collect_as_dicts,
    derive_columns,
    melt,
    project,
    totals,
)
from rentlens.operators.quantiles import summarize
from rentlens.operators.ranking import over
from rentlens.session import run_concurrently
from rentlens.sources.reports import JobOutput
from rentlens.storage import materialize


def train_rent_forest(
    matrix: ModelMatrix,
    models_dir: str,
    settings: ForestSettings = presets.RENT_FOREST,
    folds: int = 3,
) -> DataFrame:
    """Train, cross-validate (if ``folds`` is at least 2) and save the rent forest; return its held-out predictions."""
    forest, cv_errors = _fit_and_cross_validate(matrix.train, settings, folds)
    predictor = Predictor("forest", forest, matrix.state)
    release = release_rent_model(
        matrix,
        predictor,
        models_dir,
        settings=asdict(settings),
        cross_validation=cv_errors,
    )
    return release.predictions


def train_rent_network(
    matrix: ModelMatrix, models_dir: str, settings: NetworkSettings | None = None
) -> DataFrame:
    """Train and save the rent network; return its held-out predictions with the number of ``epochs``."""
    settings = settings or NetworkSettings()
    network, history = fit_network(matrix.rows, settings)
    predictor = Predictor("network", network, matrix.state)
    release = release_rent_model(
        matrix, predictor, models_dir, settings=asdict(settings), history=history
    )
    return derive_columns(release.predictions, epochs=str(len(history)))


def compute_boosting_curve(
    matrix: ModelMatrix, settings: BoostSettings = presets.RENT_BOOSTING
) -> DataFrame:
    """Return the training and validation error per boosting round, flagging the lowest validation MAE."""
    (model,) = fit_boosted(matrix.train, settings)
    train_val_df = matrix.rows.filter(f"{IS_TRAIN} OR {IS_VAL}")
    curve_df = aggregate(
        staged_predictions(
            model,
            train_val_df,
            ["split", "label", "actual"],
            range(1, settings.rounds + 1),
        ),
        ["round_no"],
        train_rows=f"count_if({IS_TRAIN})",
        val_rows=f"count_if({IS_VAL})",
        train_rmse=f"sqrt(avg(IF({IS_TRAIN}, pow(predicted - label, 2), NULL)))",
        val_mae=f"avg(IF({IS_VAL}, abs(predicted - actual), NULL))",
    )
    return derive_columns(
        curve_df, is_best=f"row_number() {over([], ['val_mae', 'round_no'])} = 1"
    )


def compare_rent_models(
    matrix: ModelMatrix,
    output: JobOutput,
    forest_grid: Sequence[ForestSettings] = (),
    boosting_grid: Sequence[BoostSettings] = (),
) -> DataFrame:
    """Train six candidate models, rank them on the validation set, and evaluate only the best on the test set.

    The best model from each grid provided is also included, as 'tuned_forest' or 'tuned_boosted'.
    """
    models = _fit_candidate_models(matrix.train)
    if forest_grid:
        models["tuned_forest"], _ = best_forest(matrix.train, forest_grid)
    if boosting_grid:
        models["tuned_boosted"], _ = best_boosted(matrix.train, boosting_grid)
    ranked_df = materialize(_rank_models(models, matrix.val))
    best_name = next(
        (row.model for row in ranked_df.filter("rank = 1").collect()), min(models)
    )
    test_predictions = models[best_name].predict(matrix.rows.filter("split = 'test'"))
    test_metrics = totals(
        test_predictions, test_mae=MAE, test_r2=R2, test_rent="avg(actual)"
    )
    graded_df = derive_columns(
        ranked_df,
        **{
            name: f"IF(rank = 1, double({literal(value)}), NULL)"
            for name, value in test_metrics.items()
        },
        **generalization_grades("mae", "r2", "test_mae", "test_r2", "test_rent"),
    )
    output.write_json(
        "model_comparison",
        best=best_name,
        models=collect_as_dicts(graded_df),
        top_features=top_features(models[best_name], matrix.names),
    )
    return project(
        graded_df, *ranked_df.columns, "test_mae", "test_r2", "overfit_warning"
    )


def train_days_on_market(
    matrix: ModelMatrix, models_dir: str, folds: int = 3
) -> DataFrame:
    """Train forest and boosted models for days on market, and save the one with the lower median validation error.

    Returns both predictions for every held-out row, and the timing class from the selected model.
    """
    spark = matrix.rows.sparkSession
    # Train sequentially: alongside the forest's long tasks, boosting would cache on the few executors with a free core.
    forest, cv_errors = _fit_and_cross_validate(
        matrix.train, presets.DAYS_FOREST, folds
    )
    (boosted,) = fit_boosted(matrix.train, presets.DAYS_BOOSTING)
    candidates = {
        "forest": Predictor("forest", forest, matrix.state, "log1p"),
        "boosted": Predictor("boosted", boosted, matrix.state, "log1p"),
    }
    scored_df = matrix.rows.filter(IS_HELD_OUT)
    for kind, predictor in candidates.items():
        scored_df = predictor.predict_rows(scored_df, kind)
    scored_df = materialize(
        project(scored_df, "property_id", "split", "actual", *candidates)
    )

    predictions = melt(
        scored_df, ["split", "actual"], list(candidates), "kind", "predicted"
    )
    metrics: dict[str, dict] = {kind: {} for kind in candidates}
    for row in collect_as_dicts(
        summarize(predictions, ["kind", "split"], DAYS_ACCURACY)
    ):
        metrics[row.pop("kind")][row.pop("split")] = row
    best_kind = min(
        candidates, key=lambda kind: metrics[kind].get("val", {}).get("median_ae", 0)
    )

    path, _ = save_predictor(spark, candidates[best_kind], models_dir, "days_on_market")
    publish_model(
        matrix,
        candidates[best_kind],
        path,
        metrics[best_kind],
        top=15,
        settings=asdict(
            presets.DAYS_FOREST if best_kind == "forest" else presets.DAYS_BOOSTING
        ),
        forest_cross_validation=cv_errors,
    )
    return project(
        scored_df,
        "property_id",
        "split",
        actual_days="actual",
        forest_days="forest",
        boosted_days="boosted",
        chosen_model=literal(best_kind),
        timing=timing_class(best_kind),
    )


def _fit_and_cross_validate(
    train_df: DataFrame, settings: ForestSettings, folds: int
) -> tuple[TreeEnsemble, dict | None]:
    """Fit the full and per-fold forests together; return the full forest and the fold errors (None if no folds)."""
    if folds < 2:
        return fit_forest(train_df, settings), None
    folds_df = assign_folds(train_df, folds)
    forest, *fold_models = fit_forests(
        BinnedRows.of(folds_df),
        [(settings, fold) for fold in (NO_FOLD, *range(1, folds + 1))],
    )
    return (
        forest,
        compute_fold_errors(predict_out_of_fold(folds_df, fold_models))._asdict(),
    )


def _fit_candidate_models(train_df: DataFrame) -> dict[str, TreeEnsemble | LinearModel]:
    ridge, lasso, forest, (tree, shallow, deep) = run_concurrently(
        train_df.sparkSession,
        lambda: LinearModel.fit(train_df, l2=RIDGE_PENALTY),
        lambda: LinearModel.fit(train_df, l1=LASSO_PENALTY),
        lambda: fit_forest(train_df, presets.RENT_FOREST),
        lambda: fit_boosted(
            train_df,
            presets.SINGLE_TREE,
            presets.RENT_BOOSTING,
            presets.DEEP_RENT_BOOSTING,
        ),
    )
    return {
        "ridge": ridge,
        "lasso": lasso,
        "tree": tree,
        "forest": forest,
        "boosted_shallow": shallow,
        "boosted_deep": deep,
    }


def _rank_models(
    models: Mapping[str, TreeEnsemble | LinearModel], val_df: DataFrame
) -> DataFrame:
    """Evaluate all models in a single pass over the validation set and rank them by R-squared."""
    for name, model in models.items():
        val_df = model.predict(val_df, name)
    metrics_df = aggregate(
        melt(val_df, ["actual"], list(models), "model", "predicted"),
        ["model"],
        val_rows="count(*)",
        **{name: RENT_ACCURACY[name] for name in ("mae", "rmse", "r2", "within_10pct")},
    )
    return derive_columns(
        metrics_df, rank=f"row_number() {over([], ['r2 DESC', 'model'])}"
    )
