"""Cross-validation and grid search. All folds and candidates of a search are trained in the same Spark jobs."""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import batched, product
from statistics import fmean, pstdev
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import DataFrame

from rentlens.features.vectors import Matrix
from rentlens.functions.sql import literal, translate
from rentlens.models.binning import BinnedRows
from rentlens.models.boosting import (
    BoostSettings,
    fit_boosted_folds,
    staged_predictions,
)
from rentlens.models.ensemble import TreeEnsemble, Trees
from rentlens.models.forest import ForestSettings, fit_forests
from rentlens.models.trees import predict_pruned
from rentlens.operators.frames import aggregate, derive_columns, project
from rentlens.operators.sampling import with_folds
from rentlens.session import run_concurrently
from rentlens.storage import materialize, materialize_as_parquet

Settings = TypeVar("Settings", ForestSettings, BoostSettings)
# Boosting candidates trained in the same passes over the data. Each row holds one prediction per candidate and fold.
CANDIDATES_PER_BATCH = 8
_MAE_EXPR = "avg(abs(predicted - label))"


class FoldErrors(NamedTuple):
    """The mean absolute error of each held-out fold, with the mean and population standard deviation across folds."""

    by_fold: dict[int, float]
    mean: float
    deviation: float

    @classmethod
    def of(cls, by_fold: Mapping[int, float]) -> "FoldErrors":
        """Summarize the per-fold errors."""
        return cls(
            dict(sorted(by_fold.items())),
            fmean(by_fold.values()),
            pstdev(by_fold.values()),
        )


def build_param_grid(base: Settings, **axes: Sequence) -> list[Settings]:
    """Return a copy of ``base`` for every combination of values. A mapping value overrides several settings at once."""
    choices = [
        [value if isinstance(value, Mapping) else {name: value} for value in axis]
        for name, axis in axes.items()
    ]
    return [replace(base, **ChainMap(*overrides)) for overrides in product(*choices)]


def assign_folds(train_df: DataFrame, folds: int) -> DataFrame:
    """Add a ``fold`` column and materialize the result for reuse. Only the keys are sorted to assign folds."""
    assignments_df = materialize_as_parquet(
        with_folds(project(train_df, "property_id"), "property_id", folds)
    )
    return materialize(train_df.join(assignments_df, "property_id"))


def predict_out_of_fold(
    folds_df: DataFrame, models: Sequence[TreeEnsemble]
) -> DataFrame:
    """Score each row with the model that held out its fold. ``models`` must be in fold order."""
    scorers = [
        partial(model.predict, folds_df.filter(f"fold = {fold}"))
        for fold, model in enumerate(models, 1)
    ]
    predictions = reduce(
        DataFrame.union, run_concurrently(folds_df.sparkSession, *scorers)
    )
    return project(predictions, "property_id", "fold", "label", "predicted")


def compute_fold_errors(predictions: DataFrame) -> FoldErrors:
    """Compute the per-fold MAE from the output of ``predict_out_of_fold``."""
    return FoldErrors.of(
        dict(aggregate(predictions, ["fold"], error=_MAE_EXPR).collect())
    )


def cross_validate_forest(
    train_df: DataFrame, settings: ForestSettings, folds: int = 5
) -> DataFrame:
    """Return each row's out-of-fold prediction with its fold's MAE and a flag for inconsistent errors across folds."""
    folds_df = assign_folds(train_df, folds)
    models = fit_forests(
        BinnedRows.of(folds_df), [(settings, fold) for fold in range(1, folds + 1)]
    )
    predictions = materialize(predict_out_of_fold(folds_df, models))
    errors = compute_fold_errors(predictions)
    return derive_columns(
        predictions,
        fold_mae=translate("fold", errors.by_fold),
        cv_mean=literal(errors.mean),
        cv_std=literal(errors.deviation),
        cv_range=literal(max(errors.by_fold.values()) - min(errors.by_fold.values())),
        is_inconsistent="cv_std > 0.5D OR cv_std > 0.15D * cv_mean",
    )


def search_forests(
    folds_df: DataFrame,
    binned_rows: BinnedRows,
    grid: Sequence[ForestSettings],
    folds: int,
) -> dict[ForestSettings, FoldErrors]:
    """Return the cross-validation error of every forest candidate.

    A forest with fewer trees, a lower depth or a larger ``min_split`` is an exact subset of a larger one. Candidates
    that differ only in these settings form a family, for which one superset forest is trained and then pruned.
    """
    families: dict[tuple, list[ForestSettings]] = {}
    for settings in grid:
        families.setdefault(
            (settings.min_leaf, settings.features, settings.seed), []
        ).append(settings)
    trials = list(product(families.values(), range(1, folds + 1)))
    models = fit_forests(
        binned_rows, [(_superset_settings(family), fold) for family, fold in trials]
    )

    def score_fold(
        family: list[ForestSettings], fold: int, model: TreeEnsemble
    ) -> DataFrame:
        scored_df = model.sum_over_trees(
            folds_df.filter(f"fold = {fold}"),
            partial(_predict_subforests, family),
            "features",
        )
        exploded_df = scored_df.selectExpr(
            "fold", "label", "posexplode(sums) AS (slot, predicted)"
        )
        candidate_indices = literal([grid.index(settings) for settings in family])
        return project(
            exploded_df,
            "fold",
            "label",
            "predicted",
            candidate=f"{candidate_indices}[slot]",
        )

    return _evaluate_candidates(grid, score_fold, trials, models)


def search_boosted(
    folds_df: DataFrame,
    binned_rows: BinnedRows,
    grid: Sequence[BoostSettings],
    folds: int,
) -> dict[BoostSettings, FoldErrors]:
    """Return the cross-validation error of every candidate. Those that differ only in ``rounds`` share a model."""
    families: dict[BoostSettings, dict[int, int]] = {}
    for candidate_idx, settings in enumerate(grid):
        families.setdefault(replace(settings, rounds=0), {})[settings.rounds] = (
            candidate_idx
        )

    def score_fold(family: BoostSettings, fold: int, model: TreeEnsemble) -> DataFrame:
        staged_df = staged_predictions(
            model,
            folds_df.filter(f"fold = {fold}"),
            ["fold", "label"],
            sorted(families[family]),
        )
        return project(
            staged_df,
            "fold",
            "label",
            "predicted",
            candidate=translate("round_no", families[family]),
        )

    errors = {}
    for batch in batched(families, CANDIDATES_PER_BATCH):
        trials = list(product(batch, range(1, folds + 1)))
        max_round_trials = [
            (replace(family, rounds=max(families[family])), fold)
            for family, fold in trials
        ]
        errors |= _evaluate_candidates(
            grid, score_fold, trials, fit_boosted_folds(binned_rows, max_round_trials)
        )
    return {settings: errors[settings] for settings in grid}


def _evaluate_candidates(
    grid: Sequence[Settings],
    score_fn: Callable[..., DataFrame],
    trials: Sequence[tuple],
    models: Sequence[TreeEnsemble],
) -> dict[Settings, FoldErrors]:
    """Score each trial's held-out fold, compute the MAE per ``candidate`` (a grid index), and release the models."""
    scorers = [
        partial(score_fn, *trial, model)
        for trial, model in zip(trials, models, strict=True)
    ]
    predictions = reduce(
        DataFrame.union, run_concurrently(models[0].trees.sparkSession, *scorers)
    )
    errors: dict[Settings, dict[int, float]] = {}
    for candidate_idx, fold, error in sorted(
        aggregate(predictions, ["candidate", "fold"], error=_MAE_EXPR).collect()
    ):
        errors.setdefault(grid[candidate_idx], {})[fold] = error
    for model in models:
        model.release()
    return {settings: FoldErrors.of(by_fold) for settings, by_fold in errors.items()}


def _superset_settings(family: Sequence[ForestSettings]) -> ForestSettings:
    return replace(
        family[0],
        trees=max(settings.trees for settings in family),
        max_depth=max(settings.max_depth for settings in family),
        min_split=min(settings.min_split for settings in family),
    )


def _predict_subforests(
    family: Sequence[ForestSettings], trees: Trees, features: Matrix
) -> np.ndarray:
    """Return each row's prediction for every forest in the family, using the trees of the superset forest."""
    means = np.zeros((len(family), len(features)))
    for tree_idx, tree in trees.items():
        members = [
            (member_idx, settings)
            for member_idx, settings in enumerate(family)
            if tree_idx < settings.trees
        ]
        limits = list(
            {(settings.max_depth, settings.min_split) for _, settings in members}
        )
        predictions = dict(
            zip(limits, predict_pruned(tree, features, limits), strict=True)
        )
        for member_idx, settings in members:
            means[member_idx] += (
                predictions[settings.max_depth, settings.min_split] / settings.trees
            )
    return means.T
