"""Sensitivity of a tree model's predictions to small input perturbations."""

from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from rentlens.columns import SEED
from rentlens.features.vectors import DENSE_FEATURES_SQL
from rentlens.functions.numeric import dispersion
from rentlens.functions.sql import classify, literal
from rentlens.models.ensemble import TreeEnsemble, Trees
from rentlens.models.trees import predict_tree
from rentlens.operators.frames import aggregate, derive_columns, project, totals
from rentlens.operators.hashing import normal
from rentlens.storage import materialize


def noise_stability(
    model: TreeEnsemble,
    df: DataFrame,
    trials: int = 5,
    noise: float = 0.01,
    seed: int = SEED,
) -> DataFrame:
    """Return per-row predictions under Gaussian noise, with an overall stability verdict.

    The noise added to each feature is scaled to ``noise`` times that feature's standard deviation.
    """
    exploded_df = df.selectExpr(f"posexplode({DENSE_FEATURES_SQL}) AS (slot, value)")
    stddevs = [
        row.deviation
        for row in sorted(
            aggregate(exploded_df, ["slot"], deviation=dispersion("value")).collect()
        )
    ]
    kernel = partial(_predict_with_noise, noise * np.array(stddevs), trials, seed)
    trial_exprs = {
        f"trial_{trial}": model.prediction(f"sums[{trial}]")
        for trial in range(1, trials + 1)
    }
    # Compute the standard deviation from pairwise differences so that it is exactly 0 when all trials agree.
    squared_diff_sum = " + ".join(
        f"pow({left} - {right}, 2)" for left, right in combinations(trial_exprs, 2)
    )
    predictions_df = materialize(
        project(
            model.sum_over_trees(df, kernel, "property_id", DENSE_FEATURES_SQL),
            "property_id",
            "label",
            predicted=model.prediction("sums[0]"),
            **trial_exprs,
            prediction_std=f"sqrt({squared_diff_sum}) / {trials}",
        )
    )

    label_std = f"double({literal(totals(predictions_df, deviation=dispersion('label'))['deviation'])})"
    flagged_df = derive_columns(
        predictions_df.drop("label"),
        label_std=label_std,
        is_unstable="prediction_std > 0.1D * label_std",
    )
    summary = totals(
        flagged_df,
        ratio=f"try_divide(avg(prediction_std), {label_std})",
        many="avg(double(is_unstable)) > 0.05D",
    )
    return derive_columns(
        flagged_df,
        stability_ratio=f"double({literal(summary['ratio'])})",
        verdict=classify(
            {
                "unstable": "stability_ratio > 0.05D",
                "somewhat": "stability_ratio > 0.02D",
            },
            "stable",
        ),
        many_unstable=f"boolean({literal(summary['many'])})",
    )


def _predict_with_noise(
    noise: np.ndarray,
    trials: int,
    seed: int,
    trees: Trees,
    keys: np.ndarray,
    features: np.ndarray,
) -> np.ndarray:
    """Return each row's summed tree outputs: the noise-free baseline first, then one column per trial."""
    sums = []
    for trial in range(trials + 1):
        inputs = (
            features + noise * normal(keys[:, None], seed, trial, np.arange(len(noise)))
            if trial
            else features
        )
        sums.append(sum(predict_tree(tree, inputs) for tree in trees.values()))
    return np.column_stack(sums)
