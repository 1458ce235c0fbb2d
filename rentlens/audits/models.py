"""Checks on model predictions and feature importances. ``run_id`` identifies the model behind each prediction."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from rentlens.analysis.predictions import compared
from rentlens.analysis.residuals import (
    RESIDUAL_WARNINGS,
    describe_residuals,
    normality,
    variance_by_quartile,
)
from rentlens.audits.findings import Finding
from rentlens.columns import IS_VAL
from rentlens.functions.metrics import MAE, R2
from rentlens.functions.numeric import finite_or_null, has_multiple_values
from rentlens.functions.sql import classify, count_true, literal
from rentlens.operators.frames import aggregate, derive_columns, melt, project
from rentlens.operators.joins import materialize_for_reuse
from rentlens.operators.ranking import over
from rentlens.session import run_concurrently


class Check(NamedTuple):
    """SQL expressions for a finding's ``level`` ('ok', 'warning' or 'error') and its ``observed`` metric."""

    level: str
    observed: str

    @classmethod
    def when(cls, level: str, observed: str, condition: str) -> "Check":
        """Build a check that reports ``level`` when ``observed`` satisfies a condition such as ``"> 0"``."""
        return cls(classify({level: f"{observed} {condition}"}, "ok"), observed)


SANITY_CHECKS = {
    "not_a_number": Check.when("error", "not_a_number", "> 0"),
    "infinite": Check.when("error", "infinite", "> 0"),
    "negative": Check.when("error", "negative", "> 0"),
    "constant": Check.when("error", "distinct_values", "= 1"),
    "out_of_range": Check.when("warning", "out_of_range", "> 0"),
    "shifted_mean": Check.when("warning", "mean_diff_pct", "> 20"),
    "wrong_spread": Check.when("warning", "std_ratio", "NOT BETWEEN 0.5D AND 2"),
    "few_values": Check.when("warning", "distinct_values", "BETWEEN 2 AND 9"),
}
OVERFITTING_CHECKS = {
    "mae_ratio": Check("mae_level", "mae_ratio"),
    "r2_gap": Check("r2_level", "r2_gap"),
    "too_perfect": Check("IF(too_perfect, 'warning', 'ok')", "train_r2"),
    "worse_than_mean": Check("IF(worse_than_mean, 'error', 'ok')", "val_r2"),
}
IMPORTANCE_WARNINGS = {
    "one_dominates": "max(importance) OVER () > 0.5D * sum(importance) OVER ()",
    "mostly_unused": "avg(double(importance = 0)) OVER () > 0.5D",
    "too_uniform": "count(*) OVER () > 10 AND stddev_pop(importance) OVER () < 0.1D * avg(importance) OVER ()",
}


def grade_overfitting(predictions: DataFrame) -> DataFrame:
    """Grade the train/validation performance gap as 'ok', 'warning' or 'error' for each run that has both splits."""
    split_metrics_df = aggregate(
        predictions.filter("split IN ('train', 'val')"),
        ["run_id", "split"],
        mae=MAE,
        r2=R2,
    )
    run_metrics_df = aggregate(
        split_metrics_df,
        ["run_id"],
        **{
            f"{split}_{metric}": f"max(IF(split = '{split}', {metric}, NULL))"
            for metric in ("mae", "r2")
            for split in ("train", "val")
        },
    )
    return derive_columns(
        run_metrics_df.filter("train_mae IS NOT NULL AND val_mae IS NOT NULL"),
        mae_ratio="try_divide(val_mae, train_mae)",
        r2_gap="train_r2 - val_r2",
        mae_level=classify(
            {"ok": "mae_ratio <= 1.105D", "warning": "mae_ratio <= 1.3D"}, "error"
        ),
        r2_level=classify(
            {"error": "r2_gap > 0.15D", "warning": "r2_gap > 0.1125D"}, "ok"
        ),
        too_perfect="train_r2 > 0.99D",
        worse_than_mean="val_r2 < 0",
        passed="mae_level != 'error' AND r2_level != 'error' AND NOT worse_than_mean",
    )


def check_predictions(predictions: DataFrame) -> DataFrame:
    """Check each run for invalid, out-of-range, biased, low-variance or constant output. Accepts null and non-finite values."""
    pairs_df = derive_columns(
        predictions,
        usable=finite_or_null("predicted"),
        y=f"IF(usable IS NOT NULL, {finite_or_null('actual')}, NULL)",
        x="IF(y IS NOT NULL, usable, NULL)",
    )
    run_metrics_df = aggregate(
        pairs_df,
        ["run_id"],
        n="count(*)",
        not_a_number="count_if(predicted IS NULL OR isnan(predicted))",
        infinite="count_if(abs(predicted) = double('inf'))",
        out_of_range="count_if(usable NOT BETWEEN 0.5D AND 200)",
        negative="count_if(usable < 0)",
        distinct_values="count(DISTINCT usable)",
        mean_diff_pct="try_divide(100 * abs(avg(x) - avg(y)), avg(y))",
        std_ratio=f"IF(NOT ({has_multiple_values('x')} AND {has_multiple_values('y')}), 0D, try_divide(stddev_pop(x), stddev_pop(y)))",
    )
    return derive_columns(
        run_metrics_df,
        errors=count_true(
            f"{check.level} = 'error'" for check in SANITY_CHECKS.values()
        ),
        warnings=count_true(
            f"{check.level} = 'warning'" for check in SANITY_CHECKS.values()
        ),
        passed="errors = 0",
    )


def flag_importances(importances: DataFrame) -> DataFrame:
    """Add warning flags for the overall ``importance`` distribution. Expects one row per feature."""
    return derive_columns(importances, **IMPORTANCE_WARNINGS)


def audit_coefficients(coefficients: DataFrame) -> DataFrame:
    """Rank a linear model's features by absolute ``coefficient`` and apply ``flag_importances``.

    A model with more than ten features whose coefficients are all zero is flagged as ``too_uniform``.
    """
    ranked_df = derive_columns(
        derive_columns(coefficients, importance="abs(coefficient)"),
        share="try_divide(importance, sum(importance) OVER ())",
        rank=f"row_number() {over([], ['importance DESC', 'feature'])}",
    )
    return derive_columns(
        flag_importances(ranked_df),
        too_uniform="too_uniform OR count(*) OVER () > 10 AND share IS NULL",
    )


def model_findings(predictions: DataFrame, sanity_filter: str = "true") -> DataFrame:
    """Return each run's errors and warnings: overfitting, validation residuals, and sanity checks on ``sanity_filter`` rows."""
    val_df = materialize_for_reuse(predictions.filter(IS_VAL))
    moment_checks = {
        code: Check.when("warning", *rule) for code, rule in RESIDUAL_WARNINGS.items()
    }
    variance_check = {
        "uneven_variance": Check("IF(is_uneven, 'warning', 'ok')", "variance_ratio")
    }
    normality_check = {
        "not_normal": Check("IF(looks_normal, 'ok', 'warning')", "anderson_darling")
    }
    finding_dfs = run_concurrently(
        predictions.sparkSession,
        lambda: _run_checks(
            grade_overfitting(compared(predictions)), "overfitting", OVERFITTING_CHECKS
        ),
        lambda: _run_checks(
            check_predictions(predictions.filter(sanity_filter)),
            "predictions",
            SANITY_CHECKS,
        ),
        lambda: _run_checks(
            describe_residuals(compared(val_df)), "residuals", moment_checks
        ),
        lambda: _run_checks(
            variance_by_quartile(compared(val_df)).filter("bin_no = 1"),
            "residuals",
            variance_check,
        ),
        lambda: _run_checks(normality(compared(val_df)), "residuals", normality_check),
    )
    return reduce(DataFrame.union, finding_dfs)


def audit_model(predictions: DataFrame, importances: DataFrame) -> list[Finding]:
    """Audit a single model's train and validation predictions (one per ``property_id``) and feature importances."""
    log_df = derive_columns(predictions, run_id="0L", prediction_id="property_id")
    finding_rows, importance_flags = run_concurrently(
        predictions.sparkSession,
        lambda: model_findings(log_df, IS_VAL).drop("run_id").collect(),
        lambda: flag_importances(importances).first(),
    )
    findings = [Finding(*row) for row in sorted(finding_rows)]
    return findings + [
        Finding("importance", code, "warning")
        for code in IMPORTANCE_WARNINGS
        if importance_flags[code]
    ]


def _run_checks(
    run_metrics_df: DataFrame, check_name: str, checks: Mapping[str, Check]
) -> DataFrame:
    """Evaluate ``checks`` on one row of metrics per run, returning a row for each result that is not 'ok'."""
    outcome_exprs = {
        subject: f"struct({check.level} AS level, double({check.observed}) AS observed)"
        for subject, check in checks.items()
    }
    return project(
        melt(run_metrics_df, ["run_id"], outcome_exprs, "subject", "outcome").filter(
            "outcome.level != 'ok'"
        ),
        "run_id",
        check_name=literal(check_name),
        subject="subject",
        level="outcome.level",
        observed="outcome.observed",
    )
