"""Accuracy metrics for logged models. Unless noted, functions take the output of ``predictions.compared``."""

from pyspark.sql import DataFrame

from rentlens.analysis.predictions import join_property_records
from rentlens.columns import IS_HELD_OUT, IS_VAL
from rentlens.functions.grading import (
    generalization_grades,
    confidence,
    is_hard_to_price,
)
from rentlens.functions.metrics import (
    ABS_ERROR,
    ACCURACY,
    MAE,
    R2,
    RMSE,
    WITHIN_DAYS,
    share,
    share_within,
)
from rentlens.functions.numeric import finite_or_null, is_finite
from rentlens.functions.sql import classify, literal
from rentlens.operators.frames import aggregate, derive_columns, melt, project
from rentlens.operators.joins import lookup_join, materialize_for_reuse
from rentlens.operators.quantiles import Quantile, summarize
from rentlens.operators.ranking import over, top_per_group
from rentlens.session import as_of
from rentlens.storage import materialize_as_parquet

RENT_ACCURACY = ACCURACY | {
    "within_5pct": share_within(0.05),
    "within_10pct": share_within(0.1),
    "within_1_dollar": share(f"{ABS_ERROR} < 1"),
}
DAYS_ACCURACY = {
    "n": "count(*)",
    "mae": MAE,
    "median_ae": Quantile(ABS_ERROR),
    "rmse": RMSE,
    "r2": R2,
} | WITHIN_DAYS
_SPLIT_OR_UNKNOWN = "coalesce(split, 'unknown')"


def rent_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute error metrics and within-tolerance rates per run and split."""
    return aggregate(
        derive_columns(predictions, split=_SPLIT_OR_UNKNOWN),
        ["run_id", "split"],
        **RENT_ACCURACY,
    )


def days_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute days-on-market accuracy per run and split. ``is_best`` flags the lowest median validation error."""
    clipped_df = materialize_for_reuse(
        project(
            predictions,
            "run_id",
            "actual",
            split=_SPLIT_OR_UNKNOWN,
            predicted="greatest(predicted, 0D)",
        )
    )
    rank_expr = f"row_number() {over(['split'], ['median_ae', 'run_id'])}"
    return derive_columns(
        summarize(clipped_df, ["run_id", "split"], DAYS_ACCURACY),
        is_best=f"split = 'val' AND {rank_expr} = 1",
    )


def held_out_metrics(predictions: DataFrame, model_col: str) -> DataFrame:
    """Return one row per ``model_col`` value, with ``val_*`` and ``test_*`` metrics and generalization grades."""
    metrics = RENT_ACCURACY | {"mean_rent": "avg(actual)"}
    split_metrics_df = aggregate(
        predictions.filter(IS_HELD_OUT), [model_col, "split"], **metrics
    )
    model_metrics_df = aggregate(
        split_metrics_df,
        [model_col],
        **{
            f"{split}_{name}": f"max(IF(split = '{split}', {name}, NULL))"
            for split in ("val", "test")
            for name in metrics
        },
    )
    return derive_columns(
        model_metrics_df,
        **generalization_grades(
            "val_mae", "val_r2", "test_mae", "test_r2", "test_mean_rent"
        ),
    )


def leaderboard(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank runs by validation R-squared and report how well each generalizes to the test split."""
    metrics_df = held_out_metrics(predictions, "run_id").filter("val_n > 0")
    with_kind_df = metrics_df.join(
        project(runs, "run_id", "model_kind"), "run_id", "left"
    )
    return project(
        derive_columns(
            with_kind_df, rank=f"row_number() {over([], ['val_r2 DESC', 'run_id'])}"
        ),
        "run_id",
        "model_kind",
        "val_mae",
        "val_r2",
        "test_mae",
        "test_r2",
        "rank",
        "overfit_warning",
        "generalization",
        "usefulness",
    )


def compare_to_baseline(
    predictions: DataFrame, runs: DataFrame, baseline_kind: str = "forest"
) -> DataFrame:
    """Compare every other run with the baseline on five validation metrics, setting ``beats_baseline`` for each.

    The baseline is the ``baseline_kind`` run with the lowest validation MAE. The result is empty if there is none.
    """
    metrics = {
        name: RENT_ACCURACY[name]
        for name in ("mae", "rmse", "r2", "mape", "within_10pct")
    }
    metrics_df = aggregate(predictions.filter(IS_VAL), ["run_id"], **metrics)
    with_kind_df = metrics_df.join(
        project(runs, "run_id", "model_kind"), "run_id", "left"
    )
    baseline_candidate = (
        f"IF(model_kind = {literal(baseline_kind)}, struct(mae, run_id, value), NULL)"
    )
    with_baseline_df = derive_columns(
        melt(
            with_kind_df,
            ["run_id", "model_kind", "mae"],
            list(metrics),
            "metric",
            "value",
        ),
        baseline=f"min({baseline_candidate}) {over(['metric'])}",
    )
    return project(
        with_baseline_df.filter("run_id != baseline.run_id"),
        "run_id",
        "model_kind",
        "metric",
        "value",
        baseline_run_id="baseline.run_id",
        baseline_value="baseline.value",
        beats_baseline="IF(metric IN ('r2', 'within_10pct'), value > baseline_value, value < baseline_value)",
    )


def bias_summary(predictions: DataFrame) -> DataFrame:
    """Summarize prediction bias and absolute error percentiles per run. Error is actual minus predicted."""
    run_stats_df = summarize(
        materialize_for_reuse(
            project(predictions, "run_id", error="actual - predicted")
        ),
        ["run_id"],
        {
            "n": "count(*)",
            "mean_error": "avg(error)",
            "median_error": Quantile("error"),
            "overestimated": "count_if(error < 0)",
            "underestimated": "count_if(error > 0)",
            **{
                f"p{percentile}": Quantile("abs(error)", percentile / 100)
                for percentile in (25, 50, 75, 95)
            },
            "max_abs_error": "max(abs(error))",
            "over_3": "count_if(abs(error) > 3)",
            "over_5": "count_if(abs(error) > 5)",
        },
    )
    return derive_columns(
        run_stats_df,
        is_biased="abs(mean_error) > 0.1D",
        is_lopsided="abs(overestimated - underestimated) / n > 0.1D",
    )


def best_and_worst_predictions(
    predictions: DataFrame, records: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each run's best and worst predictions, and whether they share a market, type or price level."""
    errors_df = materialize_for_reuse(derive_columns(predictions, abs_error=ABS_ERROR))
    unpivoted_df = melt(
        errors_df,
        errors_df.columns,
        {"worst": "-abs_error", "best": "abs_error"},
        "side",
        "merit",
    )
    top_df = top_per_group(
        unpivoted_df, ["run_id", "side"], ["merit", "prediction_id"], top_n
    )
    with_run_rent_df = materialize_as_parquet(
        top_df.join(aggregate(errors_df, ["run_id"], run_rent="avg(actual)"), "run_id")
    )
    side_mean_rent = f"avg(actual) {over(['run_id', 'side'])}"
    return project(
        join_property_records(
            with_run_rent_df, records, ["market_name", "secondary_type"]
        ),
        "run_id",
        "side",
        "rank",
        "prediction_id",
        "property_id",
        "market_name",
        "secondary_type",
        "actual",
        "predicted",
        "abs_error",
        same_market=f"int(count(market_name) {over(['run_id', 'side', 'market_name'])})",
        same_type=f"int(count(secondary_type) {over(['run_id', 'side', 'secondary_type'])})",
        price_tilt=classify(
            {
                "high": f"{side_mean_rent} > 1.2D * run_rent",
                "low": f"{side_mean_rent} < 0.8D * run_rent",
            },
            "none",
        ),
    )


def confidence_summary(
    predictions: DataFrame, records: DataFrame, markets: DataFrame
) -> DataFrame:
    """Summarize prediction counts, values and MAE per run and confidence grade. Actual values may be missing."""
    buildings_df = project(
        records, "property_id", "market_name", "secondary_type", "year_built"
    )
    is_hard_expr = is_hard_to_price(as_of(records.sparkSession))
    flagged_df = derive_columns(
        lookup_join(buildings_df, markets, ["market_name"]), is_hard=is_hard_expr
    )
    joined_df = join_property_records(
        predictions.filter(is_finite("predicted")), flagged_df, ["is_hard"], "inner"
    )
    metrics = {
        "mean_predicted": "avg(predicted)",
        "median_predicted": Quantile("predicted"),
        "min_predicted": "min(predicted)",
        "max_predicted": "max(predicted)",
        "mae": MAE,
    }
    confidence_expr = confidence("predicted", "is_hard")
    graded_df = materialize_for_reuse(
        project(
            joined_df,
            "run_id",
            "predicted",
            actual=finite_or_null("actual"),
            confidence=confidence_expr,
        )
    )
    summary_df = summarize(
        graded_df, ["run_id", "confidence"], {"n": "count(*)"} | metrics
    )
    with_share_df = derive_columns(summary_df, share=f"n / sum(n) {over(['run_id'])}")
    return project(with_share_df, "run_id", "confidence", "n", "share", *metrics)
