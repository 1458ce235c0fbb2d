"""Accuracy metrics and error analysis for logged models. Redelivered prediction rows are deduplicated."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rentlens.analysis import accuracy, segments
from rentlens.analysis.attribution import attribute_by_weights
from rentlens.analysis.predictions import compared, deduplicate_predictions
from rentlens.audits.models import check_predictions, grade_overfitting, model_findings
from rentlens.session import run_concurrently
from rentlens.sources import run_metadata
from rentlens.sources.reports import JobOutput
from rentlens.sources.tables import Tables
from rentlens.storage import materialize


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged metrics of every model run, flagging the latest run of each model kind."""
    return run_metadata.model_registry(Tables(spark, data_dir)["model_runs"])


def rent_accuracy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and hit rates for each rent model and split."""
    return accuracy.rent_accuracy(
        _load_rent_predictions(Tables(spark, data_dir), "split")
    )


def dom_accuracy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy for each days-on-market model and split, using metrics suited to a skewed target."""
    return accuracy.days_accuracy(
        compared(
            deduplicate_predictions(
                Tables(spark, data_dir).raw("dom_predictions"), "split"
            )
        )
    )


def overfitting_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the gap between each rent model's training and validation errors."""
    return grade_overfitting(_load_rent_predictions(Tables(spark, data_dir), "split"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rent models on the validation split and report how well each generalizes to the test split."""
    tables = Tables(spark, data_dir)
    return accuracy.leaderboard(
        _load_rent_predictions(tables, "split"), tables["model_runs"]
    )


def prediction_sanity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rent models with invalid, out-of-range, shifted, low-variance or constant predictions."""
    return check_predictions(
        deduplicate_predictions(Tables(spark, data_dir).raw("rent_predictions"))
    )


def model_validation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the overfitting, sanity and residual checks on every rent model, and write the findings to one CSV report."""
    findings_df = materialize(
        model_findings(
            deduplicate_predictions(
                Tables(spark, data_dir).raw("rent_predictions"), "split"
            )
        )
    )
    JobOutput(spark, output_dir).write_csv(
        "model_findings", findings_df.orderBy("run_id", "check_name", "subject")
    )
    return findings_df


def baseline_comparison(
    spark: SparkSession, data_dir: str, baseline_kind: str = "forest"
) -> DataFrame:
    """Compare each rent model with the best ``baseline_kind`` model on each validation metric."""
    tables = Tables(spark, data_dir)
    return accuracy.compare_to_baseline(
        _load_rent_predictions(tables, "split"), tables["model_runs"], baseline_kind
    )


def systematic_bias_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rent model over- or underpredicts, with exact quantiles of its absolute errors."""
    return accuracy.bias_summary(_load_rent_predictions(Tables(spark, data_dir)))


def extreme_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rent model's ten worst and ten best predictions, with their shared characteristics."""
    tables = Tables(spark, data_dir)
    return accuracy.best_and_worst_predictions(
        _load_rent_predictions(tables, "property_id"), tables["property_records"]
    )


def confidence_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rent prediction error by confidence level, to check that higher confidence means lower error."""
    tables = Tables(spark, data_dir)
    predictions_df = deduplicate_predictions(
        tables.raw("rent_predictions"), "property_id"
    )
    return accuracy.confidence_summary(
        predictions_df, tables["property_records"], tables["markets"]
    )


def error_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rent model's error and bias by market, building type and price band."""
    tables = Tables(spark, data_dir)
    return segments.error_and_bias(
        _load_rent_predictions(tables, "property_id"), tables["property_records"]
    )


def error_segmentation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each rent model's accuracy by market, type, price range and age, and write one CSV per dimension."""
    tables = Tables(spark, data_dir)
    return write_segment_reports(
        _load_rent_predictions(tables, "property_id"),
        tables["property_records"],
        JobOutput(spark, output_dir),
    )


def write_segment_reports(
    predictions: DataFrame, property_records: DataFrame, output: JobOutput
) -> DataFrame:
    """Write ``errors_by_<dimension>`` for every dimension, sorted by descending MAE, and return all segments."""
    segment_metrics_df = materialize(
        segments.segment_accuracy(predictions, property_records)
    )

    def write_dimension_report(dimension: str) -> None:
        output.write_csv(
            f"errors_by_{dimension}",
            segment_metrics_df.filter(f"dimension = '{dimension}'").orderBy(
                "mae", ascending=False
            ),
        )

    run_concurrently(
        output.spark,
        *(
            partial(write_dimension_report, dimension)
            for dimension in segments.DIMENSIONS
        ),
    )
    return segment_metrics_df


def segment_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rent model's most and least accurate segments by market, type, price range and age."""
    tables = Tables(spark, data_dir)
    return segments.best_and_worst_segments(
        _load_rent_predictions(tables, "property_id"), tables["property_records"]
    )


def error_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the building features that correlate with each rent model's error magnitude."""
    tables = Tables(spark, data_dir)
    return segments.error_correlations(
        _load_rent_predictions(tables, "property_id"), tables["property_records"]
    )


def market_type_error_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rent model's error matrix by market and building type, including row and column margins."""
    tables = Tables(spark, data_dir)
    return segments.market_type_matrix(
        _load_rent_predictions(tables, "property_id"), tables["property_records"]
    )


def weak_market_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each rent model's highest-error markets, which need more data or a dedicated model."""
    tables = Tables(spark, data_dir)
    return segments.weak_markets(
        _load_rent_predictions(tables, "property_id"), tables["property_records"]
    )


def weighted_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each logged prediction's difference from the base rent to features, using its model's saved weights."""
    tables = Tables(spark, data_dir)
    predictions_df = deduplicate_predictions(
        tables.raw("rent_predictions"), "property_id"
    )
    weights_df = run_metadata.feature_weights(tables["model_runs"])
    return attribute_by_weights(predictions_df, weights_df, tables["property_records"])


def _load_rent_predictions(tables: Tables, *columns: str) -> DataFrame:
    return compared(deduplicate_predictions(tables.raw("rent_predictions"), *columns))
