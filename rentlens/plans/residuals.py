"""Diagnostics and chart data for the residuals (predicted minus actual) of each logged rent model."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.analysis import residuals
from rentlens.analysis.predictions import compared, deduplicate_predictions
from rentlens.sources.tables import Tables


def residual_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moments of the residuals, with warnings for bias, skew and heavy tails."""
    return residuals.describe_residuals(_read_rent_residuals(spark, data_dir))


def residual_variance_by_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for heteroscedasticity by comparing residual variance across prediction quartiles."""
    return residuals.variance_by_quartile(_read_rent_residuals(spark, data_dir))


def residual_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Anderson-Darling normality test on all residuals."""
    return residuals.normality(_read_rent_residuals(spark, data_dir))


def residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions with an absolute residual z-score above 3, for manual review."""
    return residuals.outliers(_read_rent_residuals(spark, data_dir, "property_id"))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of the residuals with the fitted normal density."""
    return residuals.histogram(_read_rent_residuals(spark, data_dir))


def prediction_scatter_grid(
    spark: SparkSession, data_dir: str, step: float = 1.0
) -> DataFrame:
    """Count the predictions in each grid cell of a predicted vs. actual rent scatter plot."""
    return residuals.scatter_grid(_read_rent_residuals(spark, data_dir), step)


def residual_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed density curve of the residuals at 200 points."""
    return residuals.density_curve(_read_rent_residuals(spark, data_dir))


def residual_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each residual with its theoretical normal quantile for a Q-Q plot."""
    return residuals.qq_points(_read_rent_residuals(spark, data_dir))


def residual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the residuals against predicted rent to show which ranges are over- or underpredicted."""
    return residuals.trend(_read_rent_residuals(spark, data_dir))


def _read_rent_residuals(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return compared(
        deduplicate_predictions(
            Tables(spark, data_dir).raw("rent_predictions"), *columns
        )
    )
