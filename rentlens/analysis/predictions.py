"""Deduplicate, filter and enrich the prediction log, which may contain duplicate rows and missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rentlens.functions.numeric import is_finite
from rentlens.operators.frames import derive_columns, project
from rentlens.operators.joins import lookup_join
from rentlens.operators.ranking import first_per_group


def deduplicate_predictions(prediction_log: DataFrame, *columns: str) -> DataFrame:
    """Return distinct predictions with their run, actual and predicted values, and any extra ``columns``."""
    return project(
        prediction_log, "prediction_id", "run_id", "actual", "predicted", *columns
    ).distinct()


def compared(predictions: DataFrame) -> DataFrame:
    """Keep rows with finite actual and predicted values and add ``residual``, which is positive for overpredictions."""
    valid_df = predictions.filter(f"{is_finite('actual')} AND {is_finite('predicted')}")
    return derive_columns(valid_df, residual="predicted - actual")


def latest_per_property(prediction_log: DataFrame) -> DataFrame:
    """Return the latest prediction for each property across all runs."""
    return first_per_group(
        prediction_log, ["property_id"], ["scored_at DESC", "prediction_id DESC"]
    )


def join_property_records(
    predictions: DataFrame,
    records: DataFrame,
    columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``columns`` from the property records onto predictions. A property may have any number of predictions."""
    return lookup_join(
        predictions, project(records, "property_id", *columns), ["property_id"], how
    )
