"""Save a trained model together with its evaluation metrics and metadata."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from rentlens.analysis.accuracy import RENT_ACCURACY
from rentlens.columns import IS_HELD_OUT
from rentlens.features.matrix import ModelMatrix
from rentlens.models.ensemble import TreeEnsemble
from rentlens.models.store import Predictor, publish_metadata, save_predictor
from rentlens.operators.frames import aggregate, collect_as_dicts, project
from rentlens.session import run_concurrently
from rentlens.storage import materialize

TOP_FEATURES = 20


class Release(NamedTuple):
    """The held-out predictions of a saved and reloaded model, and its published metadata."""

    predictions: DataFrame
    metadata: dict


def release_rent_model(
    matrix: ModelMatrix, predictor: Predictor, models_dir: str, **extra_metadata: object
) -> Release:
    """Save a rent model, evaluate the reloaded copy on the held-out rows, and publish its metadata."""
    path, reloaded = save_predictor(matrix.rows.sparkSession, predictor, models_dir)
    scored_df = reloaded.predict_rows(matrix.rows.filter(IS_HELD_OUT))
    predictions = materialize(
        project(scored_df, "property_id", "split", "actual", "predicted")
    )
    metrics = {
        row.pop("split"): row
        for row in collect_as_dicts(aggregate(predictions, ["split"], **RENT_ACCURACY))
    }
    return Release(
        predictions, publish_model(matrix, reloaded, path, metrics, **extra_metadata)
    )


def publish_model(
    matrix: ModelMatrix,
    predictor: Predictor,
    path: str,
    metrics: Mapping[str, dict],
    top: int = TOP_FEATURES,
    **extra_metadata: object,
) -> dict:
    """Write and return the metadata of the model saved at ``path``. ``metrics`` is keyed by split."""
    spark = matrix.rows.sparkSession
    train_count, importances = run_concurrently(
        spark,
        matrix.train.count,
        lambda: top_features(predictor.model, matrix.names, top),
    )
    metadata = {
        "model_kind": predictor.kind,
        "label_transform": predictor.label_transform,
        **extra_metadata,
        "feature_count": len(matrix.names),
        "training_samples": train_count,
        "validation_samples": metrics.get("val", {}).get("n", 0),
        "test_samples": metrics.get("test", {}).get("n", 0),
        "validation_metrics": metrics.get("val", {}),
        "test_metrics": metrics.get("test", {}),
        "top_features": importances,
        "feature_names": matrix.names,
    }
    publish_metadata(spark, path, **metadata)
    return metadata


def top_features(
    model: object, feature_names: Sequence[str], limit: int = TOP_FEATURES
) -> list[dict]:
    """Return the most important features of a tree ensemble, or an empty list for other models."""
    if not isinstance(model, TreeEnsemble):
        return []
    return sorted(
        collect_as_dicts(model.importances(feature_names)), key=lambda row: row["rank"]
    )[:limit]
