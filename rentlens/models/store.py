"""Model persistence. Each directory holds a model, the feature state it was trained with, and JSON metadata."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rentlens.features.matrix import FeatureState
from rentlens.functions.sql import literal
from rentlens.models.ensemble import TreeEnsemble
from rentlens.models.linear import LinearModel
from rentlens.models.network import Network
from rentlens.operators.frames import derive_columns
from rentlens.sources.saved_state import load_state, save_state
from rentlens.storage import exists, list_names, read_json, timestamp, write_json

logger = logging.getLogger(__name__)

# SQL templates that convert model output back to the target scale. The exponent is capped to avoid overflow.
LABEL_INVERSE_TRANSFORMS = {
    "none": "{}",
    "log1p": "greatest(0D, expm1(least({}, 700D)))",
}
_TIMESTAMP_LENGTH = len(timestamp())


@dataclass(frozen=True)
class Predictor:
    """A trained model with the feature state and label transform needed for inference."""

    kind: str
    model: TreeEnsemble | Network | LinearModel
    features: FeatureState
    label_transform: str = "none"

    def predict_rows(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add predictions on the original target scale to rows that already have ``features``."""
        return derive_columns(
            self.model.predict(df, output_col),
            **{
                output_col: LABEL_INVERSE_TRANSFORMS[self.label_transform].format(
                    output_col
                )
            },
        )

    def predict(
        self, buildings: DataFrame, keep_cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Add ``predicted`` to new buildings, keeping only ``keep_cols`` if given. Any record column may be missing."""
        return self.predict_rows(
            self.features.with_features(buildings, keep_cols)
        ).drop("features")


@dataclass(frozen=True)
class SavedModel:
    """A predictor loaded from ``path``, with its metadata."""

    path: str
    predictor: Predictor
    metadata: dict

    def predict_with_spread(self, buildings: DataFrame) -> DataFrame:
        """Compute features for new buildings and score them with ``rows_with_spread``."""
        return self.rows_with_spread(
            self.predictor.features.with_features(buildings)
        ).drop("features")

    def rows_with_spread(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` and ``tree_std``. Only forests have per-tree variance; other models use validation MAE."""
        if self.predictor.kind == "forest":
            return self.predictor.model.predict_with_spread(df)
        val_mae = self.metadata["validation_metrics"].get("mae")
        return derive_columns(
            self.predictor.predict_rows(df), tree_std=f"double({literal(val_mae)})"
        )


def save_predictor(
    spark: SparkSession, predictor: Predictor, models_dir: str, target: str = "rent"
) -> tuple[str, Predictor]:
    """Save to a new timestamped path in ``models_dir``; return the path and the reloaded predictor."""
    path = f"{models_dir}/{target}_{predictor.kind}_{timestamp()}"
    save_state(spark, predictor, path)
    return path, load_state(spark, path)


def publish_metadata(spark: SparkSession, path: str, **metadata: object) -> None:
    """Write a saved model's metadata. Until it exists, ``find_latest_model`` skips the model as incomplete."""
    write_json(
        spark,
        f"{path}/metadata.json",
        {"training_date": datetime.now(UTC).isoformat(), **metadata},
    )
    logger.info("Saved the model %s", path)


def find_latest_model(
    spark: SparkSession, models_dir: str, target: str = "rent", kind: str | None = None
) -> str | None:
    """Return the path of the latest published model for ``target``, optionally filtered by ``kind``, or None."""
    names = [
        name
        for name in list_names(spark, models_dir)
        if name.startswith(f"{target}_{kind or ''}")
    ]
    latest_first = sorted(
        names, key=lambda name: name[-_TIMESTAMP_LENGTH:], reverse=True
    )
    return next(
        (
            f"{models_dir}/{name}"
            for name in latest_first
            if exists(spark, f"{models_dir}/{name}/metadata.json")
        ),
        None,
    )


def load_model(
    spark: SparkSession,
    location: str,
    metadata_path: str | None = None,
    target: str = "rent",
    kind: str | None = None,
) -> SavedModel:
    """Load the model at ``location``, or the latest one if ``location`` is a directory of models."""
    path = (
        location
        if exists(spark, f"{location}/state.json")
        else find_latest_model(spark, location, target, kind)
    )
    predictor = load_state(spark, path) if path else None
    if predictor is None or kind not in (None, predictor.kind):
        raise FileNotFoundError(f"No saved {target} {kind or 'model'} in {location}")
    return SavedModel(
        path, predictor, read_json(spark, metadata_path or f"{path}/metadata.json")
    )
