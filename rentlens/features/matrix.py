"""Model matrices: a label and a leakage-free ``features`` vector whose layout is fitted on the training split."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rentlens.columns import (
    CATEGORY_COLUMNS,
    IS_TRAIN,
    IS_VAL,
    RENT_LEAKAGE_COLUMNS,
    SPLITS,
)
from rentlens.features.encoding import distinct_levels
from rentlens.features.imputation import DONOR_IMPUTED_COLUMNS
from rentlens.features.pipeline import (
    FeaturePipeline,
    days_on_market_recipe,
    rent_recipe,
)
from rentlens.features.temporal import Temporal
from rentlens.features.vectors import DENSE_FEATURES_SQL, element, vector
from rentlens.functions.sql import literal, is_in, quoted
from rentlens.operators.frames import (
    aggregate,
    conform_to_schema,
    derive_columns,
    numeric_columns,
    existing_columns,
    project,
)
from rentlens.operators.partitions import repartition_if_small
from rentlens.storage import materialize

# Row identifiers and columns that would leak the rent target.
EXCLUDED_FEATURES = (
    "property_id",
    "rent",
    "log_rent",
    "rent_is_outlier_low",
    "rent_is_outlier_high",
    "rent_per_parking",
    "clipped_values",
    *RENT_LEAKAGE_COLUMNS,
)
RANDOMLY_IMPUTED_FEATURES = (
    *DONOR_IMPUTED_COLUMNS,
    "parking_ratio_is_outlier_low",
    "parking_ratio_is_outlier_high",
)
# Every level name is saved with the model, so reject categorical columns with identifier-like cardinality.
MAX_INDICATORS = 1_000_000


@dataclass(frozen=True)
class FeatureLayout:
    """The numeric columns and one-hot encoded category levels that make up ``features``."""

    numbers: Sequence[str]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def learn(
        cls,
        features_df: DataFrame,
        train_df: DataFrame,
        excluded: Sequence[str] = EXCLUDED_FEATURES,
    ) -> "FeatureLayout":
        """Select the numeric columns not in ``excluded`` and each categorical's training levels, dropping the first.

        Only the schema of ``features_df`` is used, so it is never computed; the levels are read from ``train_df``.
        """
        categorical_columns = sorted(
            existing_columns(features_df, (*CATEGORY_COLUMNS, "construction_era"))
        )
        level_rows = (
            sorted(
                distinct_levels(Temporal().apply(train_df), categorical_columns).take(
                    MAX_INDICATORS + 1
                )
            )
            if categorical_columns
            else []
        )
        if len(level_rows) > MAX_INDICATORS:
            raise ValueError(
                f"More than {MAX_INDICATORS} category levels; bucket the rare labels first."
            )
        levels = {
            name: [level for column, level in level_rows if column == name][1:]
            for name in categorical_columns
        }
        return cls(
            [name for name in numeric_columns(features_df) if name not in excluded],
            levels,
        )

    @property
    def names(self) -> list[str]:
        """The name of each element of ``features``."""
        return [
            *self.numbers,
            *(
                f"{name}_{level}"
                for name, levels in self.levels.items()
                for level in levels
            ),
        ]

    def vector(self) -> str:
        """Build the SQL expression for ``features``. Nulls become 0, as do all indicators of an unseen category."""
        active_indices, indicator_count = [], 0
        for name, levels in self.levels.items():
            if levels:
                position = (
                    f"nullif(array_position({literal(levels)}, {quoted(name)}), 0)"
                )
                active_indices.append(
                    f"coalesce({position} + {indicator_count}, 0) - 1"
                )
                indicator_count += len(levels)
        return vector(
            (f"coalesce(double({quoted(name)}), 0D)" for name in self.numbers),
            active_indices,
            indicator_count,
        )


@dataclass(frozen=True)
class FeatureState:
    """The fitted pipeline and layout needed to compute a model's ``features`` for new buildings."""

    pipeline: FeaturePipeline
    layout: FeatureLayout

    def with_features(
        self, buildings_df: DataFrame, passthrough_columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return ``passthrough_columns`` (all columns by default) unchanged, plus ``features``, without refitting."""
        passthrough_struct = f"struct({', '.join(map(quoted, passthrough_columns or buildings_df.columns))})"
        features_df = self.pipeline.apply_to_new(
            derive_columns(
                repartition_if_small(buildings_df), _given=passthrough_struct
            ),
            ["_given"],
        )
        return features_df.selectExpr("_given.*", f"{self.layout.vector()} AS features")


@dataclass(frozen=True)
class ModelMatrix:
    """Model input ``rows`` with ``property_id``, ``split``, ``label``, ``actual`` (the raw target) and ``features``."""

    rows: DataFrame
    state: FeatureState

    @property
    def names(self) -> list[str]:
        """The feature names in order."""
        return self.state.layout.names

    @property
    def train(self) -> DataFrame:
        """The training split."""
        return self.rows.filter(IS_TRAIN)

    @property
    def val(self) -> DataFrame:
        """The validation split, used for model selection and explanation."""
        return self.rows.filter(IS_VAL)

    def profile(self) -> DataFrame:
        """Return each feature's mean per split; null for randomly imputed features, whose means are uninformative."""
        exploded_df = self.rows.selectExpr(
            "split", f"posexplode({DENSE_FEATURES_SQL}) AS (slot, value)"
        )
        means_df = aggregate(
            exploded_df, ["slot", "split"], n="count(*)", mean="avg(value)"
        )
        return project(
            derive_columns(means_df, feature=f"{literal(self.names)}[slot]"),
            "feature",
            "split",
            "n",
            mean_value=f"IF({is_in('feature', RANDOMLY_IMPUTED_FEATURES)}, NULL, mean)",
        )


def engineer_rent_features(
    records_df: DataFrame, fixed_ranges: bool = False
) -> tuple[FeaturePipeline, DataFrame]:
    """Fit the rent pipeline and return it with its feature table, where ``_stored`` holds the uncapped rent."""
    return FeaturePipeline.learn(
        _with_stored_target(records_df, "rent"), rent_recipe(fixed_ranges)
    )


def assemble_rent_matrix(
    records_df: DataFrame, pipeline: FeaturePipeline, features_df: DataFrame
) -> ModelMatrix:
    """Build the matrix from the ``engineer_rent_features`` rows with a non-null rent, labeled with the capped rent."""
    state = FeatureState(
        pipeline, FeatureLayout.learn(features_df, records_df.filter(IS_TRAIN))
    )
    return _assemble(state, features_df, _rent_label(features_df))


def rent_matrix(records_df: DataFrame, fixed_ranges: bool = False) -> ModelMatrix:
    """Build the matrix that all rent models train on. ``fixed_ranges`` clips outliers instead of winsorizing."""
    return assemble_rent_matrix(
        records_df, *engineer_rent_features(records_df, fixed_ranges)
    )


def rent_matrix_from_state(records_df: DataFrame, state: FeatureState) -> ModelMatrix:
    """Build the rent matrix for stored records from a saved feature state, without refitting."""
    features_df = state.pipeline.apply(
        _with_stored_target(repartition_if_small(records_df), "rent")
    )
    return _assemble(state, features_df, _rent_label(features_df))


def days_on_market_matrix(records_df: DataFrame) -> ModelMatrix:
    """Build the matrix of records with known days on market, labeled with ln(1 + days) to reduce right skew."""
    pipeline, features_df = FeaturePipeline.learn(
        _with_stored_target(records_df, "days_on_market"), days_on_market_recipe()
    )
    layout = FeatureLayout.learn(
        features_df, records_df.filter(IS_TRAIN), (*EXCLUDED_FEATURES, "days_on_market")
    )
    return _assemble(
        FeatureState(pipeline, layout),
        features_df,
        "IF(_stored.target >= 0, log1p(_stored.target), NULL)",
    )


def extract_feature_columns(
    df: DataFrame,
    feature_names: Sequence[str],
    selected_features: Sequence[str],
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Extract ``selected_features`` from the ``features`` vector as columns; missing features become null columns."""
    extracted_df = project(
        df,
        *passthrough_columns,
        **{
            name: element(feature_names.index(name))
            for name in selected_features
            if name in feature_names
        },
    )
    return conform_to_schema(
        extracted_df, dict.fromkeys(selected_features, "double"), passthrough_columns
    )


def _with_stored_target(records_df: DataFrame, target: str) -> DataFrame:
    """Copy the raw target into a struct so that no step caps it, drops it or treats it as a feature."""
    return derive_columns(records_df, _stored=f"struct({target} AS target)")


def _rent_label(features_df: DataFrame) -> str:
    return "rent" if "rent" in features_df.columns else "double(NULL)"


def _assemble(
    state: FeatureState, features_df: DataFrame, label_expr: str
) -> ModelMatrix:
    matrix_df = project(
        features_df.filter(f"{label_expr} IS NOT NULL AND {is_in('split', SPLITS)}"),
        "property_id",
        "split",
        label=label_expr,
        actual="_stored.target",
        features=state.layout.vector(),
    )
    return ModelMatrix(materialize(matrix_df), state)
