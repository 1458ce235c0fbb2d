"""Queries and jobs for individual feature transformations, the full feature pipeline and the model matrices."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.audits.features import audit_features
from rentlens.columns import IS_TRAIN, PREDICTOR_COLUMNS
from rentlens.features.encoding import (
    TargetEncoding,
    one_hot_encode_sparse,
    build_one_hot_index,
)
from rentlens.features.geospatial import (
    NEIGHBOR_RADII_MILES,
    CenterDistance,
    NeighborCounts,
    NeighborCountsPlaceholder,
)
from rentlens.features.imputation import (
    DONOR_IMPUTED_COLUMNS,
    MEDIAN_IMPUTED_COLUMNS,
    ZERO_IMPUTED_COLUMNS,
    ConstantFill,
    DonorFill,
)
from rentlens.features.matrix import (
    ModelMatrix,
    days_on_market_matrix,
    extract_feature_columns,
    rent_matrix,
)
from rentlens.features.outliers import (
    PLAUSIBLE_RANGES,
    WINSORIZED_COLUMNS,
    Clip,
    Winsorize,
)
from rentlens.features.pipeline import FeaturePipeline, rent_recipe
from rentlens.features.ratios import RATIO_FEATURES, Ratios
from rentlens.features.scaling import Standardize
from rentlens.features.temporal import TEMPORAL_FEATURES, Temporal
from rentlens.functions.grading import years_since
from rentlens.operators.frames import conform_to_schema, derive_columns, project
from rentlens.operators.profile import count_nulls
from rentlens.session import as_of, run_concurrently
from rentlens.sources.reports import JobOutput
from rentlens.sources.saved_state import load_state, save_state
from rentlens.sources.tables import Tables
from rentlens.storage import timestamp

_ENGINEERED_OUTPUT_TYPES = {
    "rent": "double",
    "building_age": "double",
    "building_age_was_missing": "int",
    "years_since_sale": "double",
    "construction_era": "string",
    "dist_to_market_center": "double",
    "properties_within_1mi": "bigint",
    "properties_within_5mi": "bigint",
    "log_land_area": "double",
    "floor_area_ratio": "double",
    "distance_age_interaction": "double",
    "density_size_interaction": "double",
    "loading_docks": "double",
    "ceiling_ht": "double",
    "ceiling_ht_was_missing": "int",
    "ceiling_ht_is_outlier_high": "int",
    "parking_ratio": "double",
    "zoning_target_encoded": "double",
    "zoning_frequency": "bigint",
    "flood_map_date_target_encoded": "double",
    "for_sale_price": "double",
}
_DAYS_OUTPUT_FEATURES = (
    "building_age",
    "years_since_sale",
    "dist_to_market_center",
    "properties_within_5mi",
    "land_sf",
    "land_sf_is_outlier_high",
    "floor_area_ratio",
    "parking_per_1000sf",
    "tax_burden",
    "age_size_interaction",
    "zoning_target_encoded",
)


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute building age, construction era, time since last sale and sale season as of a fixed date."""
    records_df = _read_property_records(spark, data_dir)
    return project(
        Temporal.learn(records_df).apply(records_df), "property_id", *TEMPORAL_FEATURES
    )


def market_center_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance in miles from each building to the centroid of its market's training records."""
    records_df = _read_property_records(spark, data_dir)
    distances_df = CenterDistance.learn(records_df.filter(IS_TRAIN)).apply(records_df)
    return project(distances_df, "property_id", "market_name", "dist_to_market_center")


def neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of other buildings within one and five miles of each building."""
    records_df = _read_property_records(spark, data_dir)
    return project(
        NeighborCounts.learn(records_df).apply(records_df),
        "property_id",
        *NEIGHBOR_RADII_MILES,
    )


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log transforms, size ratios and interaction terms from the stored values."""
    records_df = _read_property_records(spark, data_dir)
    stages = [
        [
            Temporal.learn,
            CenterDistance.learn,
            NeighborCountsPlaceholder.learn,
            Ratios.learn,
        ]
    ]
    return project(
        FeaturePipeline.learn(records_df, stages)[1], "property_id", *RATIO_FEATURES
    )


def impute_zero_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute counts with zero and measures with the training median. Unused missing-value flags are null."""
    records_df = _read_property_records(spark, data_dir)
    imputed_df = ConstantFill.learn(records_df.filter(IS_TRAIN)).apply(records_df)
    return _select_with_flags(
        imputed_df, ZERO_IMPUTED_COLUMNS + MEDIAN_IMPUTED_COLUMNS, "was_missing"
    )


def impute_from_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute skewed measures by sampling observed training values. Unused missing-value flags are null."""
    records_df = _read_property_records(spark, data_dir)
    return _select_with_flags(
        DonorFill.learn(records_df.filter(IS_TRAIN)).apply(records_df),
        DONOR_IMPUTED_COLUMNS,
        "was_missing",
    )


def winsorize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorize measures at their exact 1st and 99th training percentiles and flag the capped values."""
    records_df = _read_property_records(spark, data_dir)
    winsorized_df = Winsorize.learn(records_df.filter(IS_TRAIN)).apply(records_df)
    return _select_with_flags(
        winsorized_df, WINSORIZED_COLUMNS, "is_outlier_low", "is_outlier_high"
    )


def clip_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip measures to fixed plausible ranges and count the clipped values in each row."""
    with_age_df = derive_columns(
        _read_property_records(spark, data_dir),
        building_age=years_since("year_built", as_of(spark)),
    )
    return project(
        Clip().apply(with_age_df), "property_id", *PLAUSIBLE_RANGES, "clipped_values"
    )


def target_frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed mean training rent and category frequency per record and high-cardinality column."""
    records_df = _read_property_records(spark, data_dir)
    return TargetEncoding.learn(records_df.filter(IS_TRAIN)).as_rows(
        records_df, "property_id"
    )


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse one-hot encoding of each record, using an index fitted on the training split."""
    records_df = _read_property_records(spark, data_dir)
    return one_hot_encode_sparse(
        records_df, build_one_hot_index(records_df.filter(IS_TRAIN)), "property_id"
    )


def standard_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each measure's training mean and standard deviation, then reload them to standardize all records."""
    records_df = _read_property_records(spark, data_dir)
    state_path = JobOutput(spark, output_dir).path(f"scaling/{timestamp()}")
    save_state(spark, Standardize.learn(records_df.filter(IS_TRAIN)), state_path)
    return project(
        load_state(spark, state_path).apply(records_df),
        "property_id",
        *PREDICTOR_COLUMNS,
    )


def engineer_features_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``engineered_features`` table for all splits, save the fitted pipeline and report the changes.

    Returns a subset of the table's columns. Columns that were dropped or never generated are null.
    """
    records_df = _read_property_records(spark, data_dir)
    output = JobOutput(spark, output_dir)
    pipeline, features_df = FeaturePipeline.learn(records_df, rent_recipe())
    saved_df, (_, nulls_before), _ = run_concurrently(
        spark,
        lambda: output.table("engineered_features").replace(features_df),
        lambda: count_nulls(records_df, records_df.columns),
        lambda: save_state(
            spark, pipeline, output.path(f"feature_state/{timestamp()}")
        ),
    )
    row_count, nulls_after = count_nulls(saved_df, saved_df.columns)
    output.write_json(
        "feature_summary",
        rows=row_count,
        new_columns=[name for name in nulls_after if name not in nulls_before],
        dropped_columns=[name for name in nulls_before if name not in nulls_after],
        nulls_before=nulls_before,
        nulls_after=nulls_after,
    )
    return conform_to_schema(
        saved_df, _ENGINEERED_OUTPUT_TYPES, ["property_id", "split"]
    )


def engineered_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each derived feature's family, distribution and violations of its family's invariant."""
    records_df = _read_property_records(spark, data_dir)
    return audit_features(
        FeaturePipeline.learn(records_df, rent_recipe())[1], records_df.columns
    )


def rent_model_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``rent_matrix`` table and its feature names; return each feature's mean per split."""
    return _save_matrix(
        rent_matrix(_read_property_records(spark, data_dir)),
        JobOutput(spark, output_dir),
        "rent_matrix",
    ).profile()


def dom_model_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``days_on_market_matrix`` table and its feature names; return its label and main features."""
    records_df = _read_property_records(spark, data_dir)
    matrix = _save_matrix(
        days_on_market_matrix(records_df),
        JobOutput(spark, output_dir),
        "days_on_market_matrix",
    )
    return extract_feature_columns(
        matrix.rows,
        matrix.names,
        _DAYS_OUTPUT_FEATURES,
        ["property_id", "split", "label"],
    )


def _read_property_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["property_records"]


def _select_with_flags(
    frame: DataFrame, columns: tuple[str, ...], *flag_suffixes: str
) -> DataFrame:
    column_types = {}
    for name in columns:
        column_types |= {name: "double"} | {
            f"{name}_{suffix}": "int" for suffix in flag_suffixes
        }
    return conform_to_schema(frame, column_types, ["property_id"])


def _save_matrix(matrix: ModelMatrix, output: JobOutput, name: str) -> ModelMatrix:
    saved_df = output.table(name).replace(matrix.rows)
    output.write_json(f"{name}_features", feature_names=matrix.names)
    return ModelMatrix(saved_df, matrix.state)
