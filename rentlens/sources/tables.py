"""The input tables and their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rentlens.columns import (
    DOUBLE_COLUMNS,
    IGNORED_COLUMNS,
    LISTING_COLUMNS,
    TEXT_NUMBER_COLUMNS,
    YEAR_COLUMNS,
)
from rentlens.functions.numeric import finite_or_null
from rentlens.functions.sql import quoted
from rentlens.operators.frames import derive_columns
from rentlens.session import apply_job_settings

_LISTING_TYPES = (
    dict.fromkeys(LISTING_COLUMNS, "string")
    | dict.fromkeys(DOUBLE_COLUMNS, "double")
    | dict.fromkeys(YEAR_COLUMNS, "int")
)
EXPORT_TYPES = (
    {"row_id": "bigint", "export_file": "string", "exported_at": "timestamp"}
    | _LISTING_TYPES
    | dict.fromkeys(IGNORED_COLUMNS, "string")
    | {"property_id": "bigint", "unit_count": "double"}
)
RECORD_TYPES = (
    {
        "property_id": "bigint",
        "split": "string",
        "legacy_split": "string",
        "property_type": "string",
    }
    | _LISTING_TYPES
    | dict.fromkeys(TEXT_NUMBER_COLUMNS, "double")
    | {"last_sale_date": "date"}
)
PREDICTION_TYPES = {
    "prediction_id": "bigint",
    "run_id": "bigint",
    "property_id": "bigint",
    "split": "string",
    "actual": "double",
    "predicted": "double",
    "scored_at": "timestamp",
}
REQUEST_TYPES = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "picked_property_id": "bigint",
    "property_address": "string",
    "market_name": "string",
    "secondary_type": "string",
    "rba": "bigint",
    "year_built": "int",
    "stories": "int",
    "latitude": "double",
    "longitude": "double",
    "star_rating": "int",
    "vacancy_pct": "int",
    "asking_rent": "double",
    "compare_markets": "array<string>",
}
TABLE_TYPES = {
    "listing_exports": EXPORT_TYPES,
    "property_records": RECORD_TYPES,
    "rent_predictions": PREDICTION_TYPES,
    "dom_predictions": PREDICTION_TYPES,
    "valuation_requests": REQUEST_TYPES,
    "batch_uploads": {
        "upload_id": "bigint",
        "uploaded_at": "timestamp",
        "file_name": "string",
        "csv_text": "string",
    },
    "address_searches": {
        "search_id": "bigint",
        "searched_at": "timestamp",
        "query_text": "string",
    },
    "model_runs": {
        "run_id": "bigint",
        "target_name": "string",
        "model_kind": "string",
        "artifact_name": "string",
        "metadata_json": "string",
    },
    "markets": {"market_name": "string", "state_code": "string", "is_small": "boolean"},
}


def to_ddl_schema(types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in types.items())


def replace_non_finite_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null. Spark orders NaN above every number, which would break range checks."""
    return derive_columns(
        df,
        **{
            name: finite_or_null(quoted(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        },
    )


@dataclass(frozen=True)
class Tables:
    """Reader for a folder that holds each input table as ``<name>.parquet``, either a file or a folder of files.

    Every job reads its input through this class, so it also applies the job settings to externally created sessions.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_job_settings(self.spark)

    def path(self, name: str) -> str:
        """Return the path of the table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table with its declared schema, replacing NaN and infinities with null."""
        return replace_non_finite_with_null(self.raw(name))

    def raw(self, name: str) -> DataFrame:
        """Read the table with its declared schema, leaving values unchanged."""
        return self.spark.read.schema(to_ddl_schema(TABLE_TYPES[name])).parquet(
            self.path(name)
        )

    def as_stored(self, name: str) -> DataFrame:
        """Read the table with the schema inferred from its files, for jobs that validate the schema."""
        return replace_non_finite_with_null(self.spark.read.parquet(self.path(name)))
