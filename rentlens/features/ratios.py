"""Log transforms, size ratios and interaction terms."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rentlens.features.step import Step
from rentlens.functions.numeric import finite_or_null
from rentlens.operators.frames import derive_columns

_LOG_FEATURE_SOURCES = {
    "log_building_size": "rba",
    "log_land_area": "land_sf",
    "log_rent": "rent",
    "log_taxes_total": "taxes_total",
}

# Maps each feature to its required input columns and SQL expression.
RATIO_FEATURES = {
    **{
        name: ({source}, f"log1p(coalesce({source}, 0))")
        for name, source in _LOG_FEATURE_SOURCES.items()
    },
    "floor_area_ratio": (
        {"rba", "land_sf"},
        "IF(land_sf > 0, try_divide(rba, land_sf), 0D)",
    ),
    "avg_floor_size": (
        {"rba", "stories"},
        "IF(stories > 0, try_divide(rba, stories), rba)",
    ),
    "parking_per_1000sf": (
        {"rba", "parking_spaces"},
        "IF(rba > 1000, try_divide(parking_spaces, rba / 1000), parking_spaces)",
    ),
    "tax_burden": (
        {"rba", "taxes_total"},
        "IF(rba > 0, try_divide(taxes_total, rba), 0D)",
    ),
    "rent_per_parking": (
        {"rent", "parking_ratio"},
        "rent * coalesce(parking_ratio, 0)",
    ),
    "age_size_interaction": (
        {"building_age", "rba"},
        "(building_age / 50) * (rba / 100000)",
    ),
    "distance_age_interaction": (
        {"dist_to_market_center", "building_age"},
        "(dist_to_market_center / 10) * (building_age / 50)",
    ),
    "density_size_interaction": (
        {"properties_within_1mi", "rba"},
        "(properties_within_1mi / 50) * (rba / 100000)",
    ),
}


@dataclass(frozen=True)
class Ratios(Step):
    """Adds the ``RATIO_FEATURES``. Division by zero is guarded, and NaN or infinite results become null."""

    def apply(self, df: DataFrame) -> DataFrame:
        columns = set(df.columns)
        return derive_columns(
            df,
            **{
                name: finite_or_null(expr)
                for name, (inputs, expr) in RATIO_FEATURES.items()
                if inputs <= columns
            },
        )
