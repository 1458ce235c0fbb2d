"""Building age and last-sale features, computed as of a fixed date for reproducibility."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from rentlens.columns import AS_OF
from rentlens.features.step import Step
from rentlens.functions.grading import years_since
from rentlens.functions.sql import classify, literal
from rentlens.operators.frames import derive_columns
from rentlens.session import as_of

TEMPORAL_FEATURES = (
    "building_age",
    "years_since_sale",
    "has_sale_data",
    "sale_month_sin",
    "sale_month_cos",
    "construction_era",
)
MAX_PLAUSIBLE_AGE = 150


@dataclass(frozen=True)
class Temporal(Step):
    """Adds building age, construction era, years since the last sale and a cyclical encoding of the sale month."""

    as_of: date = AS_OF

    @classmethod
    def learn(cls, train_df: DataFrame) -> "Temporal":
        """Store the session's as-of date so that a saved model computes ages the same way as in training."""
        return cls(as_of(train_df.sparkSession))

    def apply(self, df: DataFrame) -> DataFrame:
        feature_exprs = {}
        if "year_built" in df.columns:
            age = years_since("year_built", self.as_of)
            feature_exprs["building_age"] = (
                f"IF({age} <= {MAX_PLAUSIBLE_AGE}, greatest({age}, 0D), NULL)"
            )
            feature_exprs["construction_era"] = classify(
                {
                    "Pre-1980": "year_built <= 1980",
                    "1980-2000": "year_built <= 2000",
                    "2000-2010": "year_built <= 2010",
                    "Post-2010": "year_built > 2010",
                },
                "Unknown",
            )
        if "last_sale_date" in df.columns:
            days_since_sale = f"datediff({literal(self.as_of)}, last_sale_date)"
            month_angle = "2 * pi() * month(last_sale_date) / 12"
            feature_exprs["years_since_sale"] = (
                f"IF({days_since_sale} >= 0, {days_since_sale} / 365.25D, NULL)"
            )
            feature_exprs["has_sale_data"] = "int(last_sale_date IS NOT NULL)"
            feature_exprs["sale_month_sin"] = (
                f"coalesce(round(sin({month_angle}), 9), 0D)"
            )
            feature_exprs["sale_month_cos"] = (
                f"coalesce(round(cos({month_angle}), 9), 0D)"
            )
        return derive_columns(df, **feature_exprs)
