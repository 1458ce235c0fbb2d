"""Outlier handling: winsorize at fitted percentiles or clip to fixed plausible ranges."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from rentlens.features.step import Step
from rentlens.functions.numeric import clip
from rentlens.functions.sql import count_true, literal
from rentlens.operators.frames import derive_columns, existing_columns
from rentlens.operators.quantiles import column_quantiles

WINSORIZED_COLUMNS = (
    "rent",
    "rba",
    "land_sf",
    "stories",
    "typical_floor_size",
    "parking_ratio",
    "ceiling_ht",
    "percent_leased",
    "taxes_per_sf",
)
# Plausible (min, max) values for each column.
PLAUSIBLE_RANGES = {
    "rent": (0, 200),
    "percent_leased": (0, 100),
    "stories": (1, 200),
    "parking_ratio": (0, 20),
    "building_age": (0, 150),
}


@dataclass(frozen=True)
class Winsorize(Step):
    """Caps values at exact training percentiles and adds ``<column>_is_outlier_low`` and ``_high`` flags."""

    bounds: Mapping[str, Sequence[float | None]]

    @classmethod
    def learn(
        cls,
        train_df: DataFrame,
        columns: Sequence[str] = WINSORIZED_COLUMNS,
        probabilities: tuple[float, float] = (0.01, 0.99),
    ) -> "Winsorize":
        columns = existing_columns(train_df, columns)
        quantiles = column_quantiles(train_df, columns, probabilities)
        return cls({name: quantiles.get(name, [None, None]) for name in columns})

    def apply(self, df: DataFrame) -> DataFrame:
        column_exprs = {}
        for name in existing_columns(df, self.bounds):
            low, high = self.bounds[name]
            if low is not None:
                column_exprs[name] = clip(name, low, high)
            column_exprs[f"{name}_is_outlier_low"] = count_true(
                [f"{name} < {literal(low)}"]
            )
            column_exprs[f"{name}_is_outlier_high"] = count_true(
                [f"{name} > {literal(high)}"]
            )
        return derive_columns(df, **column_exprs)


@dataclass(frozen=True)
class Clip(Step):
    """Clips values to fixed ranges and records the number clipped per row in ``clipped_values``."""

    ranges: Mapping[str, Sequence[float]] = field(default_factory=PLAUSIBLE_RANGES.copy)

    def apply(self, df: DataFrame) -> DataFrame:
        ranges = {name: self.ranges[name] for name in existing_columns(df, self.ranges)}
        return derive_columns(
            df,
            **{name: clip(name, low, high) for name, (low, high) in ranges.items()},
            clipped_values=count_true(
                f"{name} NOT BETWEEN {low} AND {high}"
                for name, (low, high) in ranges.items()
            ),
        )
