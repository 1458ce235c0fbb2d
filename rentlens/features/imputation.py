"""Impute missing numeric values, add missing-value indicators and drop columns that are too sparse to impute."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.columns import SEED
from rentlens.features.step import Step
from rentlens.functions.sql import literal
from rentlens.operators.frames import (
    aggregate,
    double_cast_exprs,
    derive_columns,
    melt,
    existing_columns,
    project,
)
from rentlens.operators.joins import ROW_BYTES, size_aware_join
from rentlens.operators.profile import count_nulls
from rentlens.operators.quantiles import column_quantiles
from rentlens.operators.ranking import with_running_total
from rentlens.operators.sampling import random_key
from rentlens.session import run_concurrently
from rentlens.storage import materialize_as_parquet

# Impute zero for counts where null means none, the median for columns with a typical value,
# and a random donor value for skewed columns.
ZERO_IMPUTED_COLUMNS = ("cranes", "drive_ins", "loading_docks", "parking_spaces")
MEDIAN_IMPUTED_COLUMNS = (
    "land_acres",
    "land_sf",
    "stories",
    "typical_floor_size",
    "percent_leased",
    "taxes_per_sf",
    "taxes_total",
    "tax_year",
    "ceiling_ht",
)
DONOR_IMPUTED_COLUMNS = ("parking_ratio", "tax_expenses", "operating_expenses")

NULL_SHARE_FLAG_THRESHOLD = 0.05
NULL_SHARE_DROP_THRESHOLD = 0.9
BUILDING_ATTRIBUTE_COLUMNS = ("secondary_type", "rba", "year_built", "stories")


@dataclass(frozen=True)
class ConstantFill(Step):
    """Imputes counts with zero and measures with the training median, and adds ``<column>_was_missing`` flags."""

    fills: Mapping[str, float | None]
    flagged: Sequence[str]

    @classmethod
    def learn(
        cls,
        train_df: DataFrame,
        zero: Sequence[str] = ZERO_IMPUTED_COLUMNS,
        median: Sequence[str] = MEDIAN_IMPUTED_COLUMNS,
    ) -> "ConstantFill":
        zero, median = existing_columns(train_df, zero), existing_columns(
            train_df, median
        )
        row_count, null_counts = count_nulls(train_df, [*zero, *median])
        medians = column_quantiles(train_df, median, [0.5], row_count)
        return cls(
            fills=dict.fromkeys(zero, 0.0)
            | {name: medians.get(name, [None])[0] for name in median},
            flagged=[name for name in zero if null_counts[name]]
            + _columns_needing_missing_flag(median, row_count, null_counts),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        fill_exprs = {
            name: f"coalesce(double({name}), {literal(fill_value)})"
            for name, fill_value in self.fills.items()
        }
        return derive_columns(df, **fill_exprs, **_missing_flags(self.flagged))


@dataclass(frozen=True)
class DonorFill(Step):
    """Imputes each null with a random observed training value (hot-deck imputation), preserving skewed distributions.

    Each row samples a rank among a column's ``observed`` values. ``donors`` stores each distinct value once per column
    ``name``, with its count (``copies``) and ``running_total``, so duplicates don't make it too large to broadcast.
    """

    donors: DataFrame | None
    observed: Mapping[str, int]
    distinct: Mapping[str, int]
    flagged: Sequence[str]
    draw_by: Sequence[str]
    seed: int

    @classmethod
    def learn(
        cls,
        train_df: DataFrame,
        columns: Sequence[str] = DONOR_IMPUTED_COLUMNS,
        key: str = "property_id",
        seed: int = SEED,
    ) -> "DonorFill":
        columns = existing_columns(train_df, columns)
        if not columns:
            return cls(None, {}, {}, [], [key], seed)
        values_df = melt(
            train_df, [], double_cast_exprs(columns), "name", "value"
        ).filter("value IS NOT NULL")
        value_counts_df = aggregate(values_df, ["name", "value"], copies="count(*)")
        (row_count, null_counts), donors_df = run_concurrently(
            train_df.sparkSession,
            lambda: count_nulls(train_df, columns),
            lambda: materialize_as_parquet(
                with_running_total(value_counts_df, ["name"], ["value"], "copies")
            ),
        )
        observed_counts = {
            name: row_count - null_counts[name]
            for name in columns
            if null_counts[name] < row_count
        }
        distinct_counts = dict(donors_df.groupBy("name").count().collect())
        return cls(
            donors_df,
            observed_counts,
            distinct_counts,
            _columns_needing_missing_flag(columns, row_count, null_counts),
            [key],
            seed,
        )

    def for_new_rows(self) -> "DonorFill":
        """Key the sampling on building attributes, so that identical inputs always get the same imputed values."""
        return replace(self, draw_by=BUILDING_ATTRIBUTE_COLUMNS)

    def apply(self, df: DataFrame) -> DataFrame:
        df = derive_columns(df, **_missing_flags(self.flagged))
        for name, count in self.observed.items():
            sample_key = random_key(
                name, "0", *existing_columns(df, self.draw_by), seed=self.seed
            )
            # Bin the range join, with about one bin per distinct value, so a row is compared with two donors on average.
            bin_size = math.ceil(count / self.distinct[name])
            rank_ranges_df = project(
                self.donors.filter(f"name = {literal(name)}"),
                _value="value",
                _first="running_total - copies",
                _last="running_total - 1",
            )
            donors_df = derive_columns(
                rank_ranges_df,
                _stretch=f"explode(sequence(_first DIV {bin_size}, _last DIV {bin_size}))",
            )
            join_condition = F.expr(
                f"_rank DIV {bin_size} = _stretch AND _rank >= _first AND _rank <= _last"
            )
            size_bytes = min(count, 2 * self.distinct[name]) * ROW_BYTES
            joined_df = size_aware_join(
                derive_columns(df, _rank=f"pmod({sample_key}, {count})"),
                donors_df,
                join_condition,
                size_bytes,
            )
            df = derive_columns(joined_df, **{name: f"coalesce({name}, _value)"}).drop(
                "_rank", *donors_df.columns
            )
        return df


@dataclass(frozen=True)
class DropSparse(Step):
    """Drops columns whose null rate in the training data exceeds ``NULL_SHARE_DROP_THRESHOLD``."""

    dropped: Sequence[str]

    @classmethod
    def learn(cls, train_df: DataFrame) -> "DropSparse":
        row_count, null_counts = count_nulls(train_df, train_df.columns)
        return cls(
            [
                name
                for name, count in null_counts.items()
                if row_count and count / row_count > NULL_SHARE_DROP_THRESHOLD
            ]
        )

    def apply(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.dropped)


def _columns_needing_missing_flag(
    columns: Sequence[str], row_count: int, null_counts: Mapping[str, int]
) -> list[str]:
    return [
        name
        for name in columns
        if row_count and NULL_SHARE_FLAG_THRESHOLD < null_counts[name] / row_count < 1
    ]


def _missing_flags(columns: Sequence[str]) -> dict[str, str]:
    return {f"{name}_was_missing": f"int({name} IS NULL)" for name in columns}
