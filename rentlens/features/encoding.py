"""Categorical encoding: smoothed target encoding, frequency encoding and one-hot encoding."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rentlens.columns import CATEGORY_COLUMNS
from rentlens.features.step import Step
from rentlens.functions.sql import literal, is_in
from rentlens.operators.frames import (
    aggregate,
    conform_to_schema,
    melt,
    existing_columns,
    project,
)
from rentlens.operators.joins import (
    ROW_BYTES,
    lookup_join,
    materialize_for_reuse,
    size_aware_join,
)
from rentlens.operators.ranking import with_rank
from rentlens.storage import materialize_as_parquet

ENCODING_CANDIDATES = (*CATEGORY_COLUMNS, "flood_map_date", "origination_date")
ENCODING_CARDINALITY_THRESHOLD = 10
# Weight of the global mean, in rows, when smoothing a category's target mean.
SMOOTHING_ROWS = 10


@dataclass(frozen=True)
class TargetEncoding(Step):
    """Adds ``<column>_target_encoded`` and ``<column>_frequency`` for high-cardinality categorical columns.

    A null or unseen category gets the global training mean and frequency 0. ``columns`` maps each encoded column to
    the estimated size in bytes of its rows in ``labels``, so ``apply`` needs no extra pass to size the joins.
    """

    columns: Mapping[str, int]
    overall_mean: float | None
    labels: DataFrame

    @classmethod
    def learn(
        cls,
        train_df: DataFrame,
        candidates: Sequence[str] = ENCODING_CANDIDATES,
        target: str = "rent",
    ) -> "TargetEncoding":
        typed_df = conform_to_schema(
            train_df, dict.fromkeys(candidates, "string") | {target: "double"}
        )
        category_stats_df = materialize_as_parquet(
            aggregate(
                melt(typed_df, [target], candidates, "column_name", "label"),
                ["column_name", "label"],
                frequency="count(*)",
                known=f"count({target})",
                total=f"coalesce(sum({target}), 0)",
            )
        )
        column_stats_df = aggregate(
            category_stats_df,
            ["column_name"],
            labels="count(label)",
            mean="try_divide(sum(total), sum(known))",
            size=f"sum(octet_length(label) + {ROW_BYTES})",
        )
        summary = {row.column_name: row for row in column_stats_df.collect()}
        columns = [
            name
            for name in candidates
            if name in summary and summary[name].labels > ENCODING_CARDINALITY_THRESHOLD
        ]
        global_mean = summary[candidates[0]].mean if summary else None
        encodings_df = project(
            category_stats_df.filter(
                f"label IS NOT NULL AND {is_in('column_name', columns)}"
            ),
            "column_name",
            "label",
            "frequency",
            target_encoded=f"(total + {SMOOTHING_ROWS} * double({literal(global_mean)})) / (known + {SMOOTHING_ROWS})",
        )
        return cls(
            {name: summary[name].size for name in columns}, global_mean, encodings_df
        )

    def apply(self, df: DataFrame) -> DataFrame:
        encoded_df, feature_exprs = df, {}
        for name, size_bytes in self.columns.items():
            aliases = {
                name: "label",
                f"_{name}_mean": "target_encoded",
                f"_{name}_count": "frequency",
            }
            lookup_df = project(
                self.labels.filter(f"column_name = {literal(name)}"), **aliases
            )
            encoded_df = size_aware_join(encoded_df, lookup_df, [name], size_bytes)
            feature_exprs[f"{name}_target_encoded"] = (
                f"coalesce(_{name}_mean, {literal(self.overall_mean)})"
            )
            feature_exprs[f"{name}_frequency"] = f"coalesce(_{name}_count, 0)"
        return project(encoded_df, *df.columns, **feature_exprs)

    def as_rows(self, df: DataFrame, key: str) -> DataFrame:
        """Return the encodings in long format, with one row per input row and encoded column."""
        value_exprs = {name: name for name in self.columns} or {"": "string(NULL)"}
        melted_df = melt(df, [key], value_exprs, "column_name", "label").filter(
            is_in("column_name", self.columns)
        )
        return project(
            lookup_join(melted_df, self.labels, ["column_name", "label"]),
            key,
            "column_name",
            "label",
            target_encoded=f"coalesce(target_encoded, {literal(self.overall_mean)})",
            frequency="coalesce(frequency, 0)",
        )


def distinct_levels(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null ``level`` values of each ``column_name``."""
    return (
        melt(train_df, [], columns, "column_name", "level")
        .filter("level IS NOT NULL")
        .distinct()
    )


def build_one_hot_index(
    train_df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Assign a zero-based ``feature_index`` ordered by column and level, dropping each column's first level."""
    levels_df = materialize_as_parquet(
        distinct_levels(train_df, existing_columns(train_df, columns))
    )
    baselines_df = aggregate(levels_df, ["column_name"], baseline="min(level)")
    non_baseline_df = lookup_join(
        levels_df, baselines_df, ["column_name"], "inner"
    ).filter("level != baseline")
    ranked_df = with_rank(non_baseline_df, [], ["column_name", "level"])
    return project(ranked_df, "column_name", "level", feature_index="int(rank - 1)")


def one_hot_encode_sparse(
    df: DataFrame,
    index_df: DataFrame,
    key: str,
    columns: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Return a sparse one-hot encoding, with one row per input row and nonzero indicator."""
    melted_df = melt(df, [key], existing_columns(df, columns), "column_name", "level")
    matched_df = lookup_join(
        melted_df, materialize_for_reuse(index_df), ["column_name", "level"], "inner"
    )
    return project(matched_df, key, "column_name", "level", "feature_index")
