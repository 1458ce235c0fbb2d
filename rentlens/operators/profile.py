"""Column profiling for wide tables, scanning each column once."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from rentlens.functions.sql import array, literal, quoted
from rentlens.operators.frames import (
    aggregate,
    double_cast_exprs,
    melt,
    project,
    totals,
)

APPROX_PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# Rank error of 1 / 5,000, and a HyperLogLog sketch with 2^14 registers (standard error 0.8%).
QUANTILE_ACCURACY = 5000
SKETCH_BITS = 14
_LOSSLESS_DOUBLE_TYPES = ("double", "float", "int", "smallint", "tinyint")


def count_nulls(df: DataFrame, columns: Sequence[str]) -> tuple[int, dict[str, int]]:
    """Return the row count and the null count of each column."""
    row_count, *non_null_counts = totals(
        df, counts=array(["count(*)", *(f"count({quoted(c)})" for c in columns)])
    )["counts"]
    return row_count, {
        name: row_count - count
        for name, count in zip(columns, non_null_counts, strict=True)
    }


def column_profile(
    df: DataFrame, columns: Sequence[str], count_numbers: bool = True
) -> DataFrame:
    """Return each column's ``data_type``, ``row_count``, ``null_count``, exact ``distinct_values`` and ``is_constant``.

    If ``count_numbers`` is false, distinct counts of numeric columns are left null to avoid shuffling their values.
    An empty input returns no rows.
    """
    dtypes = dict(df.dtypes)
    numeric_exprs = {
        name: f"double({quoted(name)})"
        for name in columns
        if dtypes[name] in _LOSSLESS_DOUBLE_TYPES
    }
    string_exprs = {
        name: f"string({quoted(name)})" for name in columns if name not in numeric_exprs
    }
    column_groups = [
        (string_exprs, _profile_by_value_counts),
        (
            numeric_exprs,
            _profile_by_value_counts if count_numbers else _profile_by_min_max,
        ),
    ]
    profiles = [
        project(
            profile_fn(
                df.selectExpr(f"posexplode({array(exprs.values())}) AS (slot, value)")
            ),
            column_name=f"{literal(list(exprs))}[slot]",
            data_type=f"{literal([dtypes[name] for name in exprs])}[slot]",
            **{
                name: name
                for name in (
                    "row_count",
                    "null_count",
                    "distinct_values",
                    "is_constant",
                )
            },
        )
        for exprs, profile_fn in column_groups
        if exprs
    ]
    return reduce(DataFrame.union, profiles)


def approximate_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each numeric column's exact count, min and max, and approximate distinct count and percentiles."""
    melted_df = melt(df, [], double_cast_exprs(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )
    stats_df = aggregate(
        melted_df,
        ["column_name"],
        n="count(*)",
        distinct_estimate=f"hll_sketch_estimate(hll_sketch_agg(xxhash64(value), {SKETCH_BITS}))",
        min_value="min(value)",
        levels=f"percentile_approx(value, {literal(list(APPROX_PERCENTILES.values()))}, {QUANTILE_ACCURACY})",
        max_value="max(value)",
    )
    column_names_df = df.sparkSession.sql(
        f"SELECT explode({literal(columns)}) AS column_name"
    )
    return project(
        column_names_df.join(stats_df, "column_name", "left"),
        "column_name",
        n="coalesce(n, 0)",
        distinct_estimate="coalesce(distinct_estimate, 0)",
        min_value="min_value",
        **{name: f"levels[{index}]" for index, name in enumerate(APPROX_PERCENTILES)},
        max_value="max_value",
    )


def row_digest(df: DataFrame, columns: Sequence[str]) -> str:
    """Build a SHA-256 row hash expression, used to detect duplicates without shuffling full rows."""
    dtypes = dict(df.dtypes)
    # Adding zero normalizes -0.0 to 0.0; the two compare equal but serialize differently.
    fields = (
        f"{quoted(c)}{' + 0D' if dtypes[c] == 'double' else ''} AS c{index}"
        for index, c in enumerate(columns)
    )
    return f"unhex(sha2(to_json(struct({', '.join(fields)})), 256))"


def _profile_by_value_counts(cells: DataFrame) -> DataFrame:
    return aggregate(
        aggregate(cells, ["slot", "value"], n="count(*)"),
        ["slot"],
        row_count="sum(n)",
        null_count="sum(IF(value IS NULL, n, 0))",
        distinct_values="count(value)",
        is_constant="count(value) = 1",
    )


def _profile_by_min_max(cells: DataFrame) -> DataFrame:
    return aggregate(
        cells,
        ["slot"],
        row_count="count(*)",
        null_count="count(*) - count(value)",
        distinct_values="IF(count(value) = 0, 0L, NULL)",
        is_constant="coalesce(min(value) = max(value), false)",
    )
