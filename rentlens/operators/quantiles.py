"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` buffers all of a group's values in one task, so it is used only when no group exceeds
``TASK_VALUES`` rows. Larger groups use iterative histogram refinement: count the values in equal-width
bins, keep only the bins that contain a target rank, and repeat within those bins. Only counts are shuffled.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from rentlens.functions.sql import array, literal
from rentlens.operators.frames import aggregate, derive_columns, totals
from rentlens.operators.joins import lookup_join
from rentlens.operators.ranking import over
from rentlens.storage import materialize

TASK_VALUES = 50_000
CELLS = 4096
_RANGE_AGGREGATES = {"_size": "count(*)", "_low": "min(_value)", "_high": "max(_value)"}


class Quantile(NamedTuple):
    """The ``p`` quantile of an expression's non-null values. The values must be finite."""

    value: str
    p: float = 0.5


def summarize(
    frame: DataFrame,
    keys: Sequence[str],
    figures: Mapping[str, str | Quantile],
    largest_group: int | None = None,
) -> DataFrame:
    """Group by ``keys`` and compute ``figures``, each an aggregate expression or an exact ``Quantile``.

    Keys must not be null. The input is scanned several times, so call ``materialize_for_reuse`` on it first if it
    is expensive to compute. Pass an upper bound on the group size as ``largest_group`` to save one scan.
    """
    if largest_group is None:
        group_sizes_df = aggregate(frame, keys, _rows="count(*)")
        largest_group = totals(group_sizes_df, largest="max(_rows)")["largest"] or 0
    quantiles = {
        name: metric for name, metric in figures.items() if isinstance(metric, Quantile)
    }
    levels: dict[str, list[float]] = {}
    for expr, p in quantiles.values():
        levels.setdefault(expr, []).append(float(p))

    if largest_group <= TASK_VALUES or not quantiles:
        percentile_exprs = {
            name: f"percentile({expr}, {literal(levels[expr])})[{levels[expr].index(p)}]"
            for name, (expr, p) in quantiles.items()
        }
        return aggregate(frame, keys, **{**figures, **percentile_exprs})

    interpolation_exprs = {
        name: _interpolation_expr(list(levels).index(expr), p)
        for name, (expr, p) in quantiles.items()
    }
    quantiles_df = aggregate(
        _order_statistics(frame, keys, levels), keys, **interpolation_exprs
    )
    other_aggs = {
        name: metric for name, metric in figures.items() if name not in quantiles
    }
    combined_df = aggregate(frame, keys, _rows="count(*)", **other_aggs).unionByName(
        quantiles_df, allowMissingColumns=True
    )
    return aggregate(
        combined_df, keys, **{name: f"any_value(`{name}`, true)" for name in figures}
    )


def column_quantiles(
    frame: DataFrame,
    columns: Sequence[str],
    levels: Sequence[float],
    rows: int | None = None,
) -> dict[str, list[float]]:
    """Return the exact quantiles of each column over all rows, omitting columns with no non-null values."""
    if not columns:
        return {}
    metrics = {
        f"{name}_{index}": Quantile(name, p)
        for name in columns
        for index, p in enumerate(levels)
    }
    result_row = summarize(frame, [], metrics, rows).collect()[0]
    by_column = {
        name: [result_row[f"{name}_{index}"] for index in range(len(levels))]
        for name in columns
    }
    return {name: values for name, values in by_column.items() if values[0] is not None}


def _order_statistics(
    frame: DataFrame, keys: Sequence[str], levels: Mapping[str, list[float]]
) -> DataFrame:
    """Find the values on either side of each quantile position, for every group and measure.

    Iteratively refines a table of value ranges, ``_low`` to ``_high``. Of a measure's ``_n`` values, ``_size`` fall
    inside a range and ``_below`` fall below it. Every returned range has converged to a single value.
    """
    group_cols = [*keys, "_measure"]
    measures_expr = array(f"double({expr})" for expr in levels)
    values_df = frame.selectExpr(
        *keys, f"posexplode({measures_expr}) AS (_measure, _value)"
    ).filter("_value IS NOT NULL")
    contains_target_rank = (
        f"exists({literal(list(levels.values()))}[_measure],"
        " p -> ceil(p * (_n - 1)) >= _below AND floor(p * (_n - 1)) < _below + _size)"
    )
    # If the range width overflows a double, split the range at zero instead.
    relative_position = "IF(_high - _low < double('inf'), (_value - _low) / (_high - _low), double(_value > 0))"
    is_narrow = f"_size <= {TASK_VALUES} OR _low = _high"
    bin_expr = f"IF({is_narrow}, _value, floor({relative_position} * {CELLS}))"
    count_below_bin = (
        f"_below + sum(_size) {over([*group_cols, '_below'], ['_cell'])} - _size"
    )

    ranges_df = derive_columns(
        aggregate(values_df, group_cols, **_RANGE_AGGREGATES), _n="_size", _below="0L"
    )
    is_last_pass = False
    while not is_last_pass:
        ranges_df = materialize(ranges_df)
        is_last_pass = ranges_df.filter(f"NOT ({is_narrow})").isEmpty()
        in_range_df = lookup_join(values_df, ranges_df, group_cols, "inner").filter(
            "_value BETWEEN _low AND _high"
        )
        bins_df = aggregate(
            derive_columns(in_range_df, _cell=bin_expr),
            [*group_cols, "_n", "_below", "_cell"],
            **_RANGE_AGGREGATES,
        )
        ranges_df = (
            derive_columns(bins_df, _below=count_below_bin)
            .filter(contains_target_rank)
            .drop("_cell")
        )
    return ranges_df


def _interpolation_expr(measure: int, p: float) -> str:
    """Build an aggregate expression that interpolates one measure's ``p`` quantile from ``_order_statistics``."""
    position = f"{literal(float(p))} * (_n - 1)"

    def value_at(rank: str) -> str:
        return f"max(IF(_measure = {measure} AND {rank} >= _below AND {rank} < _below + _size, _low, NULL))"

    lower = value_at(f"floor({position})")
    upper = value_at(f"ceil({position})")
    return f"{lower} + ({upper} - {lower}) * max(IF(_measure = {measure}, {position} - floor({position}), NULL))"
