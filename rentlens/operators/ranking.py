"""Ranking within groups of any size. ``order_by`` is a list of SQL sort expressions, such as ``"score DESC"``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.sql import quoted
from rentlens.operators.frames import aggregate, derive_columns, project
from rentlens.operators.joins import lookup_join, materialize_for_reuse
from rentlens.storage import materialize

# For limits up to this size, Spark applies the per-group limit within each partition before the shuffle.
PARTIAL_LIMIT = 1000


def over(keys: Sequence[str], order_by: Sequence[str] = ()) -> str:
    """Build an OVER clause. Use it only when every window partition is known to be small."""
    partition_clause = f"PARTITION BY {', '.join(map(quoted, keys))}" if keys else ""
    return f"OVER ({partition_clause} {'ORDER BY ' + ', '.join(order_by) if order_by else ''})"


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group with their ``rank``. Up to ``PARTIAL_LIMIT``, only candidates are shuffled."""
    if limit > PARTIAL_LIMIT:
        top_df = (
            with_rank(df, keys, order_by).filter(f"rank <= {limit}").drop("group_rows")
        )
        return derive_columns(top_df, rank="int(rank)")
    return derive_columns(df, rank=f"row_number() {over(keys, order_by)}").filter(
        f"rank <= {limit}"
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group. Null keys form their own group."""
    return (
        derive_columns(df, _place=f"row_number() {over(keys, order_by)}")
        .filter("_place = 1")
        .drop("_place")
    )


def with_rank(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group, and ``group_rows``, the group size.

    A window function would sort a whole group in one task. Instead, groups are range-partitioned, and a row's
    rank is its position in its partition plus its group's row count in earlier partitions. Keys must not be null,
    and ``order_by`` should end with a unique column so that ties can also be split across partitions.
    """
    sort_cols = [
        _sort_column(sort_expr) for sort_expr in (*map(quoted, keys), *order_by)
    ]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = materialize(
        derive_columns(
            sorted_df,
            _slice="spark_partition_id()",
            _place="monotonically_increasing_id()",
        )
    )
    partition_stats_df = aggregate(
        indexed_df, [*keys, "_slice"], _rows="count(*)", _first="min(_place)"
    )
    offsets_df = project(
        partition_stats_df,
        *keys,
        "_slice",
        _offset=f"sum(_rows) {over(keys, ['_slice'])} - _rows - _first + 1",
        group_rows=f"sum(_rows) {over(keys)}",
    )
    joined_df = lookup_join(
        indexed_df, materialize_for_reuse(offsets_df), [*keys, "_slice"], "inner"
    )
    return project(
        joined_df, *df.columns, rank="_place + _offset", group_rows="group_rows"
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_expr: str
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``value_expr`` within each group, including the current row.

    Groups are range-partitioned as in ``with_rank``. Keys must not be null, and ``order_by`` must have no ties.
    """
    sort_cols = [
        _sort_column(sort_expr) for sort_expr in (*map(quoted, keys), *order_by)
    ]
    partition_keys = [*keys, "_slice"]
    partitioned_df = materialize(
        derive_columns(df.repartitionByRange(*sort_cols), _slice="spark_partition_id()")
    )
    partition_totals_df = aggregate(
        partitioned_df, partition_keys, _amount=f"sum({value_expr})"
    )
    offsets_df = project(
        partition_totals_df,
        *partition_keys,
        _offset=f"sum(_amount) {over(keys, ['_slice'])} - _amount",
    )
    joined_df = lookup_join(
        partitioned_df, materialize_for_reuse(offsets_df), partition_keys, "inner"
    )
    return project(
        joined_df,
        *df.columns,
        running_total=f"_offset + sum({value_expr}) {over(partition_keys, order_by)}",
    )


def _sort_column(sort_expr: str) -> Column:
    return (
        F.expr(sort_expr.removesuffix(" DESC")).desc()
        if sort_expr.endswith(" DESC")
        else F.expr(sort_expr)
    )
