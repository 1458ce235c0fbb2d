"""Skew-resistant lookup joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.sql import is_in, quoted
from rentlens.operators.frames import aggregate, derive_columns, project, totals
from rentlens.storage import materialize

BROADCAST_BYTES = 32 << 20
# Spark's size estimates don't account for compression or exploded arrays, so apply this safety factor.
SIZE_ESTIMATE_MARGIN = 32
# Approximate size of a row with a few numeric columns.
ROW_BYTES = 32
HOT_KEY_FRACTION = 0.001
MIN_SALT_BUCKETS = 256


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``fact_df`` to a lookup table that has few rows per join key.

    A lookup table within ``BROADCAST_BYTES`` is broadcast. If ``fact_df`` is small instead, as in a streaming
    micro-batch, a broadcast semi-join on its keys filters the lookup table to avoid shuffling it. If both sides
    are large, fall back to a shuffle join that salts the hot keys of ``fact_df``.
    """
    keys = list(on)
    if fits_broadcast(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), keys, how)
    fact_keys = project(fact_df, *keys)
    if is_estimated_small(fact_keys) and fits_broadcast(fact_keys):
        lookup_df = materialize(
            lookup_df.join(F.broadcast(fact_keys), keys, "left_semi")
        )
        if fits_broadcast(lookup_df):
            return fact_df.join(F.broadcast(lookup_df), keys, how)
    return salted_join(fact_df, lookup_df, keys, how)


def size_aware_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Column,
    lookup_bytes: int,
    how: str = "left",
) -> DataFrame:
    """Like ``lookup_join`` for a table of known size, but runs no extra jobs. Adaptive execution handles skew."""
    condition = on if isinstance(on, Column) else list(on)
    return fact_df.join(
        F.broadcast(lookup_df) if lookup_bytes <= BROADCAST_BYTES else lookup_df,
        condition,
        how,
    )


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``fact_df``, including null, to spread them across tasks.

    A frequent-items sketch finds at most 1 / ``HOT_KEY_FRACTION`` hot keys; only their lookup rows are replicated.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, on))})"
    hot_key_hashes = (
        project(fact_df, key=key_hash).freqItems(["key"], HOT_KEY_FRACTION).first()[0]
    )
    is_hot = is_in(key_hash, hot_key_hashes)
    num_salts = max(
        MIN_SALT_BUCKETS,
        int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    salted_df = derive_columns(
        fact_df, _salt=f"IF({is_hot}, pmod(spark_partition_id(), {num_salts}), 0)"
    )
    # Cast the join keys because equal values only have the same hash if their types match.
    cast_df = derive_columns(
        lookup_df,
        **{key: f"CAST({quoted(key)} AS {dict(fact_df.dtypes)[key]})" for key in on},
    )
    replicated_df = derive_columns(
        cast_df, _salt=f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0)))"
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Join per-group aggregates onto each row. Unlike a window, this doesn't shuffle a whole group to one task.

    Rows with a null key get null aggregates.
    """
    return lookup_join(
        df, materialize_for_reuse(aggregate(df, keys, **aggregates)), keys
    )


def materialize_for_reuse(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for repeated reads, unless it is small enough that recomputing it is cheaper."""
    return (
        df
        if estimate_size_bytes(df) * SIZE_ESTIMATE_MARGIN <= BROADCAST_BYTES
        else materialize(df)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame fits within ``BROADCAST_BYTES``."""
    return size_upper_bound(df) <= BROADCAST_BYTES


def size_upper_bound(df: DataFrame) -> int:
    """Return an upper bound on the size in bytes. Scans ``df`` unless its estimate is far below the broadcast limit."""
    estimate = estimate_size_bytes(df) * SIZE_ESTIMATE_MARGIN
    return estimate if estimate <= BROADCAST_BYTES else measure_size_bytes(df)


def is_estimated_small(df: DataFrame) -> bool:
    """Return whether Spark's estimate is within ``BROADCAST_BYTES``. Enough to pick a strategy, not to broadcast."""
    return estimate_size_bytes(df) <= BROADCAST_BYTES


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. It triggers no job, but tends to overestimate after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the total size of the DataFrame's rows in a single pass."""
    size_exprs = [str(8 * (len(df.columns) + 1))]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            size_exprs.append(f"4 * coalesce(octet_length(to_json({quoted(name)})), 0)")
    return totals(df, size=f"sum({' + '.join(size_exprs)})")["size"] or 0
