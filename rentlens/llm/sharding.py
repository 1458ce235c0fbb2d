"""Sharding by jump consistent hashing (Lamping and Veach, 2014), implemented in pure Spark SQL.

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is needed. When shards
are added, only the rows assigned to the new shards move.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.sql import quoted
from rentlens.llm.texts import temp_column_name

MAX_SHARDS = 1 << 20
LANES_PER_TASK = 8
# The multiplier of the algorithm's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757
# A key jumps about ln(num_shards) times. The probability that any 64-bit key exceeds this limit is below 1e-20.
_MAX_JUMPS = 100
_LOW_32_MASK = (1 << 32) - 1


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard for a bigint ``key``, interpreted as unsigned."""
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}, not {num_shards}")

    def make_state(lcg_state: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            lcg_state.alias("draw"),
            shard.cast("long").alias("shard"),
            target.cast("long").alias("target"),
        )

    def jump(acc: Column, _: Column) -> Column:
        lcg_state = _next_lcg_state(acc.draw)
        target = F.floor(
            (acc.target + 1)
            * (float(1 << 31) / (F.shiftrightunsigned(lcg_state, 33) + 1))
        )
        return F.when(
            acc.target < num_shards, make_state(lcg_state, acc.target, target)
        ).otherwise(acc)

    iterations = F.sequence(F.lit(1), F.lit(min(num_shards, _MAX_JUMPS)))
    return F.aggregate(
        iterations,
        make_state(key, F.lit(-1), F.lit(0)),
        jump,
        lambda acc: acc.shard.cast("int"),
    )


def shard_for_key(key: str, num_shards: int) -> Column:
    """Return the shard for a key column of any type. Null keys are hashed like any other value."""
    return jump_hash(F.xxhash64(F.col(quoted(key)).cast("string")), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its contiguous zero-based index within that shard.

    Slots are ordered by a hash of the whole row, giving each shard a deterministic pseudorandom order. Rows with
    equal keys, including null, share a shard; duplicate rows get adjacent slots. Empty input gives empty output.

    To avoid sending a whole shard or key to one task, shards are split into hash-range buckets (lanes). A slot is
    the row's index in its bucket plus the total size of the preceding buckets. ``df`` is scanned twice and must
    be deterministic.
    """
    hash_col = temp_column_name("draw")
    bucket_col = temp_column_name("lane")
    offset_col = temp_column_name("before")
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets_per_shard = math.ceil(LANES_PER_TASK * shuffle_partitions / num_shards)
    hashable_cols = [
        quoted(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    sharded_df = df.withColumns(
        {"shard": shard_for_key(key, num_shards), hash_col: F.xxhash64(*hashable_cols)}
    )
    sharded_df = sharded_df.withColumn(
        bucket_col, F.shiftright(F.shiftright(hash_col, 32) * buckets_per_shard, 32)
    )

    # At most num_shards * buckets_per_shard rows, regardless of input size.
    bucket_sizes_df = sharded_df.groupBy("shard", bucket_col).count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(bucket_col)
    ) - F.col("count")
    offsets_df = F.broadcast(
        bucket_sizes_df.select("shard", bucket_col, bucket_offset.alias(offset_col))
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("shard", bucket_col).orderBy(hash_col))
        - 1
    )
    indexed_df = sharded_df.join(offsets_df, ["shard", bucket_col]).withColumn(
        "slot", F.col(offset_col) + index_in_bucket
    )
    return indexed_df.select(
        *map(quoted, df.drop("shard", "slot").columns), "shard", "slot"
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard. ``path`` must not already exist."""
    assign_shards(df, num_shards, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _next_lcg_state(state: Column) -> Column:
    """Compute ``state * LCG_MULTIPLIER + 1`` modulo 2^64, using 32-bit halves because ANSI mode raises on overflow."""
    multiplier_high = (LCG_MULTIPLIER + (1 << 31)) >> 32
    multiplier_low = LCG_MULTIPLIER - (multiplier_high << 32)
    state_high = F.shiftright(state, 32)
    state_low = state.bitwiseAND(_LOW_32_MASK)
    low_term = state_low * multiplier_low + 1
    cross_terms = (state_high * multiplier_low).bitwiseAND(_LOW_32_MASK) + (
        state_low * multiplier_high
    ).bitwiseAND(_LOW_32_MASK)
    return F.shiftleft(cross_terms + F.shiftright(low_term, 32), 32).bitwiseOR(
        low_term.bitwiseAND(_LOW_32_MASK)
    )
