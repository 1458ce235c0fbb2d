"""Tests for sharding with jump consistent hashing."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rentlens.llm.sharding import (
    MAX_SHARDS,
    assign_shards,
    jump_hash,
    shard_for_key,
    write_shards,
)
from rentlens.operators.frames import create_local_df
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    with_conflicting_columns,
)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    shard_counts = (1, 2, 8, 9, 1000, MAX_SHARDS)
    df = create_local_df(spark, [[key] for key in keys], "key bigint")
    for key, *shards in df.select(
        "key", *(jump_hash(F.col("key"), count) for count in shard_counts)
    ).collect():
        assert shards == [
            reference_jump_hash(key % 2**64, count) for count in shard_counts
        ]


def test_adding_a_shard_rebalances_evenly_and_only_moves_keys_to_the_new_shard(spark):
    moves = Counter(
        map(
            tuple,
            spark.range(18_000)
            .select(shard_for_key("id", 8), shard_for_key("id", 9))
            .collect(),
        )
    )
    assert all(after in (before, 8) for before, after in moves)
    assert sum(
        count for (_, after), count in moves.items() if after == 8
    ) == pytest.approx(2000, rel=0.1)
    assert all(
        moves[shard, shard] == pytest.approx(2000, rel=0.1) for shard in range(8)
    )


def test_edge_case_rows_get_contiguous_slots_and_keep_their_columns(spark):
    rows = EDGE_CASE_ROWS + [(number, "tie") for number in range(60)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    sharded_df = assign_shards(docs_df, 4)
    assert sharded_df.columns == [
        *docs_df.drop("shard", "slot").columns,
        "shard",
        "slot",
    ]
    actual = sharded_df.collect()
    assert sort_rows((row.doc_id, row.text) for row in actual) == sort_rows(rows)
    assert len({(row.doc_id, row.shard) for row in actual}) == len(
        {doc_id for doc_id, _ in rows}
    )
    for shard, size in Counter(row.shard for row in actual).items():
        assert sorted(row.slot for row in actual if row.shard == shard) == list(
            range(size)
        )
    assert assign_shards(docs_df.limit(0), 4).isEmpty()


def test_skewed_key_is_spread_across_partitions_without_python_udfs(
    spark, many_partitions
):
    sharded_df = assign_shards(
        spark.range(8000).withColumn("source", F.lit("hot")), 2, key="source"
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in sharded_df.select(
            F.spark_partition_id(), "slot"
        ).collect()
    )
    assert max(partition_sizes.values()) < 3000
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_written_shards_do_not_depend_on_partitioning(spark, tmp_path):
    docs_df = spark.range(300).selectExpr("id AS doc_id", "string(id % 7) AS text")
    write_shards(docs_df.repartition(5), str(tmp_path / "shards"), 3)
    expected_df = assign_shards(docs_df.coalesce(1), 3)
    stored_df = spark.read.parquet(str(tmp_path / "shards")).select(expected_df.columns)
    assert sort_rows(stored_df.collect()) == sort_rows(expected_df.collect())


def test_rejects_shard_count_below_one(spark):
    with pytest.raises(ValueError, match="shards"):
        shard_for_key("id", 0)
