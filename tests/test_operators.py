"""Tests that the generic operators match their single-machine equivalents, including on skewed keys."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from rentlens.functions.sql import literal
from rentlens.operators import partitions, quantiles
from rentlens.operators.frames import (
    aggregate,
    conform_to_schema,
    derive_columns,
    create_local_df,
    project,
    totals,
)
from rentlens.operators.joins import (
    lookup_join,
    measure_size_bytes,
    with_group_aggregates,
)
from rentlens.operators.profile import approximate_profile, column_profile, row_digest
from rentlens.operators.quantiles import Quantile, column_quantiles, summarize
from rentlens.operators.ranking import top_per_group, with_rank
from rentlens.operators.sampling import sample_fixed_size, with_folds
from tests.helpers import column, get_physical_plan, collect_by_key, to_pandas


@pytest.fixture(scope="module")
def skewed():
    rng = np.random.default_rng(1)
    values = np.concatenate(
        [
            rng.normal(size=3000),
            np.full(900, 0.25),
            [1e300, -1e300],
            rng.lognormal(0, 4, 98),
        ]
    )
    return pd.DataFrame(
        {
            "id": np.arange(4000),
            "key": rng.choice(["hot"] * 6 + ["a", "b", "c"], 4000),
            "value": rng.permutation(values),
        }
    )


def pandas_to_spark(spark, pdf):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "line\nbreak",
        "倉庫 🏭",
        "",
        0.1,
        -1e-300,
        float("inf"),
        2**40,
        True,
        None,
    ]
    row = project(
        spark.range(1), **{f"c{i}": literal(value) for i, value in enumerate(values)}
    ).first()
    assert list(row) == values


def test_derive_columns_reads_original_values_and_conform_adds_null_columns(spark):
    swapped_df = derive_columns(
        create_local_df(spark, [(1, 2)], "a int, b int"), a="b", b="a", c="a + 10"
    )
    assert tuple(
        conform_to_schema(swapped_df, {"c": "string", "d": "int"}, ["a", "b"]).first()
    ) == (2, 1, "11", None)


def test_ranks_are_correct_across_partition_boundaries(spark, skewed, many_partitions):
    ranked = to_pandas(
        with_rank(pandas_to_spark(spark, skewed), ["key"], ["value DESC", "id"])
    )
    groups = skewed.sort_values(["value", "id"], ascending=[False, True]).groupby("key")
    assert ranked["rank"].tolist() == (groups.cumcount() + 1).sort_index().tolist()
    assert (
        ranked["group_rows"].tolist()
        == skewed.groupby("key")["id"].transform("size").tolist()
    )


def test_ranking_spreads_hot_key_across_tasks(spark, skewed, many_partitions):
    ranked_df = derive_columns(
        with_rank(pandas_to_spark(spark, skewed), ["key"], ["value", "id"]),
        task="spark_partition_id()",
    )
    assert (
        totals(aggregate(ranked_df, ["task"], n="count(*)"), most="max(n)")["most"]
        < len(skewed) / 4
    )


@pytest.mark.parametrize("count", [3, 1200])
def test_top_rows_per_group(spark, skewed, count):
    expected = skewed.sort_values(["value", "id"]).groupby("key").head(count)
    assert column(
        top_per_group(pandas_to_spark(spark, skewed), ["key"], ["value", "id"], count),
        "id",
    ) == sorted(expected["id"])


@pytest.mark.parametrize("task_values", [20, 50_000])
def test_quantiles_are_exact(spark, skewed, monkeypatch, task_values):
    monkeypatch.setattr(quantiles, "TASK_VALUES", task_values)
    probabilities = (0.0, 0.01, 0.5, 0.77, 1.0)
    aggregations = {f"q{i}": Quantile("value", p) for i, p in enumerate(probabilities)}
    aggregations |= {"n": "count(*)", "sparse": Quantile("IF(key = 'a', id, NULL)")}
    actual = collect_by_key(
        summarize(pandas_to_spark(spark, skewed), ["key"], aggregations), "key"
    )
    for key, group in skewed.groupby("key"):
        assert [actual[key][f"q{i}"] for i in range(5)] == pytest.approx(
            group["value"].quantile(probabilities), rel=1e-12
        )
        assert actual[key]["n"] == len(group)
        assert actual[key]["sparse"] == (group["id"].median() if key == "a" else None)


def test_column_quantiles_handle_full_double_range(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "TASK_VALUES", 2)
    df = create_local_df(
        spark,
        [(x, None) for x in (-1.7e308, 1.0, 2.0, 2.0, 4.0, 9.0, 1.7e308)],
        "x double, empty double",
    )
    assert column_quantiles(df, ["x", "empty"], [0.5, 0.75]) == {"x": [2.0, 6.5]}


def test_salted_join_preserves_rows_and_balances_partitions(
    spark, nothing_is_small, many_partitions
):
    facts_df = project(
        spark.range(6000, numPartitions=24),
        "id",
        key="CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END",
    )
    lookup_df = project(spark.range(3000), key="int(id)", doubled="2 * id")
    joined = to_pandas(
        derive_columns(
            lookup_join(facts_df, lookup_df, ["key"]), task="spark_partition_id()"
        ),
        "id",
    )
    assert joined["id"].tolist() == list(range(6000))
    assert joined["doubled"].equals((2 * joined["key"]).where(joined["key"] < 3000))
    assert joined["task"].value_counts().max() < 1500


def test_small_fact_table_joins_large_lookup_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr("rentlens.operators.joins.BROADCAST_BYTES", 10_000)
    facts_df = create_local_df(
        spark, [(1, 7), (2, 7), (3, None), (4, -1)], "id int, key bigint"
    )
    joined_df = lookup_join(
        facts_df, project(spark.range(100_000), key="id", doubled="2 * id"), ["key"]
    )
    assert column(project(joined_df, "id", "doubled"), "doubled") == [
        14,
        14,
        None,
        None,
    ]
    assert "Exchange hashpartitioning" not in get_physical_plan(joined_df)


def test_table_with_underestimated_size_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr("rentlens.operators.joins.BROADCAST_BYTES", 100_000)
    exploded_df = project(
        spark.range(1000), key="explode(sequence(100 * id, 100 * id + 99))"
    )
    joined_df = lookup_join(
        project(spark.range(200_000), key="id"), exploded_df, ["key"], "inner"
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert joined_df.count() == 100_000


def test_group_aggregates_are_added_to_every_row(spark, skewed):
    actual = to_pandas(
        with_group_aggregates(pandas_to_spark(spark, skewed), ["key"], last="max(id)"),
        "id",
    )
    assert (
        actual["last"].tolist() == skewed.groupby("key")["id"].transform("max").tolist()
    )


def test_measured_size_accounts_for_long_strings(spark):
    assert (
        measure_size_bytes(project(spark.range(10), text="repeat('x', 1000)")) >= 10_000
    )


def test_sample_has_exact_size_and_ignores_row_order(spark):
    df = spark.range(20_000)
    sample = to_pandas(sample_fixed_size(df, "id", 400, 20_000, "first"), "draw_no")
    assert sample["draw_no"].tolist() == list(range(1, 401))
    assert sample["id"].is_unique
    assert abs(sample["id"].mean() - 10_000) < 1200
    assert sample.equals(
        to_pandas(
            sample_fixed_size(df.repartition(5), "id", 400, 20_000, "first"), "draw_no"
        )
    )
    assert (
        len(
            set(sample["id"])
            & set(column(sample_fixed_size(df, "id", 400, 20_000, "second"), "id"))
        )
        < 30
    )
    assert sample_fixed_size(spark.range(7), "id", 400, 7, "first").count() == 7


def test_fold_sizes_differ_by_at_most_one(spark):
    assert sorted(
        to_pandas(with_folds(spark.range(103), "id", 5))["fold"].value_counts()
    ) == [20, 20, 21, 21, 21]


def test_column_profile_distinguishes_all_null_from_constant(spark):
    rows = [
        ("", None, 0.0, 2**60),
        ("a", None, -0.0, 2**60 + 1),
        (None, None, None, None),
    ]
    df = create_local_df(
        spark, rows, "text string, empty double, zero double, big bigint"
    )
    profile = collect_by_key(column_profile(df, df.columns), "column_name")
    stats = {
        name: (row["null_count"], row["distinct_values"], row["is_constant"])
        for name, row in profile.items()
    }
    assert stats == {
        "text": (1, 2, False),
        "empty": (3, 0, False),
        "zero": (1, 1, True),
        "big": (1, 2, False),
    }
    assert column_profile(df.limit(0), df.columns).isEmpty()


def test_row_digest_distinguishes_null_positions(spark):
    df = create_local_df(
        spark, [("a", None), (None, "a"), ("a", None), ("a", "")], "x string, y string"
    )
    assert project(df, digest=row_digest(df, ["x", "y"])).distinct().count() == 3


def test_approximate_profile_stays_within_error_bounds(spark):
    df = project(
        spark.range(200_000, numPartitions=4), x="id DIV 2", empty="double(NULL)"
    )
    profile = collect_by_key(approximate_profile(df, ["x", "empty"]), "column_name")
    assert profile["x"]["distinct_estimate"] == pytest.approx(100_000, rel=0.03)
    assert [profile["x"][name] for name in ("p01", "p50", "p99")] == pytest.approx(
        [1000, 50_000, 99_000], abs=50
    )
    assert (
        profile["empty"]["n"],
        profile["empty"]["distinct_estimate"],
        profile["empty"]["p50"],
    ) == (0, 0, None)


@pytest.mark.parametrize("parts", [1, 2, 11])
def test_tree_reduce_sums_each_partition_once(spark, monkeypatch, parts):
    monkeypatch.setattr(partitions, "FAN_IN", 3)
    tables = partitions.partition_tables(spark.range(25_000, numPartitions=parts))
    summaries = tables.map(lambda table: np.array([1, table["id"].to_numpy().sum()]))
    assert partitions.tree_reduce(summaries, np.add).tolist() == [
        parts,
        sum(range(25_000)),
    ]
