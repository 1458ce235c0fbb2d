"""Tests for random donor imputation when the observed values contain duplicates."""

import re

from rentlens.features.imputation import DonorFill
from rentlens.operators.frames import project
from rentlens.operators.sampling import random_key
from tests.helpers import column, get_physical_plan


def make_measures_df(spark):
    return project(
        spark.range(6000),
        property_id="id",
        x="IF(id % 3 = 0, NULL, floor(300 / (1 + id % 701)) - 4D)",
    )


def test_deduplicates_donors_and_imputes_without_shuffle(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr("rentlens.operators.joins.BROADCAST_BYTES", 10_000)
    df = make_measures_df(spark)
    imputer = DonorFill.learn(df, ["x"])
    assert imputer.donors.count() == len(set(column(df, "x")) - {None})
    assert not re.search(r"\bExchange", get_physical_plan(imputer.apply(df)))


def test_imputes_observed_value_at_sampled_rank(
    spark, many_partitions, nothing_is_small
):
    df = make_measures_df(spark)
    values = column(df, "x")
    observed = sorted(value for value in values if value is not None)
    draws = column(
        project(df, "property_id", draw=random_key("x", "0", "property_id")), "draw"
    )
    expected = [
        observed[draw % len(observed)] if x is None else x
        for x, draw in zip(values, draws, strict=True)
    ]
    assert column(DonorFill.learn(df, ["x"]).apply(df), "x") == expected
