"""Tests for feature step edge cases and pipeline-wide invariants."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from rentlens.audits.features import audit_features
from rentlens.features.imputation import ConstantFill, DonorFill, DropSparse
from rentlens.features.matrix import EXCLUDED_FEATURES, FeatureLayout, rent_matrix
from rentlens.features.outliers import Winsorize
from rentlens.features.ratios import Ratios
from rentlens.features.scaling import Standardize
from rentlens.features.temporal import Temporal
from rentlens.operators.frames import derive_columns, create_local_df, project
from rentlens.plans.features import engineer_features_job
from rentlens.plans.features_sql import ENGINEERED_FEATURES
from rentlens.sources.saved_state import load_state
from tests.helpers import (
    assert_same_rows,
    column,
    collect_dense_features,
    collect_by_key,
    run_sql,
    make_input_df,
    to_pandas,
)


def test_building_age_and_era_boundaries(spark):
    years = [1874, 1875, 1980, 1981, 2000, 2010, 2011, 2041, None]
    temporal_df = Temporal().apply(
        make_input_df(
            spark, "property_records", [{"year_built": year} for year in years]
        )
    )
    assert column(temporal_df, "building_age") == [
        None,
        150,
        45,
        44,
        25,
        15,
        14,
        0,
        None,
    ]
    assert column(temporal_df, "construction_era") == ["Pre-1980"] * 3 + [
        "1980-2000"
    ] * 2 + ["2000-2010"] + ["Post-2010"] * 2 + ["Unknown"]


def test_future_sale_has_sale_data_but_null_years_since_sale(spark):
    row = (
        Temporal()
        .apply(
            make_input_df(
                spark, "property_records", [{"last_sale_date": date(2026, 3, 1)}]
            )
        )
        .first()
    )
    assert (
        row.years_since_sale,
        row.has_sale_data,
        row.sale_month_sin,
        row.sale_month_cos,
    ) == (None, 1, 1.0, 0.0)


def test_ratios_handle_invalid_values_and_missing_columns(spark):
    rows = [
        (1, 500.0, 0.0, -1.0),
        (2, None, 10.0, 2.0),
        (3, -1.0, None, None),
        (4, 1e308, 1e-300, 1.0),
    ]
    ratios_df = Ratios().apply(
        create_local_df(
            spark, rows, "id int, rba double, land_sf double, stories double"
        )
    )
    assert column(ratios_df, "floor_area_ratio") == [0, None, 0, None]
    assert column(ratios_df, "avg_floor_size")[:3] == [500, None, -1]
    assert column(ratios_df, "log_building_size")[1:3] == [0, None]
    assert "tax_burden" not in ratios_df.columns


def test_missing_indicators_are_added_only_above_null_threshold(spark):
    df = project(
        spark.range(20),
        "id",
        cranes="IF(id > 0, 1D, NULL)",
        stories="IF(id > 0, id, NULL)",
        land_sf="IF(id > 1, id, NULL)",
        tax_year="int(NULL)",
    )
    filled_df = ConstantFill.learn(df).apply(df)
    assert [name for name in filled_df.columns if name.endswith("_was_missing")] == [
        "cranes_was_missing",
        "land_sf_was_missing",
    ]
    assert tuple(filled_df.first()) == (0, 0.0, 10.0, 10.5, None, 1, 1)


def test_drops_only_columns_over_90_percent_null(spark):
    df = project(
        spark.range(20), kept="IF(id < 2, id, NULL)", dropped="IF(id < 1, id, NULL)"
    )
    assert DropSparse.learn(df).dropped == ["dropped"]


@pytest.mark.parametrize("observed_rows", [40, 5000])
def test_imputed_values_follow_observed_distribution(spark, observed_rows):
    df = project(
        spark.range(observed_rows + 20_000),
        property_id="id",
        x=f"IF(id < {observed_rows}, pow(id, 3), NULL)",
    )
    imputer = DonorFill.learn(df, ["x"])
    values = to_pandas(imputer.apply(df))["x"].to_numpy()
    observed = values[:observed_rows]
    imputed = values[observed_rows:]
    assert imputer.donors.count() == observed_rows
    assert (imputed == observed.max()).sum() < 10 + 1.3 * 20_000 / observed_rows
    assert np.isin(imputed, observed).all()
    empirical_cdf = np.searchsorted(np.sort(imputed), observed, "right") / len(imputed)
    assert (
        np.abs(empirical_cdf - np.arange(1, observed_rows + 1) / observed_rows).max()
        < 0.015
    )
    assert (
        column(DonorFill.learn(df.repartition(3), ["x"]).apply(df), "x")
        == values.tolist()
    )


def test_steps_fitted_on_empty_data_pass_through_or_return_null(spark):
    df = create_local_df(spark, [(1, 5.0)], "id int, rent double")
    assert tuple(Winsorize.learn(df.limit(0)).apply(df).first()) == (1, 5.0, 0, 0)
    assert tuple(Standardize.learn(df.limit(0), ["rent"]).apply(df).first()) == (
        1,
        None,
    )
    assert tuple(Standardize.learn(df, ["rent"]).apply(df).first()) == (1, 0.0)


def test_feature_layout_uses_only_train_categories(spark):
    rows = [
        (1, 2.0, "b"),
        (2, None, ""),
        (3, 3.0, "it's"),
        (4, 4.0, None),
        (5, 5.0, "new"),
    ]
    df = create_local_df(spark, rows, "property_id int, rba double, zoning string")
    layout = FeatureLayout.learn(df, df.where("property_id < 5"))
    assert layout.names == ["rba", "zoning_b", "zoning_it's"]
    vectors = collect_dense_features(derive_columns(df, features=layout.vector()))
    assert vectors.tolist() == [[2, 1, 0], [0, 0, 0], [3, 0, 1], [4, 0, 0], [5, 0, 0]]


def test_feature_job_matches_sql_and_saved_state_reproduces_output(
    spark, data_dir, tables, output, tmp_path
):
    result_df = engineer_features_job(spark, data_dir, output.folder)
    assert_same_rows(
        result_df.drop("parking_ratio").toArrow(),
        run_sql(ENGINEERED_FEATURES, data_dir),
    )
    summary = output.read_json("feature_summary")
    assert "for_sale_price" in summary["dropped_columns"]
    assert "building_age" in summary["new_columns"]
    assert (
        summary["nulls_before"]["ceiling_ht"]
        > summary["nulls_after"]["ceiling_ht"]
        == 0
    )
    pipeline = load_state(
        spark, str(next((tmp_path / "output" / "feature_state").iterdir()))
    )
    assert_same_rows(
        pipeline.apply(tables["property_records"]).toArrow(),
        output.table("engineered_features").read().toArrow(),
    )


def test_holdout_rents_and_target_proxies_do_not_leak_into_features(tables, matrix):
    perturbed_df = derive_columns(
        tables["property_records"],
        rent="IF(split = 'train', rent, 3 * rent)",
        avg_direct_rent="rent",
    )
    perturbed_matrix = rent_matrix(perturbed_df.repartition(3))
    assert perturbed_matrix.names == matrix.names
    assert not set(EXCLUDED_FEATURES) & set(matrix.names)
    original_features, perturbed_features = (
        collect_dense_features(m.rows) for m in (matrix, perturbed_matrix)
    )
    np.testing.assert_allclose(
        original_features, perturbed_features, rtol=1e-9, atol=1e-9
    )


def test_matrix_profile(matrix, records):
    profile = collect_by_key(matrix.profile(), "feature", "split")
    val = records[(records.split == "val") & records.rent.notna()]
    assert len(profile) == 3 * len(matrix.names)
    assert profile["star_rating", "val"]["n"] == len(val)
    assert profile["star_rating", "val"]["mean_value"] == pytest.approx(
        val.star_rating.fillna(0).mean()
    )
    assert profile["building_class_C", "val"]["mean_value"] == pytest.approx(
        (val.building_class == "C").mean()
    )
    assert profile["parking_ratio", "val"]["mean_value"] is None


def test_feature_audit_counts_invariant_violations(spark):
    rows = [
        (10.0, 0, -0.5, 4.9, 1.0),
        (20.0, 2, 1.0, 30.0, 2.0),
        (None, 1, None, 30.1, 6.0),
    ]
    schema = (
        "rent double, rba_was_missing int, log_land_area double, zoning_target_encoded double,"
        " dist_to_market_center double"
    )
    audit = collect_by_key(
        audit_features(create_local_df(spark, rows, schema), ["rent"]), "family"
    )
    assert {family: row["violations"] for family, row in audit.items()} == {
        "missing_flag": 1,
        "log": 1,
        "target_encoding": 2,
        "geospatial": 0,
    }
    assert audit["log"]["null_count"] == 1
    assert audit["geospatial"]["median_value"] == 2
    assert audit["geospatial"]["std_value"] == pytest.approx(pd.Series([1, 2, 6]).std())
