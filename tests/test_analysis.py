"""Tests for residual diagnostics against direct computation, and for opportunity and timing category boundaries."""

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest
from rentlens.analysis.opportunities import ScreeningCriteria, score_histogram
from rentlens.analysis.predictions import compared
from rentlens.functions import normal
from rentlens.functions.opportunity import opportunity_score
from rentlens.operators.frames import derive_columns, create_local_df
from rentlens.plans import opportunities
from rentlens.plans.listings import approx_measure_profile
from rentlens.plans.residuals import (
    residual_density_curve,
    residual_normality,
    residual_qq_points,
    residual_trend,
)
from tests.helpers import column, to_pandas, write_tables


@pytest.fixture(scope="module")
def runs():
    rng = np.random.default_rng(5)
    return {
        1: rng.normal(size=701),
        2: np.append(rng.exponential(size=2999), 4000.0),
        3: np.full(60, 0.5),
        4: rng.normal(size=52),
        5: np.array([1.0]),
    }


@pytest.fixture(scope="module")
def predictions(spark, runs):
    """Return predictions that increase within each run, following the order of the errors in ``runs``."""
    errors = np.concatenate(list(runs.values()))
    predicted = np.arange(len(errors)) / 64
    return compared(
        spark.createDataFrame(
            pa.table(
                {
                    "prediction_id": np.arange(len(errors)),
                    "run_id": np.repeat(
                        list(runs), [len(run) for run in runs.values()]
                    ),
                    "predicted": predicted,
                    "actual": predicted - errors,
                }
            )
        )
    )


def reference_normal_log_cdf(z):
    """Return the standard normal log CDF, using Laplace's continued fraction in the far left tail."""
    if z > -5:
        return math.log(NormalDist().cdf(z))
    fraction = -z
    for step in range(200, 0, -1):
        fraction = -z + step / fraction
    return -z * z / 2 - math.log(fraction * math.sqrt(2 * math.pi))


def test_opportunity_category_boundaries(spark):
    predicted = [400.0, 110.5, 110.0, 105.0, 95.0, 94.5, 90.0, 89.5]
    rows = [*((n, 100.0, value) for n, value in enumerate(predicted)), (9, 0.0, 5.0)]
    scored_df = derive_columns(
        create_local_df(spark, rows, "id int, actual double, predicted double"),
        **opportunity_score()
    )
    assert column(scored_df, "score")[0] == 100
    assert column(scored_df, "category") == [
        "Strong Buy",
        "Strong Buy",
        "Buy",
        "Fair Value",
        "Fair Value",
        "Avoid",
        "Avoid",
        "Strong Avoid",
        None,
    ]
    assert column(score_histogram(scored_df, 4), "n") == [4, 3, 0, 1]


def test_timing_uses_unrounded_days(spark, tmp_path):
    rows = [
        {"property_id": n, "predicted": days}
        for n, days in enumerate([-3.0, 7.0, 7.03, 0.25, 90.5, float("nan")])
    ]
    strategy_df = opportunities.dom_bidding_strategy(
        spark, write_tables(spark, tmp_path, dom_predictions=rows)
    )
    assert column(strategy_df, "predicted_days") == [0.0, 7.0, 7.0, 0.2, 90.5]
    assert column(strategy_df, "timing") == [
        "Quick Sale",
        "Quick Sale",
        "Normal",
        "Quick Sale",
        "Extended",
    ]


def test_shortlist_applies_screening_criteria_and_sorts_export(spark, data_dir, output):
    criteria = ScreeningCriteria(
        lowest_score=-5.0, highest_score=15.0, distressed=False
    )
    shortlist = to_pandas(
        opportunities.opportunity_shortlist(
            spark, data_dir, output.folder, criteria, 3, "actual", True
        )
    )
    assert shortlist["score"].between(-5, 15).all()
    assert shortlist["rank"].max() == 3
    exported = output.read_csv("screened_buildings").toArrow().to_pandas()
    assert exported["actual"].is_monotonic_increasing
    assert not exported["is_distressed"].any()


def test_recommendations_reflect_distress_flags(spark, data_dir):
    recommendations = to_pandas(
        opportunities.investment_recommendations(spark, data_dir)
    )
    flags = to_pandas(opportunities.distress_flags(spark, data_dir)).merge(
        recommendations
    )
    assert flags["distress_note"].notna().equals(flags["is_distressed"])
    assert (
        flags["strategy"]
        .str.contains("turnaround")
        .equals(flags["is_distressed"] & (flags["action"] == "BUY"))
    )


def test_opportunity_report(spark, data_dir, output, naive_error):
    report = to_pandas(
        opportunities.opportunity_report_job(spark, data_dir, output.folder)
    )
    assert (report["predicted"] - report["actual"]).abs().mean() < 0.8 * naive_error
    assert abs(report["is_anomaly"].sum() - 0.05 * len(report)) <= 1
    top_ranks = report.sort_values(["score", "property_id"], ascending=[False, True])[
        "top_rank"
    ]
    assert top_ranks.head(20).tolist() == list(range(1, 21))
    assert top_ranks.count() == 20
    assert opportunities.newest_opportunity_report(spark, output.folder).count() == len(
        report
    )
    assert (
        output.read_json("opportunity_summary")["counts"]["distressed"]
        == report["is_distressed"].sum()
    )


def test_every_scored_building_gets_a_recommendation(spark, data_dir):
    recommendations = to_pandas(
        opportunities.investment_recommendations(spark, data_dir)
    )
    assert recommendations["property_id"].tolist() == column(
        opportunities.opportunity_scores(spark, data_dir), "property_id"
    )
    assert recommendations["strategy"].notna().all()


def test_normal_quantile_and_log_cdf_match_standard_library():
    probabilities = np.append(
        np.logspace(-300, -1, 200), np.linspace(0.001, 0.999, 999)
    )
    np.testing.assert_allclose(
        normal.quantile(probabilities),
        list(map(NormalDist().inv_cdf, probabilities)),
        atol=1e-12,
    )
    z_scores = np.linspace(-30, 5, 701)
    expected = [math.log(math.erfc(-z / math.sqrt(2)) / 2) for z in z_scores]
    np.testing.assert_allclose(
        normal.log_cdf(z_scores), expected, rtol=1e-12, atol=1e-15
    )


def test_residual_jobs_count_each_valid_prediction_once(spark, data_dir, tables):
    valid = (
        to_pandas(tables["rent_predictions"])
        .dropna(subset=["actual", "predicted"])
        .drop_duplicates()
    )
    run_sizes = valid.groupby("run_id").size()
    assert (
        to_pandas(residual_qq_points(spark, data_dir))["prediction_id"].tolist()
        == valid["prediction_id"].tolist()
    )
    assert (
        to_pandas(residual_normality(spark, data_dir))["n"].tolist()
        == run_sizes[run_sizes >= 8].tolist()
    )
    assert (
        to_pandas(residual_trend(spark, data_dir))
        .groupby("run_id")
        .size()
        .equals(run_sizes[run_sizes > 51])
    )
    densities = to_pandas(residual_density_curve(spark, data_dir)).groupby("run_id")[
        "density"
    ]
    assert (densities.max() > 0)[run_sizes[run_sizes >= 8].index].all()


def test_approximate_profile_is_close_to_exact_statistics(spark, data_dir, tables):
    areas = to_pandas(tables["listing_exports"].select("rba"))["rba"].dropna()
    profile = (
        approx_measure_profile(spark, data_dir).where("column_name = 'rba'").first()
    )
    assert profile.n == len(areas)
    assert profile.distinct_estimate == pytest.approx(areas.nunique(), rel=0.05)
    assert areas.quantile(0.49) <= profile.p50 <= areas.quantile(0.51)
