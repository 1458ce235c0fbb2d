"""Tests for Spark execution plans: column pruning, predicate pushdown, shuffle counts and tolerance of executor loss."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from rentlens.features.encoding import TargetEncoding
from rentlens.features.imputation import DonorFill
from rentlens.plans import accuracy, audits, features, opportunities
from rentlens.session import JOB_SETTINGS, apply_job_settings
from rentlens.storage import materialize, get_shared_root
from tests.helpers import get_physical_plan

# Expected row counts for queries that list their checks or columns even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "data_validation_job": 1,
    "leakage_audit_job": 32,
    "business_rule_audit": 10,
    "target_leakage_scan": 32,
    "stage_schema_report": 3,
}


def test_donor_imputation_uses_no_shuffle_or_python_udf(spark, data_dir):
    assert not re.search(
        r"\bExchange|Python|Arrow",
        get_physical_plan(features.impute_from_observed(spark, data_dir)),
    )


def count_spark_jobs(spark, action):
    """Return the number of Spark jobs an action triggers, including adaptive query stages."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


def test_fitted_steps_trigger_no_jobs_to_size_lookup_tables(
    spark, tables, nothing_is_small
):
    records_df = tables["property_records"]
    encoder = TargetEncoding.learn(records_df)
    imputer = DonorFill.learn(records_df)
    assert (
        count_spark_jobs(spark, lambda: encoder.apply(imputer.apply(records_df))) == 0
    )


def test_validation_job_count_is_bounded(spark, data_dir):
    assert (
        count_spark_jobs(spark, lambda: audits.data_validation_job(spark, data_dir))
        <= 18
    )


def test_scan_prunes_unused_columns(spark, data_dir):
    plan = get_physical_plan(features.temporal_features(spark, data_dir))
    assert (
        "ReadSchema: struct<property_id:bigint,year_built:int,last_sale_date:date>"
        in plan
    )


def test_invalid_prediction_filter_is_pushed_down(spark, data_dir):
    assert re.search(
        r"PushedFilters: .*GreaterThan\(actual",
        get_physical_plan(accuracy.rent_accuracy_metrics(spark, data_dir)),
    )


def test_latest_prediction_is_selected_before_shuffle(spark, data_dir):
    plan = get_physical_plan(opportunities.opportunity_scores(spark, data_dir))
    assert plan.count("Exchange") == 1
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_materialize_writes_to_shared_storage(spark):
    shared_dir = Path(get_shared_root(spark).removeprefix("file:"))
    existing_paths = set(shared_dir.iterdir())
    materialized_df = materialize(spark.range(5))
    assert set(shared_dir.iterdir()) - existing_paths
    assert "Range" not in get_physical_plan(materialized_df)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)


def test_job_settings_do_not_override_session_config(spark):
    session = spark.newSession()
    key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.set(key, "1234")
    apply_job_settings(session)
    assert {name: session.conf.get(name) for name in JOB_SETTINGS} == JOB_SETTINGS | {
        key: "1234"
    }
