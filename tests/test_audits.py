"""Tests that the audits detect injected data and model issues."""

import pytest

from rentlens.audits.findings import Finding
from rentlens.audits.leakage import check_precomputed_columns, scan_target_leakage
from rentlens.audits.models import audit_model, check_predictions
from rentlens.audits.quality import audit_listings, schema_findings
from rentlens.audits.rules import count_violations
from rentlens.cli import main
from rentlens.columns import TEXT_NUMBER_COLUMNS
from rentlens.operators.frames import create_local_df, project
from rentlens.plans.accuracy import (
    model_validation_job,
    overfitting_audit,
    prediction_sanity_audit,
)
from rentlens.plans.audits import (
    data_validation_job,
    export_validation_job,
    leakage_audit_job,
)
from rentlens.plans.listings import parse_listing_numbers
from rentlens.plans.validated_run import validated_training_run
from rentlens.sources.reports import JobOutput
from tests.helpers import collect_by_key, make_input_df, write_tables


def test_empty_table_yields_single_finding(spark):
    assert audit_listings(make_input_df(spark, "property_records", [])) == [
        Finding("empty_table", "table", "error", 0)
    ]


def test_detects_schema_issues(spark):
    df = spark.range(3).selectExpr(
        "'a' AS market_name",
        "id AS rba",
        "id AS rba",
        "string(id) AS rent",
        "double(NULL) AS latitude",
    )
    levels = {
        (finding.check_name, finding.subject): finding.level
        for finding in audit_listings(df)
    }
    assert levels == {
        ("missing_column", "property_address"): "error",
        ("missing_column", "longitude"): "error",
        ("repeated_column", "rba"): "error",
        ("not_numeric", "rent"): "warning",
        ("identifier_like", "rent"): "warning",
        ("all_null", "latitude"): "error",
        ("high_missing", "latitude"): "warning",
        ("zero_variance", "market_name"): "warning",
    }


def test_expected_columns_depend_on_stage():
    assert {finding.level for finding in schema_findings(["rent"], "raw")} == {
        "warning"
    }
    assert len(schema_findings(["rent"], "raw")) == 58
    assert schema_findings(["rent"], "split") == []
    assert schema_findings(["property_address"], "split") == [
        Finding("missing_column", "rent", "error"),
        Finding("key_present", "property_address", "warning"),
    ]


def test_raw_exports_are_parsed_before_audit(spark, data_dir, output):
    findings = collect_by_key(
        export_validation_job(spark, data_dir, output.folder), "check_name", "subject"
    )
    rents_df = parse_listing_numbers(spark, data_dir).select("rent")
    assert (
        findings["business_rule", "rent_range"]["observed"]
        == rents_df.filter("rent NOT BETWEEN 0.5 AND 200").count()
    )
    assert "not_numeric" not in {check for check, _ in findings}
    assert (
        {"rent"}
        < {subject for check, subject in findings if check == "unparsed_text"}
        < set(TEXT_NUMBER_COLUMNS)
    )
    assert findings["unparsed_text", "rent"]["level"] == "info"
    assert findings["duplicate_rows", "table"]["observed"] > 0
    assert output.read_json("export_validation")["stage"] == "raw"


def test_model_findings_match_individual_audits(spark, data_dir, output):
    findings = collect_by_key(
        model_validation_job(spark, data_dir, output.folder), "run_id", "subject"
    )
    for run, gaps in collect_by_key(
        overfitting_audit(spark, data_dir), "run_id"
    ).items():
        assert (
            findings.get((run, "mae_ratio"), {"level": "ok"})["level"]
            == gaps["mae_level"]
        )
    for run, sanity in collect_by_key(
        prediction_sanity_audit(spark, data_dir), "run_id"
    ).items():
        levels = [
            row["level"]
            for key, row in findings.items()
            if (key[0], row["check_name"]) == (run, "predictions")
        ]
        assert (levels.count("error"), levels.count("warning")) == (
            sanity["errors"],
            sanity["warnings"],
        )
    assert {subject for _, subject in findings} >= {
        "mae_ratio",
        "constant",
        "few_values",
        "off_center",
        "not_normal",
    }
    assert output.read_csv("model_findings").count() == len(findings)


def test_reports_data_quality_issues(spark, tmp_path, output):
    rows = [{"rba": float(size)} for size in (*range(10, 26), -100, 9000, 9000)]
    findings = data_validation_job(
        spark, write_tables(spark, tmp_path, property_records=rows), output.folder
    )
    observed = {
        key: row["observed"]
        for key, row in collect_by_key(findings, "check_name", "subject").items()
    }
    assert (
        observed["duplicate_rows", "table"]
        == observed["negative_values", "rba"]
        == observed["business_rule", "rba_positive"]
        == 1
    )
    assert observed["many_outliers", "rba"] == pytest.approx(3 / 19)
    assert observed["overall_missing", "table"] == pytest.approx(58 / 59)
    report = output.read_json("data_validation")
    assert (
        report["stage"],
        report["passed"],
        report["errors"] + report["warnings"],
    ) == ("clean_data", False, len(observed))


def test_rules_use_inclusive_bounds_and_skip_missing_columns(spark):
    rows = [
        (1, 0.5, 55.0, -130.0),
        (2, 200.01, None, None),
        (3, None, None, 5.0),
        (4, 200.0, 20.0, -60.0),
    ]
    df = create_local_df(
        spark,
        rows,
        "property_id bigint, rent double, latitude double, longitude double",
    )
    assert sorted(map(tuple, count_violations(df).collect())) == [
        ("coordinates_range", "warning", 1, 3),
        ("rent_range", "warning", 1, 2),
    ]


def test_leakage_audit_reports_overlap_examples_and_precomputed_columns(
    spark, data_dir, output
):
    leakage_audit_job(spark, data_dir, output.folder)
    report = output.read_json("leakage_audit")
    assert {example["labeling"] for example in report["overlap_examples"]} == {
        "legacy_split"
    }
    assert (
        sum(example["subject"] == "train_val" for example in report["overlap_examples"])
        == 5
    )
    assert [
        finding.subject
        for finding in check_precomputed_columns(["rba", "Rent_Mean", "pca_1"])
    ] == ["Rent_Mean", "pca_1"]


def test_scaled_copy_of_target_is_flagged_as_error(spark):
    rows = [
        {"split": split, "rent": float(n), "rba": 2.0 * n, "stories": 3.0}
        for split in ("train", "val", "test")
        for n in range(12)
    ]
    scan = collect_by_key(
        scan_target_leakage(make_input_df(spark, "property_records", rows)),
        "column_name",
    )
    assert (scan["rba"]["level"], scan["rba"]["same_spread"]) == ("error", True)
    assert (
        scan["stories"]["correlation"],
        scan["stories"]["same_spread"],
        scan["cranes"]["n"],
    ) == (None, False, 0)


def test_detects_invalid_and_constant_predictions(spark):
    values = [
        (1, float("nan")),
        (1, None),
        (1, float("-inf")),
        (1, -2.0),
        (1, 300.0),
        (2, 0.1),
        (2, 0.1),
        (3, None),
    ]
    predictions_df = make_input_df(
        spark,
        "rent_predictions",
        [
            {"run_id": r, "predicted": p, "actual": 1.0 + n}
            for n, (r, p) in enumerate(values)
        ],
    )
    runs = collect_by_key(check_predictions(predictions_df), "run_id")
    assert [
        runs[1][name]
        for name in ("not_a_number", "infinite", "out_of_range", "negative", "errors")
    ] == [2, 1, 2, 1, 3]
    assert (runs[2]["std_ratio"], runs[2]["errors"], runs[3]["std_ratio"]) == (
        0,
        1,
        None,
    )


def test_detects_overfitted_model(spark):
    predictions_df = project(
        spark.range(100),
        property_id="id",
        split="IF(id < 50, 'train', 'val')",
        actual="10D + id % 7",
        predicted="IF(id < 50, actual, 30D)",
    )
    importances_df = create_local_df(
        spark, [("a", 1.0), ("b", 0.0), ("c", 0.0)], "feature string, importance double"
    )
    assert {
        finding.subject for finding in audit_model(predictions_df, importances_df)
    } >= {
        "mae_ratio",
        "r2_gap",
        "too_perfect",
        "worse_than_mean",
        "off_center",
        "constant",
        "one_dominates",
        "mostly_unused",
    }


def test_only_leakage_errors_stop_a_run(spark, data_dir, output, naive_error):
    stages = collect_by_key(
        validated_training_run(spark, data_dir, output.folder), "labeling", "stage_no"
    )
    assert [stages["legacy_split", n]["status"] for n in range(1, 6)] == [
        "failed",
        "stopped",
        "skipped",
        "skipped",
        "skipped",
    ]
    assert stages["split", 1]["status"] == "failed"
    assert stages["split", 5]["status"] == "passed"
    assert stages["split", 5]["val_mae"] < 0.8 * naive_error
    assert stages["legacy_split", 5]["input_rows"] is None
    reports = JobOutput(spark, output.path("split"))
    assert "clean_data" in reports.read_json("run_summary")["stages_with_errors"]
    assert len(reports.read_json("error_analysis")["worst_markets"]) == 5


def test_run_without_train_rows_continues_past_failed_stages(spark, tmp_path):
    data_dir = write_tables(
        spark, tmp_path, property_records=[{"split": "val", "rent": 10.0}]
    )
    stages = collect_by_key(
        validated_training_run(spark, data_dir), "labeling", "stage_no"
    )
    assert [stages["split", stage_no]["status"] for stage_no in (3, 4, 5)] == [
        "failed",
        "failed",
        "passed",
    ]
    assert (stages["split", 5]["input_rows"], stages["split", 5]["val_mae"]) == (
        1,
        None,
    )
    assert stages["legacy_split", 5]["input_rows"] == 0


def test_leakage_returns_nonzero_exit_code(spark, tmp_path):
    rows = [
        {"split": split, "property_address": "1 Elm St", "rent": 10.0}
        for split in ("train", "val")
    ]
    assert (
        main(
            [
                "validated_training_run",
                write_tables(spark, tmp_path, property_records=rows),
                "--labelings",
                "split",
            ]
        )
        == 1
    )
