"""Data quality and leakage audits for listing exports, property records and train/val/test splits."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.audits.findings import FINDING_SCHEMA, build_audit_report
from rentlens.audits.leakage import check_precomputed_columns, scan_target_leakage
from rentlens.audits.quality import (
    audit_exports,
    audit_listings,
    describe_listings,
    iqr_outliers,
)
from rentlens.audits.rules import count_violations, find_invalid_labels
from rentlens.audits.splits import (
    audit_splits,
    by_labeling,
    market_shares,
    overlap_examples,
    profile_splits,
)
from rentlens.operators.frames import collect_as_dicts, create_local_df, project
from rentlens.preparation.cleaning import clean_listings
from rentlens.session import run_concurrently
from rentlens.sources.reports import JobOutput
from rentlens.sources.tables import Tables


def data_validation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str = "clean_data",
) -> DataFrame:
    """Run all schema, quality and business-rule checks on the property records and write a JSON report."""
    findings = audit_listings(Tables(spark, data_dir).as_stored("property_records"))
    JobOutput(spark, output_dir).write_json(
        "data_validation", stage=stage, **build_audit_report(findings)
    )
    return create_local_df(spark, findings, FINDING_SCHEMA)


def export_validation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the raw exports to catch a bad delivery before cleaning, and write a JSON report."""
    findings = audit_exports(Tables(spark, data_dir).as_stored("listing_exports"))
    JobOutput(spark, output_dir).write_json(
        "export_validation", stage="raw", **build_audit_report(findings)
    )
    return create_local_df(spark, findings, FINDING_SCHEMA)


def stage_schema_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the size, null rate, rent range and untyped columns of the raw, clean and records stages.

    Date and numeric columns still stored as strings are reported with their count of unparseable values.
    Writes one JSON report per stage.
    """
    tables = Tables(spark, data_dir)
    output = JobOutput(spark, output_dir)
    exports_df = tables.as_stored("listing_exports")
    findings_by_stage = dict(
        zip(
            ("raw", "clean", "records"),
            run_concurrently(
                spark,
                lambda: describe_listings(exports_df),
                lambda: describe_listings(clean_listings(exports_df)),
                lambda: describe_listings(tables.as_stored("property_records")),
            ),
            strict=True,
        )
    )
    for stage, findings in findings_by_stage.items():
        output.write_json(
            f"{stage}_schema", stage=stage, **build_audit_report(findings)
        )
    rows = [
        (stage, *finding)
        for stage, findings in findings_by_stage.items()
        for finding in findings
    ]
    return create_local_df(spark, rows, f"stage string, {FINDING_SCHEMA}")


def leakage_audit_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each split labeling for address overlap, incorrect proportions, market imbalance and target shift.

    The JSON report also includes a status per labeling, sample overlapping addresses and suspicious column names.
    """
    records_df = Tables(spark, data_dir).as_stored("property_records")
    findings_by_labeling, examples = run_concurrently(
        spark,
        lambda: audit_splits(records_df),
        lambda: collect_as_dicts(overlap_examples(by_labeling(records_df))),
    )
    JobOutput(spark, output_dir).write_json(
        "leakage_audit",
        labelings={
            labeling: build_audit_report(findings)
            for labeling, findings in findings_by_labeling.items()
        },
        overlap_examples=examples,
        column_warnings=[
            finding._asdict()
            for finding in check_precomputed_columns(records_df.columns)
        ],
    )
    rows = [
        (labeling, *finding)
        for labeling, findings in findings_by_labeling.items()
        for finding in findings
    ]
    findings_df = create_local_df(spark, rows, f"labeling string, {FINDING_SCHEMA}")
    return project(
        findings_df, "labeling", "check_name", "subject", "observed", "level"
    )


def business_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count and lowest violating property ID for each business rule."""
    return count_violations(Tables(spark, data_dir).as_stored("property_records"))


def unknown_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent invalid values for each of property type and building class."""
    return find_invalid_labels(Tables(spark, data_dir)["property_records"])


def iqr_outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quartiles and extreme outlier counts per measure, flagging outlier rates above 10%."""
    return iqr_outliers(Tables(spark, data_dir)["property_records"])


def split_stratification_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's share of each split with its overall share."""
    return market_shares(by_labeling(Tables(spark, data_dir)["property_records"]))


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, rent statistics, sale date range and bounding box of each split."""
    return profile_splits(by_labeling(Tables(spark, data_dir)["property_records"]))


def target_leakage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag measures that leak the rent target or appear to have been scaled before splitting."""
    return scan_target_leakage(Tables(spark, data_dir)["property_records"])
