"""A training run that validates every stage. Data leakage aborts the run; other errors are only reported."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rentlens.analysis.accuracy import RENT_ACCURACY
from rentlens.audits.findings import Finding, build_audit_report
from rentlens.audits.models import audit_model
from rentlens.audits.quality import audit_listings
from rentlens.audits.splits import audit_splits
from rentlens.columns import IS_TRAIN, IS_VAL, SPLIT_COLUMNS, SPLITS
from rentlens.features.matrix import (
    ModelMatrix,
    assemble_rent_matrix,
    engineer_rent_features,
)
from rentlens.functions.grading import price_band
from rentlens.functions.metrics import MAE
from rentlens.functions.sql import is_in
from rentlens.models.forest import fit_forest
from rentlens.models.presets import CROSS_VALIDATION_FOREST
from rentlens.operators.frames import (
    aggregate,
    collect_as_dicts,
    conform_to_schema,
    derive_columns,
    create_local_df,
    project,
    totals,
)
from rentlens.session import run_concurrently
from rentlens.sources.reports import JobOutput
from rentlens.sources.tables import RECORD_TYPES, Tables
from rentlens.storage import materialize, materialize_as_parquet

STAGES = (
    "clean_data",
    "data_splits",
    "engineered_features",
    "model_validation",
    "error_analysis",
)
_RESULT_SCHEMA = (
    "labeling string, stage_no int, stage string, status string, input_rows bigint, errors bigint, warnings bigint,"
    " val_mae double"
)
_NON_LISTING_COLUMNS = ("property_id", "property_type", *SPLIT_COLUMNS, "_stored")


class StageResult(NamedTuple):
    """The result of one stage: 'passed', 'failed' with errors, 'stopped' by leakage, or 'skipped' after a stop."""

    labeling: str
    stage_no: int
    stage: str
    status: str
    input_rows: int | None = None
    errors: int | None = None
    warnings: int | None = None
    val_mae: float | None = None


def validated_training_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    labelings: Sequence[str] = SPLIT_COLUMNS,
    skip_validation: bool = False,
) -> DataFrame:
    """Validate the data and splits, build features, train a random forest and analyze its errors.

    Runs once per split column in ``labelings``. Every executed stage writes a JSON report. Returns one row per
    split column and stage.
    """
    records = Tables(spark, data_dir).as_stored("property_records")
    output = JobOutput(spark, output_dir)
    data_findings = [] if skip_validation else audit_listings(records)
    runs = [
        _PipelineRun(
            labeling, JobOutput(spark, output.path(labeling)), not skip_validation
        )
        for labeling in labelings
    ]
    results = run_concurrently(
        spark, *(partial(run.execute, records, data_findings) for run in runs)
    )
    return create_local_df(
        spark,
        [result for run_results in results for result in run_results],
        _RESULT_SCHEMA,
    )


class _PipelineRun:
    """Runs the pipeline stages for one split column."""

    def __init__(self, labeling: str, output: JobOutput, validate: bool):
        self.labeling = labeling
        self.output = output
        self.validate = validate
        self.results: list[StageResult] = []

    def execute(
        self, raw_records: DataFrame, data_findings: list[Finding]
    ) -> list[StageResult]:
        """Run the stages in order. ``data_findings`` holds the data quality findings shared by all split columns."""
        self._file(raw_records.count(), data_findings)
        self._audit_splits(raw_records)
        if self.results[-1].status == "stopped":
            skipped = [
                StageResult(self.labeling, stage_no, stage, "skipped")
                for stage_no, stage in enumerate(STAGES[2:], 3)
            ]
            return self.results + skipped
        self._build_and_train(
            conform_to_schema(
                derive_columns(raw_records, split=self.labeling), RECORD_TYPES
            )
        )
        self.output.write_json(
            "run_summary",
            stages=[result._asdict() for result in self.results],
            stages_with_errors=[
                result.stage for result in self.results if result.errors
            ],
        )
        return self.results

    def _audit_splits(self, raw_records: DataFrame) -> None:
        findings = self._check(
            lambda: audit_splits(raw_records, [self.labeling])[self.labeling]
        )
        # An address present in all three splits is already counted in the pairwise overlaps.
        findings = [
            finding for finding in findings if finding.subject != "train_val_test"
        ]
        has_leakage = any(
            finding.check_name == "address_overlap" and finding.level == "error"
            for finding in findings
        )
        self._file(
            raw_records.filter(is_in(self.labeling, SPLITS)).count(),
            findings,
            stop=has_leakage,
        )

    def _build_and_train(self, records: DataFrame) -> None:
        """Run the feature, model and error analysis stages. The feature audit runs concurrently with training."""
        pipeline, features_df = engineer_rent_features(records)
        features_df = materialize_as_parquet(features_df)
        train_df = features_df.filter(IS_TRAIN)
        audit_columns = [
            name for name in features_df.columns if name not in _NON_LISTING_COLUMNS
        ]
        _, (predictions, model_findings) = run_concurrently(
            records.sparkSession,
            lambda: self._file(
                train_df.count(),
                self._check(lambda: audit_listings(train_df, audit_columns)),
            ),
            lambda: self._train(assemble_rent_matrix(records, pipeline, features_df)),
        )
        self._file(predictions.filter(IS_TRAIN).count(), model_findings)
        error_summary = _summarize_val_errors(predictions.filter(IS_VAL), records)
        self._file(
            error_summary["overall"]["n"],
            [],
            val_mae=error_summary["overall"]["mae"],
            **error_summary,
        )

    def _train(self, matrix: ModelMatrix) -> tuple[DataFrame, list[Finding]]:
        """Fit the forest and return its train and validation predictions along with the model audit findings.

        An empty training set yields null predictions and an error finding.
        """
        train_val_df = matrix.rows.filter(f"{IS_TRAIN} OR {IS_VAL}")
        if matrix.train.isEmpty():
            return derive_columns(train_val_df, predicted="double(NULL)"), [
                Finding("empty_table", "train", "error", 0.0)
            ]
        forest = fit_forest(matrix.train, CROSS_VALIDATION_FOREST)
        predictions = materialize(forest.predict(train_val_df).drop("features"))
        return predictions, self._check(
            lambda: audit_model(predictions, forest.importances(matrix.names))
        )

    def _check(self, audit: Callable[[], list[Finding]]) -> list[Finding]:
        return audit() if self.validate else []

    def _file(
        self,
        input_rows: int,
        findings: list[Finding],
        stop: bool = False,
        val_mae: float | None = None,
        **details: object,
    ) -> None:
        """Write the JSON report for the next stage and record its result."""
        report = build_audit_report(findings)
        stage = STAGES[len(self.results)]
        status = "stopped" if stop else "passed" if report["passed"] else "failed"
        self.output.write_json(
            stage, status=status, input_rows=input_rows, **report, **details
        )
        self.results.append(
            StageResult(
                self.labeling,
                len(self.results) + 1,
                stage,
                status,
                input_rows,
                report["errors"],
                report["warnings"],
                val_mae,
            )
        )


def _summarize_val_errors(val: DataFrame, records: DataFrame) -> dict:
    def compute_segment_mae(df: DataFrame, segment_col: str) -> DataFrame:
        return aggregate(
            df.filter(f"{segment_col} IS NOT NULL"),
            [segment_col],
            n="count(*)",
            mae=MAE,
        )

    market_mae = compute_segment_mae(
        val.join(project(records, "property_id", "market_name"), "property_id"),
        "market_name",
    )
    overall, price_bands, worst_markets = run_concurrently(
        val.sparkSession,
        lambda: totals(val, **RENT_ACCURACY),
        lambda: collect_as_dicts(
            compute_segment_mae(
                derive_columns(val, price_band=price_band("actual")), "price_band"
            )
        ),
        lambda: collect_as_dicts(
            market_mae.orderBy(["mae", "market_name"], ascending=[False, True]).limit(5)
        ),
    )
    return {
        "overall": overall,
        "price_bands": price_bands,
        "worst_markets": worst_markets,
    }
