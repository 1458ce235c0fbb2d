"""Streaming jobs that process all available input and then stop.

A job restarted with the same ``output_dir`` resumes from its checkpoint. To run one continuously instead, call
``start()`` on its writer from the ``streaming`` package.
"""

from pyspark.sql import DataFrame, SparkSession

from rentlens.plans.saved_models import saved_rent_model
from rentlens.serving.requests import RequestDesk
from rentlens.sources.reports import JobOutput
from rentlens.sources.tables import Tables
from rentlens.streaming.files import run_available_now, stream_table
from rentlens.streaming.listings import (
    validate_exports,
    build_export_file_report,
    get_latest_listing_table,
    track_latest_listings,
)
from rentlens.streaming.predictions import (
    RESPONSES_TABLE,
    score_requests,
    monitor_accuracy,
    weekly_accuracy,
)


def stream_export_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Parse and validate incoming exports, quarantine rows that violate a hard rule, and return a per-file report."""
    output = JobOutput(spark, output_dir)
    exports = stream_table(Tables(spark, data_dir), "listing_exports", output, batches)
    run_available_now(validate_exports(exports, output))
    return build_export_file_report(output)


def stream_latest_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Maintain the latest listing per address as exports arrive, and return the resulting table."""
    output = JobOutput(spark, output_dir)
    exports = stream_table(Tables(spark, data_dir), "listing_exports", output, batches)
    run_available_now(track_latest_listings(exports, output))
    return get_latest_listing_table(output).read()


def stream_request_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Validate incoming requests, score them with a previously saved model, and return all responses."""
    tables = Tables(spark, data_dir)
    output = JobOutput(spark, output_dir)
    model = saved_rent_model(tables, model_dir)
    request_handler = RequestDesk.of(tables["property_records"])
    requests = stream_table(tables, "valuation_requests", output, batches)
    run_available_now(
        score_requests(requests, request_handler, model, tables["markets"], output)
    )
    return output.table(RESPONSES_TABLE).read()


def stream_accuracy_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Track each rent model's weekly accuracy per market as predictions arrive, and return the weekly metrics."""
    tables = Tables(spark, data_dir)
    output = JobOutput(spark, output_dir)
    predictions = stream_table(tables, "rent_predictions", output, batches)
    run_available_now(monitor_accuracy(predictions, tables["property_records"], output))
    return weekly_accuracy(output)
