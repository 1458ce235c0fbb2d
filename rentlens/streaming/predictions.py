"""Streaming jobs that score incoming requests and monitor prediction accuracy."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rentlens.analysis.predictions import join_property_records
from rentlens.columns import UNKNOWN_MARKET
from rentlens.functions.metrics import ABS_ERROR
from rentlens.functions.sql import literal
from rentlens.models.store import SavedModel
from rentlens.operators.frames import aggregate, derive_columns, project
from rentlens.serving.quotes import accepted_buildings, quote
from rentlens.serving.requests import RequestDesk
from rentlens.sources.reports import JobOutput
from rentlens.sources.stored_table import StoredTable
from rentlens.storage import materialize_as_parquet
from rentlens.streaming.files import for_each_batch

RESPONSES_TABLE = "request_answers"
REVIEW_ERROR_THRESHOLD = 0.15
_WEEK_KEY = ("run_id", "week_start", "market_name")
# Use days since the Unix epoch (a Thursday) so that the result is independent of the session time zone.
_UTC_DAY = "int(floor(unix_seconds(scored_at) / 86400))"
_WEEK_START = f"date_from_unix_date({_UTC_DAY} - pmod({_UTC_DAY} + 3, 7))"
_WEEKLY_AGGREGATES = {
    "predictions": "count(*)",
    "compared": f"count({ABS_ERROR})",
    "needs_review": f"count_if({ABS_ERROR} > {literal(REVIEW_ERROR_THRESHOLD)} * abs(actual))",
    "abs_errors": f"sum({ABS_ERROR})",
    "errors": "sum(actual - predicted)",
}


def score_requests(
    requests: DataFrame,
    validator: RequestDesk,
    model: SavedModel,
    markets: DataFrame,
    output: JobOutput,
) -> DataStreamWriter:
    """Append one response per request: its validation errors, or the predicted rent and confidence of a batch quote."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = validator.validate(batch_df)
        quotes_df = quote(accepted_buildings(validated_df, validator), model, markets)
        responses_df = project(
            validated_df, "request_id", "requested_at", "errors", "accepted"
        ).join(
            project(quotes_df, "request_id", "predicted", "confidence"),
            "request_id",
            "left",
        )
        output.table(RESPONSES_TABLE).add(responses_df, batch_id)

    return for_each_batch(requests, output, "request_answers", write_batch)


def monitor_accuracy(
    predictions: DataFrame, records: DataFrame, output: JobOutput
) -> DataStreamWriter:
    """Maintain error totals per run, week and market, updating past weeks when late data arrives.

    A prediction may be redelivered at any time, so deduplication state is kept without a watermark.
    """
    table = _get_weekly_accuracy_table(output)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = derive_columns(
            join_property_records(
                materialize_as_parquet(batch_df), records, ["market_name"]
            ),
            week_start=_WEEK_START,
            market_name=f"coalesce(market_name, {literal(UNKNOWN_MARKET)})",
        )
        weekly_df = aggregate(enriched_df, _WEEK_KEY, **_WEEKLY_AGGREGATES)
        if table.exists():
            updates_df = materialize_as_parquet(weekly_df)
            combined_df = table.rows_for(updates_df).union(updates_df)
            weekly_df = aggregate(
                combined_df,
                _WEEK_KEY,
                **{name: f"sum({name})" for name in _WEEKLY_AGGREGATES},
            )
        table.add(weekly_df, batch_id)

    input_df = predictions.drop("split")
    deduped_df = input_df.mapInArrow(
        _deduplicate_within_partition, input_df.schema
    ).dropDuplicates(["prediction_id"])
    return for_each_batch(deduped_df, output, "weekly_accuracy", upsert_batch)


def weekly_accuracy(output: JobOutput) -> DataFrame:
    """Return weekly accuracy metrics from the totals that ``monitor_accuracy`` has written so far."""
    return project(
        _get_weekly_accuracy_table(output).read(),
        *_WEEK_KEY,
        "predictions",
        "compared",
        mae="try_divide(abs_errors, compared)",
        bias="try_divide(errors, compared)",
        needs_review="needs_review",
    )


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``prediction_id`` before the shuffle.

    Streaming deduplication has no map-side step, so every duplicate of a hot key would otherwise reach one task.
    """
    for batch in batches:
        _, first_indices = np.unique(batch["prediction_id"], return_index=True)
        yield batch.take(first_indices)


def _get_weekly_accuracy_table(output: JobOutput) -> StoredTable:
    return output.table("weekly_accuracy", _WEEK_KEY)
