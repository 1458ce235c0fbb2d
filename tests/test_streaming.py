"""Streaming jobs give the batch result, also when they are stopped at the worst moment."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from rentlens.plans import streams, streams_sql
from rentlens.sources.stored_table import StoredTable
from rentlens.streaming.files import run_available_now, for_each_batch, read_stream
from rentlens.streaming.predictions import monitor_accuracy, weekly_accuracy
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    run_sql,
    make_input_df,
    write_tables,
)

EXPECTED_SQL_BY_JOB = {
    streams.stream_export_checks: streams_sql.EXPORT_FILE_REPORT,
    streams.stream_latest_listing: streams_sql.LATEST_LISTINGS,
    streams.stream_accuracy_monitor: streams_sql.WEEKLY_ACCURACY,
}


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_a_stop_between_storing_a_batch_and_noting_it_repeats_nothing(
    spark, data_dir, output, monkeypatch, job
):
    add = StoredTable.add

    def add_and_stop(table, frame, batch_id):
        add(table, frame, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(StoredTable, "add", add_and_stop)
        job(spark, data_dir, output.folder)
    assert_same_rows(
        job(spark, data_dir, output.folder).toArrow(),
        run_sql(EXPECTED_SQL_BY_JOB[job], data_dir),
    )


def test_late_and_repeated_predictions_revise_their_week(spark, output, tmp_path):
    def prediction(number, day, predicted):
        moment = datetime(2025, 3, day, 23, 59, tzinfo=UTC)
        return {
            "prediction_id": number,
            "run_id": 1,
            "property_id": 9,
            "actual": 10.0,
            "predicted": predicted,
            "scored_at": moment,
        }

    inbox = str(tmp_path / "inbox")
    records = make_input_df(spark, "property_records", [])
    deliveries = [
        [prediction(1, 9, 11.0), prediction(2, 10, float("nan"))],
        [prediction(1, 9, 11.0), prediction(3, 3, 7.0)],
    ]
    for delivery in deliveries:
        make_input_df(spark, "rent_predictions", delivery).write.mode("append").parquet(
            inbox
        )
        run_available_now(
            monitor_accuracy(
                read_stream(spark, "rent_predictions", inbox), records, output
            )
        )
    weeks = {
        week: tuple(row.values())[2:]
        for week, row in collect_by_key(weekly_accuracy(output), "week_start").items()
    }
    assert weeks == {
        date(2025, 3, 3): ("Unknown Market", 2, 2, 2.0, 1.0, 1),
        date(2025, 3, 10): ("Unknown Market", 1, 0, None, None, 0),
    }


def test_a_job_that_is_started_again_takes_only_the_new_files(spark, output, tmp_path):
    deliveries = [
        {"row_id": 1, "last_sale_date": "2020-01-01"},
        {"row_id": 2, "last_sale_date": "2010-01-01"},
    ]
    for listing in deliveries:
        rows = make_input_df(
            spark,
            "listing_exports",
            [listing | {"property_address": "1 Elm St", "rent": "9"}],
        )
        rows.write.mode("append").parquet(str(tmp_path / "listing_exports.parquet"))
        (latest,) = streams.stream_latest_listing(
            spark, str(tmp_path), output.folder
        ).collect()
        assert (latest.row_id, latest.times_seen) == (1, listing["row_id"])


def test_a_single_file_that_has_changed_is_refused(spark, output, tmp_path):
    data = write_tables(
        spark, tmp_path / "data", listing_exports=[{"export_file": "a"}]
    )
    for _ in range(2):
        assert (
            streams.stream_export_checks(spark, data, output.folder).first().received
            == 1
        )
    write_tables(spark, tmp_path / "data", listing_exports=[{"export_file": "a"}] * 5)
    with pytest.raises(ValueError, match="has changed"):
        streams.stream_export_checks(spark, data, output.folder)


def test_a_longer_backlog_makes_more_batches_and_not_larger_ones(
    spark, output, tmp_path
):
    rows = make_input_df(spark, "rent_predictions", [{}] * 12).coalesce(1)
    sizes = []
    rows.write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "inbox"))
    file_bytes = max(path.stat().st_size for path in tmp_path.glob("inbox/*.parquet"))
    stream = read_stream(
        spark, "rent_predictions", str(tmp_path / "inbox"), 2 * file_bytes
    )
    run_available_now(
        for_each_batch(
            stream, output, "sizes", lambda batch, _: sizes.append(batch.count())
        )
    )
    assert sizes == [2] * 6
