"""Parquet file stream sources, and helpers for running micro-batch jobs over them."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rentlens.sources.reports import JobOutput
from rentlens.sources.tables import (
    TABLE_TYPES,
    Tables,
    replace_non_finite_with_null,
    to_ddl_schema,
)
from rentlens.storage import (
    get_path_fingerprint,
    exists,
    is_folder,
    read_json,
    short_lived_tables,
    write_json,
)

MAX_BATCH_BYTES = 1 << 30
MAX_INBOX_FILE_ROWS = 2_000_000


def read_stream(
    spark: SparkSession, table: str, directory: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the files that arrive in ``directory``, using the declared schema of ``table``.

    Regardless of the backlog, each micro-batch reads up to ``batch_bytes``, but always at least one file.
    """
    reader = spark.readStream.schema(to_ddl_schema(TABLE_TYPES[table])).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return replace_non_finite_with_null(reader.parquet(directory))


def stream_table(
    tables: Tables, table: str, output: JobOutput, min_batches: int = 3
) -> DataFrame:
    """Read an input table as a stream.

    A directory is streamed in place, so a restarted job picks up the files that have arrived since its last run.
    Spark can't stream a single file, so a single-file table is staged in the job's inbox as at least ``min_batches``
    files, one per micro-batch. Its new rows can't be distinguished from old ones, so the source must not change.
    """
    spark = tables.spark
    source_path = tables.path(table)
    inbox_path = output.path(f"inbox/{table}")
    if is_folder(spark, source_path):
        return read_stream(spark, table, source_path)
    fingerprint = get_path_fingerprint(spark, source_path)
    fingerprint_path = f"{inbox_path}.json"
    if not exists(spark, fingerprint_path):
        write_json(spark, fingerprint_path, fingerprint)
    if read_json(spark, fingerprint_path) != fingerprint:
        raise ValueError(
            f"{source_path} has changed since this job took it in. Deliver new rows as files in a folder."
        )
    if not exists(spark, f"{inbox_path}/_SUCCESS"):
        source_df = tables.raw(table)
        rows_per_file = min(
            math.ceil(source_df.count() / min_batches), MAX_INBOX_FILE_ROWS
        )
        source_df.write.mode("append").option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(inbox_path)
    return read_stream(spark, table, inbox_path, batch_bytes=1)


def for_each_batch(
    stream_df: DataFrame,
    output: JobOutput,
    job: str,
    batch_fn: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn`` on each micro-batch and checkpoints to the job's output directory."""

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables(batch_df.sparkSession):
            batch_fn(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", output.path(f"progress/{job}")
    )
    return writer.foreachBatch(process_and_clean_up)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. Call ``start()`` on the writer instead to keep it running."""
    writer.trigger(availableNow=True).start().awaitTermination()
