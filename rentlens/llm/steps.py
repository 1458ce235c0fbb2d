"""Helpers for multi-step jobs that materialize each step's output to shared storage."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rentlens.storage import materialize_as_parquet

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, num_partitions: int) -> DataFrame:
    """Materialize ``df``, coalescing to the larger of ``num_partitions`` and default parallelism to limit file count."""
    return materialize_as_parquet(
        df.coalesce(
            max(num_partitions, df.sparkSession.sparkContext.defaultParallelism)
        )
    )


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each step, since later steps read only its materialized output."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
