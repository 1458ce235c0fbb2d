"""Partition sizing for compute-heavy stages, and reduction of per-partition results."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession

from rentlens.operators.batches import partition_to_table
from rentlens.operators.joins import estimate_size_bytes

FAN_IN = 8
SUMMARIES_AT_ONCE = 16
SMALL_BYTES_PER_CORE = 2 << 20


def choose_task_count(
    spark: SparkSession, rows: int, fewest_rows: int, most_rows: int
) -> int:
    """Return a task count that uses as many cores as ``fewest_rows`` per task allows, without exceeding ``most_rows``."""
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, rows // fewest_rows),
        math.ceil(rows / most_rows),
    )


def repartition_if_small(
    frame: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Repartition ``frame`` across all cores if it, or its upstream ``source``, is too small for a fully parallel scan."""
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    is_small = (
        estimate_size_bytes(frame if source is None else source)
        <= num_cores * SMALL_BYTES_PER_CORE
    )
    return frame.repartition(num_cores) if is_small else frame


def partition_tables(frame: DataFrame) -> RDD[pa.Table]:
    """Convert each non-empty partition to one Arrow table. The caller must bound the partition size."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "stream": [
                        batch.schema.serialize().to_pybytes()
                        + batch.serialize().to_pybytes()
                    ]
                }
            )

    def deserialize(rows: Iterator[Row]) -> Iterator[pa.Table]:
        return partition_to_table(
            pa.ipc.open_stream(row.stream).read_next_batch() for row in rows
        )

    return frame.mapInArrow(serialize, "stream binary").rdd.mapPartitions(deserialize)


def for_many_passes[Item](rdd: RDD[Item]) -> RDD[Item]:
    """Eagerly cache ``rdd`` for reuse and checkpoint it to survive executor loss. The caller must unpersist it."""
    rdd.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    rdd.count()
    return rdd


def tree_reduce[Summary](
    summaries: RDD[Summary], combine: Callable[[Summary, Summary], Summary]
) -> Summary:
    """Reduce ``summaries`` with a tree deep enough that each node merges at most about ``FAN_IN`` of them."""
    return summaries.treeReduce(
        combine, max(1, math.ceil(math.log(summaries.getNumPartitions(), FAN_IN)))
    )


def reduce_single_stage[Summary](
    summaries: RDD[Summary], total: Callable[[Iterable[Summary]], Summary]
) -> Summary:
    """Reduce like ``tree_reduce``, but for short jobs where a second stage costs as much as the first.

    Each partition must hold at most one summary. ``total`` receives up to ``SUMMARIES_AT_ONCE`` per call.
    """
    num_partitions = summaries.getNumPartitions()
    while num_partitions > SUMMARIES_AT_ONCE:
        num_partitions = math.ceil(num_partitions / SUMMARIES_AT_ONCE)
        keyed_rdd = summaries.mapPartitionsWithIndex(
            lambda index, items, num_groups=num_partitions: zip(
                repeat(index % num_groups), items
            )
        )
        summaries = keyed_rdd.groupByKey(num_partitions).values().map(total)
    return total(summaries.collect())
