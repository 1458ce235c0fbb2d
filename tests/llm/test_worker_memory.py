"""Tests for the memory a Python worker retains after a text-processing task."""

import mmap
import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from rentlens.llm.texts import annotate


def test_idle_worker_releases_memory_from_its_last_task(spark):
    def get_rss_bytes(pid):
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * mmap.PAGESIZE

    def allocate_and_report_memory(slices):
        scratch_arrays = [
            pa.array(np.arange(8192)).cast(pa.float64()) for _ in range(2000)
        ]
        for _ in slices:
            allocated_bytes = sum(array.nbytes for array in scratch_arrays)
            yield {
                "worker": [os.getpid()],
                "busy": [get_rss_bytes(os.getpid())],
                "used": [allocated_bytes],
            }

    docs_df = spark.range(1, numPartitions=1).selectExpr("string(id) AS text")
    (row,) = annotate(
        docs_df, allocate_and_report_memory, "worker long, busy long, used long"
    ).collect()
    assert get_rss_bytes(row.worker) < row.busy - row.used / 2
