"""Shared storage for intermediate results, and small-file I/O on any Hadoop file system."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_temp_paths: ContextVar[list[str]] = ContextVar("short_lived")


def get_shared_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="rentlens-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so it is computed once and survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet so that later reads get column pruning and size statistics."""
    path = new_temp_path(df.sparkSession, "table")
    df.write.parquet(path)
    _temp_paths.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``materialize_as_parquet`` created within this context."""
    token = _temp_paths.set(created_paths := [])
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for path in created_paths:
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def timestamp() -> str:
    """Return the current UTC time as a string that sorts chronologically."""
    return datetime.now(UTC).strftime("%Y%m%d_%H%M%S_%f")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, since PySpark has no file system API of its own."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a file or directory's URI, size and modification time as a fingerprint for change detection."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getPath()} {fs.getContentSummary(hadoop_path).getLength()} {status.getModificationTime()}"


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of non-hidden entries directly in ``directory``, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _get_fs_and_path(
        spark, f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not publish {path}")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON file, serializing dates and times as strings."""
    write_text(spark, path, json.dumps(document, indent=1, default=str))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
