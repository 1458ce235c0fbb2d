"""Output folder for a job's tables and reports."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rentlens.sources.stored_table import StoredTable
from rentlens.storage import (
    exists,
    list_names,
    new_temp_path,
    read_json,
    timestamp,
    write_json,
)

logger = logging.getLogger(__name__)

# RFC 4180 quoting, with whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class JobOutput:
    """A job's output folder. Reports are stored by name and timestamp, so earlier ones are not overwritten."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else new_temp_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of a table, report or subfolder in this folder."""
        return f"{self.folder}/{name}"

    def table(self, name: str, key: Sequence[str] = ()) -> StoredTable:
        """Return the versioned table ``name`` in this folder."""
        return StoredTable(self.spark, self.path(name), key)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a report of any size as CSV files. Sort order is preserved when they are read in file name order."""
        location = f"{self.path(name)}/{timestamp()}"
        df.write.options(**CSV_OPTIONS).csv(location)
        logger.info("Filed the report %s", location)

    def write_json(self, name: str, **content: object) -> None:
        """Write a small report as a single JSON file, including its name and run timestamp."""
        document = {"report": name, "run_at": datetime.now(UTC).isoformat(), **content}
        location = f"{self.path(name)}/{timestamp()}.json"
        write_json(self.spark, location, document)
        logger.info("Filed the report %s", location)

    def newest(self, name: str) -> str:
        """Return the path of the latest complete report with the given name."""
        for entry in reversed(list_names(self.spark, self.path(name))):
            location = f"{self.path(name)}/{entry}"
            if entry.endswith(".json") or exists(self.spark, f"{location}/_SUCCESS"):
                return location
        raise FileNotFoundError(f"No report named {name} in {self.folder}")

    def read_csv(self, name: str) -> DataFrame:
        """Read the latest CSV report with the given name."""
        return self.spark.read.options(
            **CSV_OPTIONS, multiLine=True, inferSchema=True
        ).csv(self.newest(name))

    def read_json(self, name: str) -> dict:
        """Read the latest JSON report with the given name."""
        return read_json(self.spark, self.newest(name))
