"""Versioned Parquet tables with atomic commits."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlens.operators.frames import derive_columns, project
from rentlens.operators.ranking import first_per_group
from rentlens.storage import list_names, read_json, write_json

logger = logging.getLogger(__name__)

MAX_UPSERT_PARTS = 16
APPENDS_PER_MERGE = 16


@dataclass(frozen=True)
class StoredTable:
    """A folder of Parquet parts, plus numbered JSON manifests that list the parts in each table version.

    Every commit writes a new part and then a new manifest, so a job that fails midway leaves the previous
    version readable, and nothing is ever deleted. A write whose ``batch_id`` is already committed is
    skipped, which makes streaming sinks exactly-once. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._newest() is not None

    def read(self) -> DataFrame:
        """Read the current version. For a keyed table, return each key's row from the latest part that contains it."""
        manifest = self._newest()
        if manifest is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        paths = [f"{self.path}/{part}" for part in manifest["parts"]]
        if not self.key or len(paths) == 1:
            return reader.parquet(*paths)
        deltas = [
            derive_columns(reader.parquet(path), _part=str(i))
            for i, path in enumerate(paths[1:])
        ]
        upserts = first_per_group(
            reduce(DataFrame.union, deltas), self.key, ["_part DESC"]
        ).drop("_part")
        return self._match_keys(reader.parquet(paths[0]), upserts, "left_anti").union(
            upserts
        )

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the current rows whose key occurs in ``keys``."""
        return self._match_keys(self.read(), keys, "left_semi")

    def replace(self, frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``frame`` and return the new version, read back from storage."""
        self._publish(frame, self._newest(), [], None, partition_by)
        return self.read()

    def add(self, frame: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, or upsert them if the table has a ``key``, in which case ``frame`` must be unique on that key.

        Only the given rows are written. A keyed table is compacted once it exceeds ``MAX_UPSERT_PARTS`` parts.
        An append-only table is compacted ``APPENDS_PER_MERGE`` same-generation parts at a time, which keeps both
        the part count and write amplification low.
        """
        previous = self._newest()
        if (
            previous
            and None not in (batch_id, previous["batch_id"])
            and batch_id <= previous["batch_id"]
        ):
            # A stateful stream commits its state only if the replayed batch is fully evaluated.
            frame.write.format("noop").mode("append").save()
            return
        parts = previous["parts"] if previous else []
        self._publish(frame, previous, parts, batch_id)
        if self.key and len(parts) >= MAX_UPSERT_PARTS:
            self.replace(self.read())
        elif not self.key and len(parts) + 1 >= APPENDS_PER_MERGE:
            self._merge_appended()

    def _merge_appended(self) -> None:
        """Recursively compact the latest ``APPENDS_PER_MERGE`` parts if they all belong to the same generation.

        A part's name encodes its generation, with one ``merged-`` prefix for each compaction of its rows.
        """
        manifest = self._newest()
        older_parts = manifest["parts"][:-APPENDS_PER_MERGE]
        latest_parts = manifest["parts"][-APPENDS_PER_MERGE:]
        generations = [part.partition("part-")[0] for part in latest_parts]
        if generations == generations[:1] * APPENDS_PER_MERGE:
            reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
            rows = reader.parquet(*(f"{self.path}/{part}" for part in latest_parts))
            self._publish(
                rows, manifest, older_parts, None, prefix=f"merged-{generations[0]}"
            )
            self._merge_appended()

    def _publish(
        self,
        frame: DataFrame,
        previous: dict | None,
        retained_parts: list[str],
        batch_id: int | None,
        partition_by: Sequence[str] = (),
        prefix: str = "",
    ) -> None:
        version = previous["number"] + 1 if previous else 1
        if previous and batch_id is None:
            batch_id = previous["batch_id"]
        part = f"{prefix}part-{version:08d}-{uuid.uuid4().hex[:8]}"
        frame.write.parquet(
            f"{self.path}/{part}", partitionBy=list(partition_by) or None
        )
        manifest = {
            "number": version,
            "parts": [*retained_parts, part],
            "batch_id": batch_id,
            "schema": frame.schema.jsonValue(),
        }
        write_json(self.spark, f"{self.path}/versions/{version:08d}.json", manifest)
        logger.info("Stored version %d of the table %s", version, self.path)

    def _newest(self) -> dict | None:
        manifest_files = list_names(self.spark, f"{self.path}/versions")
        return (
            read_json(self.spark, f"{self.path}/versions/{manifest_files[-1]}")
            if manifest_files
            else None
        )

    def _match_keys(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        join_keys = project(keys, **{f"_{name}": name for name in self.key})
        return rows.join(
            join_keys,
            F.expr(" AND ".join(f"{name} <=> _{name}" for name in self.key)),
            how,
        )
