"""Parquet storage for a tokenized corpus, laid out so that readers scan only the tokens or metadata they need.

``tokens/`` has one row per document, sorted by ``doc_id``, with the token ids in a list column. Row groups and pages
are small and indexed, and both ``doc_id`` and the token offsets are ascending, so a filter on either skips all
non-matching pages. ``parts/`` has one row per file, with the total token count of the preceding files.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.texts import clean_text, slice_batches
from rentlens.llm.tokens import broadcast_encoder
from rentlens.operators.frames import aggregate, project
from rentlens.operators.joins import lookup_join

_TOKEN_ROW_SCHEMA = "doc_id bigint, part int, start_in_part bigint, stop_in_part bigint, tokens array<int>"
_PART_INDEX_SCHEMA = "part int, part_start bigint, part_stop bigint"


@dataclass(frozen=True)
class FileLayout:
    """Parquet file settings. ``encoding`` (``dictionary`` or ``delta``) applies to token ids; the rest use delta."""

    encoding: str = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128
    compression: str = "snappy"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be 'dictionary' or 'delta', not {self.encoding!r}"
            )

    def writer_options(self) -> dict[str, object]:
        """Return the Parquet writer options. The v2 writer delta-encodes every integer column without a dictionary."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#tokens.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for a directory written by ``write_token_store``."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``tokens`` for each document.

        Filters on ``doc_id`` are pushed down to the Parquet page indexes.
        """
        return self._positioned(self._rows())

    def metadata(self) -> DataFrame:
        """Return ``documents`` without the ``tokens`` column, so its pages are never read."""
        return self.documents().drop("tokens")

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the ``documents`` that overlap the corpus token range ``[start, stop)``, trimmed to that range."""
        overlapping_parts = self._parts().filter(
            f"part_stop > {start} AND part_start < {stop} AND {start < stop}"
        )
        first, last = overlapping_parts.agg(
            F.min(F.struct("*")), F.max(F.struct("*"))
        ).first()
        if first is None:
            return self.documents().limit(0)
        tokens_df = self._rows().filter(
            f"(part > {first.part} OR part = {first.part} AND stop_in_part > {start - first.part_start})"
            f" AND (part < {last.part} OR part = {last.part} AND start_in_part < {stop - last.part_start})"
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        tokens = F.slice(
            "tokens", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        return self._positioned(tokens_df).withColumns(
            {"start": slice_start, "n_tokens": length, "tokens": tokens}
        )

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_TOKEN_ROW_SCHEMA).parquet(f"{self.path}/tokens")

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(_PART_INDEX_SCHEMA).parquet(f"{self.path}/parts")

    def _positioned(self, tokens_df: DataFrame) -> DataFrame:
        return project(
            lookup_join(tokens_df, self._parts(), ["part"], "inner"),
            "doc_id",
            start="part_start + start_in_part",
            n_tokens="stop_in_part - start_in_part",
            tokens="tokens",
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    eos_id: int = 1,
    layout: FileLayout = FileLayout(),
    tokenizer_path: str | None = None,
) -> TokenStore:
    """Tokenize the documents, append ``eos_id`` to each, and write them to the new directory ``path``.

    An empty or null text produces only the EOS token. Null ids sort first; rows with duplicate ids are all written,
    ordered by text hash. Other columns are ignored, and empty input produces an empty store. One file is written
    per shuffle partition.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, eos_id, tokenizer_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, tokens_written = get_encoder(), 0
        for batch in slice_batches(batches):
            ids, offsets = encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "start_in_part": tokens_written + offsets[:-1],
                    "stop_in_part": tokens_written + offsets[1:],
                    "tokens": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), ids.view(np.int32)
                    ),
                }
            )
            tokens_written += len(ids)

    texts_df = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")
    )
    sorted_df = texts_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    tokens_df = sorted_df.select("doc_id", clean_text()).mapInArrow(
        tokenize, _TOKEN_ROW_SCHEMA
    )
    tokens_df.write.options(**layout.writer_options()).parquet(f"{path}/tokens")

    sizes_df = aggregate(
        spark.read.schema(_TOKEN_ROW_SCHEMA).parquet(f"{path}/tokens"),
        ["part"],
        size="max(stop_in_part)",
    )
    parts_df = project(
        sizes_df,
        "part",
        part_start="sum(size) OVER (ORDER BY part) - size",
        part_stop="part_start + size",
    )
    parts_df.write.parquet(f"{path}/parts")
    return TokenStore(spark, path)


def token_ids_checksum(tokens_col: str) -> Column:
    """Compute the CRC-32 of each list of token ids, serialized as little-endian unsigned 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<u4")
        offsets = id_lists.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])],
            pa.int64(),
        )

    return F.arrow_udf(compute_checksums, "bigint")(tokens_col)
