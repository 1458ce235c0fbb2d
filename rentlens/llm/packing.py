"""Online, bounded-space bin packing of tokenized documents into training sequences.

Each task keeps a fixed number of windows (bins) open and assigns each piece to the window with the tightest fit.
If none has enough capacity, the fullest is emitted (bounded-space best fit; Csirik and Johnson, 2001). Leftover
windows are then merged across small groups of tasks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, chain
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rentlens.llm.texts import clean_text, slice_batches
from rentlens.llm.tokens import broadcast_encoder
from rentlens.operators.batches import releases_memory
from rentlens.storage import new_temp_path

TOKEN_TYPE = np.dtype("<u4")
TASKS_PER_MERGE = 8
_SEQUENCES_PER_BATCH = 256
_PIECE_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens", "offset"), pa.int64())
)
_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "tokens": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
        "is_leftover": pa.bool_(),
    }
)
_remaining_capacity = attrgetter("room")


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    A document is split if it exceeds ``length``, or to fill a window whose padding fraction would otherwise
    exceed ``padding_share``. With ``padding_share=1``, documents that fit in one sequence are never split.
    """

    length: int = 4096
    open_windows: int = 64
    padding_share: float = 0.02
    end_id: int = 2
    pad_id: int = 0

    def __post_init__(self) -> None:
        if self.length < 1 or self.open_windows < 1 or not 0 <= self.padding_share <= 1:
            raise ValueError(
                "length and open_windows must be positive, and padding_share between 0 and 1"
            )


class Piece(NamedTuple):
    """A contiguous span of token ``ids`` beginning at ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


@dataclass
class Window:
    """A sequence being packed, with ``room`` tokens of remaining capacity."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        """Append a piece, copying its token ids so that an open window doesn't keep the whole batch in memory."""
        self.pieces.append(piece._replace(ids=piece.ids.astype(TOKEN_TYPE)))
        self.room -= len(piece.ids)


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns one row per sequence: a unique ``sequence_id``, ``n_tokens`` (before padding), ``tokens`` and ``pieces``.
    ``tokens`` holds little-endian uint32 token ids, padded to ``config.length`` unless the token count is a power
    of two. Each piece maps ``length`` tokens at ``offset`` in the sequence to position ``start`` in document
    ``doc_id``, which has ``doc_tokens`` tokens in total. Every token belongs to exactly one piece.

    Every input row is treated as a document, including duplicates and rows with a null id. Empty or null text
    encodes to just the end token. Other columns are ignored, and empty input produces no sequences. Only leftover
    windows are shuffled.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, config.end_id, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encode = get_encoder()
        for batch in slice_batches(batches):
            token_ids, offsets = encode(batch["text"])
            for doc_id, doc_token_ids in zip(
                batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
            ):
                yield Piece(doc_id, 0, len(doc_token_ids), doc_token_ids)

    @releases_memory
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pack_best_fit(tokenize_batches(batches), config, config.open_windows)
        return _sequence_batches(
            windows, config, series=2 * TaskContext.get().partitionId()
        )

    def merge_leftovers(key: tuple[pa.Scalar, ...], leftovers: pa.Table) -> pa.Table:
        windows = _repack_leftovers(
            _decode_pieces(leftovers.sort_by("sequence_id")), config
        )
        return pa.Table.from_batches(
            _sequence_batches(windows, config, series=2 * key[0].as_py() + 1),
            _SEQUENCES_SCHEMA,
        )

    # Packing depends on row order, so materialize the windows before any downstream use.
    schema = from_arrow_schema(_SEQUENCES_SCHEMA)
    path = new_temp_path(spark, "windows")
    packed_df = docs.select(F.col("doc_id").cast("long"), clean_text()).mapInArrow(
        pack_partition, schema
    )
    packed_df.write.partitionBy("is_leftover").parquet(path, compression="zstd")
    materialized_df = spark.read.schema(schema).parquet(path)
    leftovers_df = materialized_df.where("is_leftover").withColumn(
        "merge", F.expr(f"sequence_id DIV {2 * TASKS_PER_MERGE << 32}")
    )
    merged_df = leftovers_df.groupBy("merge").applyInArrow(merge_leftovers, schema)
    return (
        materialized_df.where("NOT is_leftover")
        .unionByName(merged_df)
        .drop("is_leftover")
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of ``pack_documents`` into one row per piece, with the CRC-32 of its token bytes."""
    token_bytes = TOKEN_TYPE.itemsize
    checksum_expr = f"crc32(substring(tokens, int({token_bytes} * piece.offset + 1), int({token_bytes} * piece.length)))"
    pieces_expr = f"transform(pieces, piece -> named_struct('piece', piece, 'crc', {checksum_expr}))"
    exploded_df = sequences.selectExpr("sequence_id", f"inline({pieces_expr})")
    return exploded_df.selectExpr(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        "crc AS ids_crc32",
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
    )


def pack_best_fit(
    pieces: Iterable[Piece], config: PackingConfig, max_open_windows: int
) -> Iterator[Window]:
    """Pack a stream of pieces with at most ``max_open_windows`` windows open, flushing the open ones at the end."""
    windows: list[Window] = []
    for piece in pieces:
        while len(piece.ids):
            best_fit_index = bisect_left(
                windows, len(piece.ids), key=_remaining_capacity
            )
            if best_fit_index < len(windows):
                window = windows.pop(best_fit_index)
            elif len(windows) < max_open_windows or len(piece.ids) >= config.length:
                window = Window(config.length)
            elif _is_within_padding_limit(windows[0], config):
                yield windows.pop(0)
                continue
            else:
                window = windows.pop(0)
            head, piece = piece.cut(window.room)
            window.add(head)
            if window.room:
                insort(windows, window, key=_remaining_capacity)
            else:
                yield window
    yield from windows


def _repack_leftovers(
    pieces: Iterable[Piece], config: PackingConfig
) -> Iterator[Window]:
    """Repack leftover pieces by best-fit decreasing, then concatenate the windows that are still underfilled."""
    sorted_pieces = sorted(pieces, key=lambda piece: -len(piece.ids))
    underfilled = []
    for window in pack_best_fit(
        sorted_pieces, config, TASKS_PER_MERGE * config.open_windows
    ):
        if _is_within_padding_limit(window, config):
            yield window
        else:
            underfilled.append(window.pieces)
    yield from pack_best_fit(chain.from_iterable(underfilled), config, 1)


def _is_within_padding_limit(window: Window, config: PackingConfig) -> bool:
    return window.room <= config.padding_share * config.length


def _sequence_batches(
    windows: Iterable[Window], config: PackingConfig, series: int
) -> Iterator[pa.RecordBatch]:
    """Convert windows to record batches, with ``series`` in the upper 32 bits of each sequence id."""
    rows = (
        _sequence_row(sequence_id, window, config)
        for sequence_id, window in enumerate(windows, series << 32)
    )
    return (
        pa.RecordBatch.from_pylist(batch, _SEQUENCES_SCHEMA)
        for batch in batched(rows, _SEQUENCES_PER_BATCH)
    )


def _sequence_row(sequence_id: int, window: Window, config: PackingConfig) -> dict:
    pieces, n_tokens = [], 0
    for doc_id, start, doc_tokens, token_ids in window.pieces:
        pieces.append(
            {
                "doc_id": doc_id,
                "start": start,
                "length": len(token_ids),
                "doc_tokens": doc_tokens,
                "offset": n_tokens,
            }
        )
        n_tokens += len(token_ids)
    padding = np.full(
        0 if n_tokens.bit_count() == 1 else window.room, config.pad_id, TOKEN_TYPE
    )
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "tokens": np.concatenate(
            [*(piece.ids for piece in window.pieces), padding]
        ).tobytes(),
        "pieces": pieces,
        "is_leftover": not _is_within_padding_limit(window, config)
        or 2 * n_tokens <= config.length,
    }


def _decode_pieces(sequences: pa.Table) -> Iterator[Piece]:
    for tokens, pieces in zip(sequences["tokens"], sequences["pieces"].to_pylist()):
        token_ids = np.frombuffer(tokens.as_buffer(), TOKEN_TYPE)
        for piece in pieces:
            yield Piece(
                piece["doc_id"],
                piece["start"],
                piece["doc_tokens"],
                token_ids[piece["offset"] :][: piece["length"]],
            )
