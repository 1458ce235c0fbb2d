"""Benchmark decontamination: find benchmark passages in training documents and remove the passages or the documents.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. Each n-gram of
``window`` words in a benchmark item is a window; a shorter item forms a single window. The window hashes are
broadcast, tasks look up each window of their documents, and hash matches are verified word by word.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.texts import (
    WordBatch,
    annotate,
    clean_text,
    distinct_pairs,
    lookup_sorted,
    group_ids_from_sizes,
    ranges,
    row_identity,
    temp_column_name,
    split_words,
    utf8_bytes,
)
from rentlens.operators.frames import totals
from rentlens.operators.hashing import hash64
from rentlens.storage import materialize_as_parquet

WINDOW_SIZE = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
BLOCK_BYTES = 16 << 20
_WORD_BYTE_TABLE = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
_HIT_COLUMNS = ("item_ids", "hit_words")
_HITS_SCHEMA = "n_words bigint, item_ids array<string>, hit_words array<struct<word: bigint, start: bigint, stop: bigint>>"
# Merge consecutive matched words into spans: a span starts after an unmatched word and ends before the next one.
_SPANS_SQL = """zip_with(
    filter(hit_words, (w, i) -> NOT get(hit_words, i - 1).word <=> w.word - 1),
    filter(hit_words, (w, i) -> NOT get(hit_words, i + 1).word <=> w.word + 1),
    (opening, closing) -> named_struct('start', opening.start, 'stop', closing.stop))"""


class WindowIndex(NamedTuple):
    """An index of the distinct windows in a block of benchmark items, sorted by hash.

    ``numbers`` holds the items' words as 1-based vocabulary ids. Window ``i`` is the ``sizes[i]`` ids starting at
    ``firsts[i]``, and occurs in the items ``item_ids[items[item_bounds[i]:item_bounds[i + 1]]]``.
    """

    vocabulary: pa.Array
    numbers: np.ndarray
    seed: int
    lengths: frozenset[int]
    hashes: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    percent: float = CONTAMINATION_THRESHOLD_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the ``benchmark`` (``item_id``, ``text``).

    ``n_hit`` counts how many of its ``n_words`` words fall in a matched window. ``spans`` holds the character offsets
    of each run of matched words, and ``item_ids`` the sorted, distinct ids of the matched items as strings. A
    document is ``contaminated`` if it has matches and they cover at least ``percent`` percent of its words.

    A document without words has no matches, and an item without words has no windows. An item with a null id still
    matches but is omitted from ``item_ids``. The benchmark is broadcast in blocks of about ``block_bytes`` of text,
    and the documents are scanned once per block. A single block needs no shuffle; matches from additional blocks
    are joined in.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    blocks = _iter_window_indexes(benchmark, window, block_bytes)
    scanned = _scan_documents(docs, next(blocks))
    keyed_docs = docs.select(row_identity().alias("identity"), "text")
    if extra_hits := [
        materialize_as_parquet(_select_hits(_scan_documents(keyed_docs, block)))
        for block in blocks
    ]:
        scanned = _merge_hits(scanned, reduce(DataFrame.union, extra_hits))
    hit_count = F.size("hit_words").cast("long")
    return scanned.withColumns(
        {
            "item_ids": F.sort_array("item_ids"),
            "n_hit": hit_count,
            "spans": F.expr(_SPANS_SQL),
            "contaminated": (hit_count > 0)
            & (100 * hit_count >= percent * F.col("n_words")),
        }
    ).drop("hit_words")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, remove: str = "documents", **settings: float
) -> DataFrame:
    """Remove benchmark contamination, keeping the input columns. ``settings`` are passed to ``find_contamination``.

    ``remove="documents"`` drops contaminated documents and leaves the rest unchanged. ``remove="spans"``
    keeps all rows and deletes every matched span from the text; null text stays null.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    annotated = find_contamination(
        docs.select(F.struct("*").alias("row"), "doc_id", "text"), benchmark, **settings
    )
    if remove == "documents":
        return annotated.filter(~F.col("contaminated")).select("row.*")
    text_without_spans = F.expr("""array_join(zip_with(
        array_prepend(spans.stop, 0L), array_append(spans.start, bigint(length(text))),
        (start, stop) -> substring(text, int(start + 1), int(stop - start))), '')""")
    text = F.when(F.col("n_hit") > 0, text_without_spans).otherwise(F.col("text"))
    return annotated.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _select_hits(scanned: DataFrame) -> DataFrame:
    return (
        scanned.filter("size(hit_words) > 0")
        .select("identity", *_HIT_COLUMNS)
        .dropDuplicates(["identity"])
    )


def _merge_hits(scanned: DataFrame, hits: DataFrame) -> DataFrame:
    """Merge ``hits``, which has at most one row per block and document, into ``scanned``."""
    key = temp_column_name("identity")
    extra_col = temp_column_name("further")
    hit_arrays = F.struct(
        *(F.flatten(F.collect_list(name)).alias(name) for name in _HIT_COLUMNS)
    )
    doc_hits = materialize_as_parquet(
        hits.groupBy(F.col("identity").alias(key)).agg(hit_arrays.alias(extra_col))
    )
    merged = {
        name: F.sort_array(F.array_union(name, F.coalesce(f"{extra_col}.{name}", name)))
        for name in _HIT_COLUMNS
    }
    return (
        scanned.withColumn(key, row_identity())
        .join(doc_hits, key, "left")
        .withColumns(merged)
        .drop(key, extra_col)
    )


def _iter_window_indexes(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[WindowIndex]:
    """Yield a window index for each block of benchmark items. Always yields at least one."""
    items = benchmark.select(F.col("item_id").cast("string"), clean_text())
    total_bytes = totals(items, size="sum(octet_length(text) + 16)")["size"] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block in range(num_blocks):
        table = (
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
            )
            .distinct()
            .toArrow()
        )
        yield _index_windows(
            table["item_id"].combine_chunks(), table["text"].combine_chunks(), window
        )


def _index_windows(item_ids: pa.Array, texts: pa.Array, window: int) -> WindowIndex:
    words = split_words(pc.ascii_lower(texts), _WORD_BYTE_TABLE)
    encoded_words = words.values.dictionary_encode()
    word_ids = encoded_words.indices.to_numpy() + 1
    word_counts = np.diff(words.bounds)
    windows_per_item = np.maximum(word_counts - window + 1, word_counts > 0)
    item_rows = group_ids_from_sizes(windows_per_item)
    starts = ranges(words.bounds[:-1], windows_per_item)
    lengths = np.minimum(word_counts, window)[item_rows]

    def word_ids_at(offset: int) -> np.ndarray:
        return word_ids.take(starts + offset, mode="clip") * (lengths > offset)

    # Each hash must identify exactly one window, so retry with the next seed in the rare case of a collision.
    for seed in count():
        hashes = np.zeros(len(starts), np.uint64)
        for offset, factor in enumerate(_place_factors(seed, window)):
            hashes += word_ids_at(offset).astype(np.uint64) * factor
        unique_hashes, first_idx, window_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        if all(
            np.array_equal(column[first_idx][window_ids], column)
            for column in map(word_ids_at, range(window))
        ):
            break
    encoded_items = item_ids.dictionary_encode()
    items = encoded_items.indices.fill_null(-1).to_numpy()[item_rows]
    window_ids, items = distinct_pairs(window_ids[items >= 0], items[items >= 0])
    item_bounds = np.searchsorted(window_ids, np.arange(len(unique_hashes) + 1))
    return WindowIndex(
        encoded_words.dictionary,
        word_ids,
        seed,
        frozenset(np.unique(lengths).tolist()),
        unique_hashes,
        *(
            values.astype(np.int32)
            for values in (starts[first_idx], lengths[first_idx], item_bounds, items)
        ),
        encoded_items.dictionary,
    )


def _scan_documents(docs: DataFrame, block: WindowIndex) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(block))

    def find_hits(text_batches: Iterator[pa.Array]) -> Iterator[dict]:
        index = WindowIndex(*broadcast_index.value)
        for texts in text_batches:
            words = split_words(pc.ascii_lower(texts), _WORD_BYTE_TABLE)
            is_hit, starts, window_ids = _find_window_matches(words, index)
            yield {
                "n_words": np.diff(words.bounds),
                "item_ids": _items_per_text(words, starts, window_ids, index),
                "hit_words": _locate_words(texts, words, np.flatnonzero(is_hit)),
            }

    return annotate(docs, find_hits, _HITS_SCHEMA)


def _find_window_matches(
    words: WordBatch, index: WindowIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of matched words, plus the start position and window id of every verified match.

    Candidate windows are extended one word at a time, and dropped at the end of their document or at an
    out-of-vocabulary word.
    """
    word_ids = pc.index_in(words.values, index.vocabulary).fill_null(-1).to_numpy() + 1
    can_extend = np.append(word_ids > 0, False)
    can_extend[words.bounds] = False
    candidates = np.flatnonzero(word_ids)
    hashes = np.zeros(len(candidates), np.uint64)
    is_hit = np.zeros(len(word_ids), bool)
    matches = [np.empty((2, 0), np.int64)]
    for length, factor in enumerate(
        _place_factors(index.seed, max(index.lengths, default=0)), 1
    ):
        hashes += word_ids[candidates + length - 1].astype(np.uint64) * factor
        if length in index.lengths:
            in_index, window_ids = lookup_sorted(index.hashes, hashes)
            starts = candidates[in_index]
            is_match = index.sizes[window_ids] == length
            for i in range(length):
                is_match &= word_ids[starts + i] == index.numbers.take(
                    index.firsts[window_ids] + i, mode="clip"
                )
            for i in range(length):
                is_hit[starts[is_match] + i] = True
            matches.append(np.stack([starts[is_match], window_ids[is_match]]))
        keep_mask = can_extend[candidates + length]
        candidates = candidates[keep_mask]
        hashes = hashes[keep_mask]
    return is_hit, *np.hstack(matches)


def _items_per_text(
    words: WordBatch, starts: np.ndarray, window_ids: np.ndarray, index: WindowIndex
) -> pa.ListArray:
    rows, window_ids = distinct_pairs(
        np.searchsorted(words.bounds, starts, "right") - 1, window_ids
    )
    counts = index.item_bounds[window_ids + 1] - index.item_bounds[window_ids]
    rows, items = distinct_pairs(
        np.repeat(rows, counts),
        index.items[ranges(index.item_bounds[window_ids], counts)],
    )
    offsets = np.searchsorted(rows, np.arange(len(words.bounds))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, index.item_ids.take(items))


def _locate_words(
    texts: pa.Array, words: WordBatch, word_idx: np.ndarray
) -> pa.ListArray:
    """Return, for each document, the word position and character offsets of the words selected by ``word_idx``."""
    data, text_bounds = utf8_bytes(texts)
    continuation_bytes = np.flatnonzero(data >> 6 == 0b10)
    rows = np.searchsorted(words.bounds, word_idx, "right") - 1
    starts = words.positions[word_idx]
    stops = starts + pc.binary_length(words.values.take(word_idx)).to_numpy()
    base, start, stop = (
        pos - np.searchsorted(continuation_bytes, pos)
        for pos in (text_bounds[rows], starts, stops)
    )
    batch = pa.record_batch(
        {
            "word": word_idx - words.bounds[rows],
            "start": start - base,
            "stop": stop - base,
        }
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_idx, words.bounds).astype(np.int32),
        batch.to_struct_array(),
    )


def _place_factors(seed: int, window: int) -> np.ndarray:
    return hash64(np.arange(window), seed)
