"""Compute Kneser-Ney counts for n-grams of all orders from a single shuffle of the highest-order n-grams.

Most n-grams occur only once or twice. They contribute to every count, total and discount, but do not need their own
rows. The highest-order n-grams are therefore sharded by suffix, so each shard can finalize both them and their
suffixes and emit only aggregates for the rare ones. A suffix made up entirely of frequent words would cause skew, so
its n-grams are spread across all shards and its partial counts are merged afterwards, as for all lower orders.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rentlens.llm.steps import stored
from rentlens.llm.texts import slice_batches
from rentlens.llm.vocabulary import (
    BEGIN,
    NgramCodec,
    Vocabulary,
    ngram_end_positions,
    extract_ngrams,
)
from rentlens.operators.batches import coalesce_batches, releases_memory
from rentlens.operators.frames import aggregate, derive_columns

TOKENS_PER_SHARD = 1_000_000
# Token ids that fit in this many bits are treated as frequent.
FREQUENT_ID_BITS = 8
_MERGE_BYTES = 4 << 20
_ROWS_PER_BATCH = 1 << 15
# ``stands_for`` is the number of n-grams a row represents: 1 for a single n-gram, 0 for a partial sum, or, for an
# aggregate row, the number of rare n-grams in the shard that have its count.
_COUNTS_SCHEMA = pa.schema(
    {"gram": pa.binary()}
    | dict.fromkeys(("length", "seen", "count", "total", "stands_for"), pa.int64())
)


class NgramCounts(NamedTuple):
    """Pruned n-gram counts by length, plus the count-of-counts used to estimate discounts.

    ``kept[length]`` has one row per ``gram`` whose raw count (``seen``) meets the minimum. The empty n-gram is encoded
    as zero bytes. ``count`` is the continuation count (the number of distinct preceding tokens) or, for the highest
    order, the raw count; it is 0 for an n-gram that ends in ``BEGIN``. ``total`` sums the counts of all n-grams,
    including rare ones, that have this n-gram as their context. ``frequencies[length, count]`` is the number of
    n-grams with each count from 1 to 4.
    """

    kept: list[DataFrame]
    frequencies: Counter
    shards: int


def count_ngrams(
    texts: DataFrame, vocabulary: Vocabulary, order: int, min_count: int
) -> NgramCounts:
    """Count all n-grams in ``text`` up to ``order``, keeping those that occur at least ``min_count`` times.

    ``texts`` must be the output of ``with_unlisted_words``.
    """
    num_shards = max(1, math.ceil(vocabulary.tokens / TOKENS_PER_SHARD))
    shard_counts_df = stored(
        _count_by_shard(texts, vocabulary, order, min_count, num_shards), num_shards
    )
    counts_by_length = [shard_counts_df.where(f"length = {order}")]
    higher_order_partials = []
    for length in reversed(range(order)):
        current_df = shard_counts_df.where(f"length = {length}")
        partials_df = reduce(
            DataFrame.unionByName,
            higher_order_partials,
            current_df.where("stands_for = 0"),
        )
        merged_df = stored(
            aggregate(
                partials_df,
                ["gram"],
                seen="sum(seen)",
                count="sum(count)",
                total="sum(total)",
            ),
            num_shards,
        )
        merged_df = derive_columns(merged_df, length=f"{length}L", stands_for="1L")
        counts_by_length.insert(
            0, current_df.where("stands_for > 0").unionByName(merged_df)
        )
        higher_order_partials = [
            derive_columns(
                merged_df,
                gram=vocabulary.coding.suffix("gram"),
                count="least(count, 1)",
                total="0L",
            ),
            derive_columns(
                merged_df,
                gram=vocabulary.coding.context("gram"),
                seen="0L",
                count="0L",
                total="count",
            ),
        ]
    low_counts_df = reduce(DataFrame.unionByName, counts_by_length[1:]).where(
        "count BETWEEN 1 AND 4"
    )
    count_of_counts = aggregate(
        low_counts_df, ["length", "count"], grams="sum(stands_for)"
    ).collect()
    return NgramCounts(
        [
            df.where(f"seen >= {min_count}").select("gram", "seen", "count", "total")
            for df in counts_by_length
        ],
        Counter(
            {
                (length, count): num_ngrams
                for length, count, num_ngrams in count_of_counts
            }
        ),
        num_shards,
    )


def _count_by_shard(
    texts: DataFrame,
    vocabulary: Vocabulary,
    order: int,
    min_count: int,
    num_shards: int,
) -> DataFrame:
    broadcast_vocabulary = texts.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    codec = vocabulary.coding
    first_rare_id = 1 << FREQUENT_ID_BITS

    @releases_memory
    def preaggregate_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_vocabulary = Vocabulary(*broadcast_vocabulary.value)
        for batch in slice_batches(batches):
            token_ids, _ = local_vocabulary.encode(batch, order)
            end_positions = ngram_end_positions(token_ids)
            ngrams, raw_counts = _sum_by_ngram(
                codec,
                extract_ngrams(token_ids, order, end_positions),
                np.ones(len(end_positions), bool),
            )
            has_hot_suffix = (ngrams[1:] < first_rare_id).all(axis=0)
            yield pa.record_batch(
                {
                    "gram": codec.pack(ngrams),
                    "seen": raw_counts,
                    "is_spread": has_hot_suffix,
                }
            )

    @releases_memory
    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams = np.empty((order, 0), np.min_scalar_type(-1 << codec.id_bits))
        raw_counts = np.empty(0, np.int64)
        for chunk in coalesce_batches(
            (batch.to_struct_array() for batch in batches), _MERGE_BYTES
        ):
            ngrams = np.hstack(
                [ngrams, codec.unpack(chunk.field("gram"), order)], dtype=ngrams.dtype
            )
            ngrams, raw_counts = _sum_by_ngram(
                codec, ngrams, np.append(raw_counts, chunk.field("seen"))
            )
        counts = np.where(ngrams[-1] == BEGIN, 0, raw_counts)
        yield from _finalize_local_ngrams(codec, ngrams, raw_counts, counts, min_count)

        suffixes = _sum_by_ngram(codec, ngrams[1:], raw_counts, counts > 0)
        is_shard_local = (suffixes[0] >= first_rare_id).any(axis=0)
        ngrams, raw_counts, counts = (
            column[..., ~is_shard_local] for column in suffixes
        )
        yield from _rows(codec, ngrams, seen=raw_counts, count=counts, total=raw_counts)
        ngrams, raw_counts, counts = (
            column[..., is_shard_local] for column in suffixes
        )
        yield from _finalize_local_ngrams(codec, ngrams, raw_counts, counts, min_count)

        contexts, totals = _sum_by_ngram(codec, ngrams[:-1], counts)
        yield from _rows(codec, contexts, total=totals)
        ngrams, raw_counts, counts = _sum_by_ngram(
            codec, ngrams[1:], raw_counts, counts > 0
        )
        yield from _rows(codec, ngrams, seen=raw_counts, count=counts)

    shard_key = F.expr(f"IF(is_spread, gram, {codec.suffix('gram')})")
    partial_counts_df = texts.mapInArrow(
        preaggregate_ngrams, "gram binary, seen bigint, is_spread boolean"
    )
    return partial_counts_df.repartition(num_shards, shard_key).mapInArrow(
        aggregate_shard, from_arrow_schema(_COUNTS_SCHEMA)
    )


def _finalize_local_ngrams(
    codec: NgramCodec,
    ngrams: np.ndarray,
    raw_counts: np.ndarray,
    counts: np.ndarray,
    min_count: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the final rows for n-grams that occur only in this shard, aggregating the rare ones by count.

    A context of the highest-order n-grams is always followed by a token, so its total equals its raw count.
    """
    meets_min_count = raw_counts >= min_count
    yield from _rows(
        codec,
        ngrams[:, meets_min_count],
        seen=raw_counts[meets_min_count],
        count=counts[meets_min_count],
        total=raw_counts[meets_min_count],
        stands_for=1,
    )
    rare_counts, frequencies = np.unique(counts[~meets_min_count], return_counts=True)
    yield from _rows(
        codec,
        np.zeros((len(ngrams), len(frequencies)), np.int64),
        count=rare_counts,
        stands_for=frequencies,
    )


def _rows(
    codec: NgramCodec, ngrams: np.ndarray, **columns: np.ndarray | int
) -> Iterator[pa.RecordBatch]:
    """Yield ``_COUNTS_SCHEMA`` record batches for the n-grams, filling omitted columns with zeros."""
    columns["length"], num_rows = ngrams.shape
    filled_columns = [
        np.broadcast_to(columns.get(name, 0), num_rows)
        for name in _COUNTS_SCHEMA.names[1:]
    ]
    for start in range(0, num_rows, _ROWS_PER_BATCH):
        batch_slice = slice(start, start + _ROWS_PER_BATCH)
        batch_columns = [
            column[batch_slice].astype(np.int64) for column in filled_columns
        ]
        yield pa.record_batch(
            [codec.pack(ngrams[:, batch_slice]), *batch_columns], _COUNTS_SCHEMA
        )


def _sum_by_ngram(
    codec: NgramCodec, ngrams: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group by n-gram and return the distinct n-grams followed by each column's sums."""
    keys = codec.keys(ngrams)
    sort_order = np.argsort(keys)
    group_starts = np.flatnonzero(
        np.diff(keys[sort_order], prepend=~keys[sort_order[:1]])
    )
    sums = (
        np.add.reduceat(column[sort_order], group_starts, dtype=np.int64)
        for column in columns
    )
    return ngrams.take(sort_order[group_starts], axis=1), *sums
