"""Exact top-k string similarity join, computed in two passes.

The first pass finds a lower bound (``floor``) on each query's k-th best score. Queries and texts are sorted together
by a subset of their rotations, as in a permuterm index. A rotation that starts just after a typo begins with the
longest intact substring, so similar texts sort close together. Each query rotation is compared with a fixed-size
window of texts (the sorted neighborhood method; Hernández and Stolfo, 1995).

The second pass scores every text that can reach the lower bound. Texts that differ only in their digits, such as
addresses on one street, are pruned together by their stem (the text with digits removed): first by length, then by
character overlap with the query, then by longest common subsequence. Texts of the remaining stems are filtered
similarly. Character overlap is computed as a matrix product over all stems of compatible length, so that step is
O(queries * stems). It runs in partitions (cells) of bounded size, so a street with many addresses cannot cause skew.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.operators.batches import coalesce_batches, expand_ranges, to_numpy
from rentlens.operators.frames import aggregate, derive_columns, project, totals
from rentlens.operators.joins import ROW_BYTES, size_aware_join
from rentlens.operators.partitions import choose_task_count
from rentlens.operators.ranking import over, top_per_group
from rentlens.storage import materialize

DEFAULT_WINDOW_SIZE = 96
CONTAINMENT_BONUS = 0.2
# Rotations sort by prefix, then by text length (which also affects the score), then by the remaining characters.
PREFIX_LENGTH = 5
SORT_KEY_LENGTH = 24
# Rotations start at every word and at 1 in N bigrams, sampled by hash so that all texts and queries use the same ones.
PAIRS_PER_ROTATION = 8
# Number of top candidates scored per requested match when computing the lower bound.
CANDIDATES_PER_MATCH = 3
MOST_TASK_ROTATIONS = 300_000
MOST_CELL_TEXTS = 128_000
MOST_CELL_QUERIES = 50_000
# Upper bounds compare code points modulo this size. Collisions are safe because they can only raise a bound.
_ALPHABET_SIZE = 128
_WORD_BITS = 64
_BITS_PER_DIGIT = 6
_PAIRS_AT_ONCE = 1 << 14
_QUERIES_AT_ONCE = 512
_STEMS_AT_ONCE = 2048
_CONTENDER_BYTES = 8 << 20


def matched_length(query: str, text: str) -> int:
    """Count matching characters by recursively splitting on the longest common substring (Ratcliff-Obershelp)."""
    matched, stack = 0, [(query, text)]
    while stack:
        left, right = stack.pop()
        start = size = 0
        for pos in range(len(left) if right else 0):
            while pos + size < len(left) and left[pos : pos + size + 1] in right:
                start, size = pos, size + 1
        if size:
            right_start = right.find(left[start : start + size])
            stack += [
                (left[:start], right[:right_start]),
                (left[start + size :], right[right_start + size :]),
            ]
            matched += size
    return matched


def match_score(query: str, text: str) -> float:
    """Return a similarity score from 0 to 100, with a bonus if the query is a substring of the text."""
    ratio = 2 * matched_length(query, text) / (
        len(query) + len(text)
    ) + CONTAINMENT_BONUS * (query in text)
    return round(100 * min(ratio, 1.0) + 1e-9, 1)


def find_best_matches(
    queries: DataFrame,
    texts: DataFrame,
    count: int,
    lowest_score: float,
    reach: int = DEFAULT_WINDOW_SIZE,
) -> DataFrame:
    """Return the ``count`` most similar ``text`` values for each distinct, non-empty ``query``.

    The result is identical to scoring all pairs, with ties broken by lowest ``text_id``. The window size ``reach``
    only affects performance: a larger window gives tighter lower bounds.
    """
    queries = materialize(project(queries, "query"))
    texts = materialize(project(texts, "text", "text_id"))
    lower_bounds = materialize(
        _compute_score_lower_bounds(queries, texts, count, lowest_score, reach)
    )
    matches = (
        _build_comparison_cells(lower_bounds, texts)
        .groupBy("cell")
        .applyInArrow(
            lambda rows: _top_matches_in_cell(rows, count),
            "query string, text string, text_id bigint, score double",
        )
    )
    return top_per_group(matches, ["query"], ["score DESC", "text_id"], count).drop(
        "rank"
    )


def _compute_score_lower_bounds(
    queries: DataFrame, texts: DataFrame, count: int, lowest_score: float, reach: int
) -> DataFrame:
    """Return each ``query`` with its ``floor``: a score that ``count`` neighbors reach, or else ``lowest_score``."""
    max_candidates = CANDIDATES_PER_MATCH * count
    candidates = (
        _partition_sorted_rotations(queries, texts, lowest_score, reach)
        .groupBy("slice")
        .applyInArrow(
            lambda rows: _select_candidate_pairs(
                rows, reach, max_candidates, lowest_score
            ),
            "query string, text string, text_id bigint, hope double",
        )
    )
    pairs = top_per_group(
        candidates.distinct(), ["query"], ["hope DESC", "text_id"], max_candidates
    ).drop("rank", "hope")
    kth_best = top_per_group(
        _score_pairs(pairs), ["query"], ["score DESC", "text_id"], count
    ).filter(f"rank = {count}")
    return project(
        queries.join(kth_best, "query", "left"),
        "query",
        floor=f"greatest(score, double({lowest_score}))",
    )


def _build_comparison_cells(lower_bounds: DataFrame, texts: DataFrame) -> DataFrame:
    """Partition texts and queries so that each pair whose lengths can reach the ``floor`` shares one ``cell``.

    Texts are range-partitioned into blocks by stem, and queries are salted by hash. Query rows have a null ``text_id``.
    """
    num_blocks = choose_task_count(
        texts.sparkSession, texts.count(), 1000, MOST_CELL_TEXTS
    )
    num_salts = max(1, math.ceil(lower_bounds.count() / MOST_CELL_QUERIES))
    stem = F.translate("text", "0123456789", "")
    by_length = texts.repartitionByRange(num_blocks, F.length(stem), stem, "text_id")
    blocked_texts = materialize(derive_columns(by_length, block="spark_partition_id()"))
    length_ranges = aggregate(
        blocked_texts,
        ["block"],
        shortest="min(length(text))",
        longest="max(length(text))",
    )
    query_blocks = derive_columns(
        lower_bounds.crossJoin(F.broadcast(length_ranges)),
        size="length(query)",
        nearest="least(greatest(size, shortest), longest)",
        ratio=f"2 * least(size, nearest) / (size + nearest) + IF(size <= nearest, {CONTAINMENT_BONUS}, 0)",
    )
    # Allow a tolerance of 0.1 because a score may have been rounded up to the lower bound.
    query_rows = project(
        query_blocks.filter("100 * ratio + 0.1 >= floor"),
        "floor",
        text="query",
        cell=f"int(block * {num_salts} + pmod(xxhash64(query), {num_salts}))",
    )
    cell_expr = (
        f"explode(sequence(block * {num_salts}, block * {num_salts} + {num_salts - 1}))"
    )
    text_rows = project(blocked_texts, "text", "text_id", cell=cell_expr)
    return text_rows.unionByName(query_rows, allowMissingColumns=True).repartitionById(
        num_blocks * num_salts, "cell"
    )


def _top_matches_in_cell(rows: pa.Table, count: int) -> pa.Table:
    """For each query in a cell, return the cell's top ``count`` texts that score at least the query's ``floor``."""
    is_text = to_numpy(rows["text_id"].is_valid())
    texts = rows.filter(is_text).sort_by("text_id")
    queries = rows.filter(~is_text)
    block = _TextBlock(texts["text"].to_pylist())
    hits = block.best_for_each(
        queries["text"].to_pylist(), to_numpy(queries["floor"]), count
    )
    matches = np.fromiter(hits, [("query", int), ("text", int), ("score", float)])
    pairs = (
        texts.select(["text", "text_id"])
        .take(matches["text"])
        .append_column("score", pa.array(matches["score"]))
    )
    return pairs.add_column(0, "query", queries["text"].take(matches["query"]))


class _Letters:
    """Encoded texts: ``sizes`` holds lengths and ``rows`` leading characters, padded with a non-matching sentinel."""

    def __init__(self, texts: Sequence[str]):
        self.texts = texts
        self.sizes = np.fromiter(map(len, texts), int, len(texts))
        self.rows = np.full(
            (len(texts), min(self.sizes.max(initial=0), _WORD_BITS)),
            _ALPHABET_SIZE,
            np.uint8,
        )
        prefix_codes = _to_code_points([text[:_WORD_BITS] for text in texts])
        self.rows[np.arange(self.rows.shape[1]) < self.sizes[:, None]] = (
            prefix_codes % _ALPHABET_SIZE
        )

    @cached_property
    def masks(self) -> np.ndarray:
        """Bitmasks of the positions at which each character occurs, indexed by text and character."""
        masks = np.zeros(
            (len(self.rows), _ALPHABET_SIZE + 1),
            np.min_scalar_type((1 << self.rows.shape[1]) - 1),
        )
        text_idx, positions = np.nonzero(self.rows < _ALPHABET_SIZE)
        bits = masks.dtype.type(1) << positions.astype(masks.dtype)
        np.add.at(
            masks.ravel(),
            text_idx * (_ALPHABET_SIZE + 1) + self.rows[text_idx, positions],
            bits,
        )
        return masks

    def most_matched(
        self, left_idx: np.ndarray, other: "_Letters", right_idx: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the longest common subsequence (LCS) length for pairs from ``self`` and ``other``.

        Uses bit-parallel LCS with one bit per left character, vectorized over all pairs (Crochemore et al., 2001).
        """
        left_sizes = self.sizes[left_idx]
        right_sizes = other.sizes[right_idx]
        offsets = left_idx * (_ALPHABET_SIZE + 1)
        unmatched = ~np.zeros(len(left_idx), self.masks.dtype)
        for column in other.rows.take(right_idx, axis=0).T[
            : right_sizes.max(initial=0)
        ]:
            match_bits = unmatched & self.masks.take(offsets + column, mode="clip")
            unmatched = (unmatched + match_bits) | (unmatched - match_bits)
        # Each truncated character could extend the subsequence by one.
        truncated = np.maximum(left_sizes - _WORD_BITS, 0) + np.maximum(
            right_sizes - _WORD_BITS, 0
        )
        return np.minimum(
            np.bitwise_count(~unmatched) + truncated,
            np.minimum(left_sizes, right_sizes),
        )


class _TextBlock:
    """Index of texts by their distinct ``stems``. The texts of stem ``i`` are ``members[firsts[i]:firsts[i + 1]]``.

    Each entry of ``runs`` describes a batch of equal-length stems: the index of its first stem, characters, count
    thresholds, and a boolean matrix of which stems contain each character more often than the threshold.
    """

    def __init__(self, texts: list[str]):
        stems, self.digits = _split_stems_and_digits(texts)
        distinct = pc.unique(stems)
        distinct = distinct.take(pc.sort_indices(pc.utf8_length(distinct)))
        stem_idx = to_numpy(pc.index_in(stems, distinct))
        self.texts = texts
        self.whole = _Letters(texts)
        self.stems = _Letters(distinct.to_pylist())
        self.members = np.argsort(stem_idx, kind="stable")
        self.firsts = np.append(0, np.cumsum(np.bincount(stem_idx)))
        splits = {
            *np.flatnonzero(np.diff(self.stems.sizes)) + 1,
            *range(0, len(distinct), _STEMS_AT_ONCE),
            len(distinct),
        }
        self.runs = []
        for start, stop in pairwise(sorted(splits)):
            counts = _count_characters(self.stems.texts[start:stop], _ALPHABET_SIZE)
            chars, thresholds = np.nonzero(
                counts.max(axis=0)[:, None] > np.arange(counts.max())
            )
            self.runs.append((start, chars, thresholds, counts[:, chars] > thresholds))

    def best(self, query: str, floor: float, count: int) -> list[tuple[int, float]]:
        """Return (index, score) for the top ``count`` texts scoring at least ``floor``, ties broken by lowest index."""
        return [
            (idx, score)
            for _, idx, score in self.best_for_each(
                [query], np.array([floor], float), count
            )
        ]

    def best_for_each(
        self, queries: list[str], min_scores: np.ndarray, count: int
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query index, text index, score) for the ``best`` matches of each query."""
        by_size = np.argsort(np.fromiter(map(len, queries), int, len(queries)))
        for start in range(0, len(queries), _QUERIES_AT_ONCE):
            batch_idx = by_size[start : start + _QUERIES_AT_ONCE].tolist()
            for pos, heap in self._leaders(
                [queries[i] for i in batch_idx], min_scores[batch_idx], count
            ).items():
                yield from (
                    (batch_idx[pos], -neg_idx, score)
                    for score, neg_idx in heap
                    if -neg_idx < len(self.texts)
                )

    def _leaders(
        self, queries: list[str], min_scores: np.ndarray, count: int
    ) -> dict[int, list[tuple[float, int]]]:
        """Build a top-k heap of (score, -text index) per query with candidates, tightening ``min_scores`` in place."""
        heaps = {}
        for candidates in coalesce_batches(
            self._contenders(queries, min_scores), _CONTENDER_BYTES
        ):
            query_idx, text_idx, bounds = map(to_numpy, candidates.flatten())
            order = np.lexsort((text_idx, -bounds, query_idx))
            for group in np.split(
                order, np.flatnonzero(np.diff(query_idx[order], prepend=-1))
            )[1:]:
                query_pos = int(query_idx[group[0]])
                # Seed the heap with sentinels indexed past the last text, so that they lose every tie.
                heap = heaps.setdefault(
                    query_pos,
                    [(float(min_scores[query_pos]), -len(self.texts))] * count,
                )
                for text_pos, bound in zip(
                    text_idx[group].tolist(), bounds[group].tolist(), strict=True
                ):
                    if (bound, -text_pos) < heap[0]:
                        break
                    heapq.heappushpop(
                        heap,
                        (
                            match_score(queries[query_pos], self.texts[text_pos]),
                            -text_pos,
                        ),
                    )
                min_scores[query_pos] = heap[0][0]
        return heaps

    def _contenders(
        self, queries: list[str], min_scores: np.ndarray
    ) -> Iterator[pa.StructArray]:
        """Yield all (query, text) pairs that could reach the query's minimum score, with their score upper bounds."""
        (stems, digit_masks), encoded_queries = _split_stems_and_digits(
            queries
        ), _Letters(queries)
        stems = _Letters(stems.to_pylist())
        overflow_digits = (
            encoded_queries.sizes - stems.sizes - np.bitwise_count(digit_masks)
        )
        for stem_query_idx, stem_idx, stem_matched in self._near_stems(
            stems, encoded_queries.sizes, min_scores
        ):
            for pairs, members in expand_ranges(
                self.firsts[stem_idx], self.firsts[stem_idx + 1], 4 * _PAIRS_AT_ONCE
            ):
                query_idx = stem_query_idx[pairs]
                text_idx = self.members[members]
                matched = (
                    stem_matched[pairs]
                    + overflow_digits[query_idx]
                    + np.bitwise_count(digit_masks[query_idx] & self.digits[text_idx])
                )
                sizes = encoded_queries.sizes[query_idx]
                keep = np.flatnonzero(
                    matched
                    >= _min_matched_length(
                        min_scores[query_idx], sizes, self.whole.sizes[text_idx]
                    )
                )
                query_idx = query_idx[keep]
                text_idx = text_idx[keep]
                matched = np.minimum(
                    matched[keep],
                    encoded_queries.most_matched(query_idx, self.whole, text_idx),
                )
                bounds = _highest_scores(
                    matched, sizes[keep], self.whole.sizes[text_idx]
                )
                keep = np.flatnonzero(bounds >= min_scores[query_idx])
                yield pa.StructArray.from_arrays(
                    [query_idx[keep], text_idx[keep], bounds[keep]],
                    ["query", "text", "bound"],
                )

    def _near_stems(
        self, query_stems: _Letters, sizes: np.ndarray, min_scores: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (query indices, stem indices, matched length upper bounds) for stems that could reach ``min_scores``.

        The bound assumes the best case for a stem: a text with exactly the query's digits.
        """
        counts = _count_characters(query_stems.texts, _ALPHABET_SIZE)
        num_digits = sizes - query_stems.sizes
        for first_stem, chars, thresholds, indicators in self.runs:
            length = self.stems.sizes[first_stem]
            required = np.ceil(
                _min_matched_length(min_scores, sizes, length + num_digits) - num_digits
            ).astype(np.float32)
            eligible = np.flatnonzero(required <= np.minimum(query_stems.sizes, length))
            if not len(eligible):
                continue
            overlap = (counts[eligible][:, chars] > thresholds).astype(
                np.float32
            ) @ indicators.astype(np.float32).T
            candidates = np.flatnonzero(overlap >= required[eligible, None])
            for start in range(0, len(candidates), _PAIRS_AT_ONCE):
                pairs = candidates[start : start + _PAIRS_AT_ONCE]
                rows = pairs // len(indicators)
                query_idx = eligible[rows]
                stem_idx = first_stem + pairs - rows * len(indicators)
                matched = np.minimum(
                    query_stems.most_matched(query_idx, self.stems, stem_idx),
                    overlap.take(pairs).astype(int),
                )
                keep = np.flatnonzero(matched >= required[query_idx])
                yield query_idx[keep], stem_idx[keep], matched[keep]


def _to_code_points(texts: Sequence[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


def _count_characters(texts: Sequence[str], num_bins: int) -> np.ndarray:
    """Return a character histogram for each text, binning code points modulo ``num_bins``."""
    offsets = np.repeat(
        np.arange(len(texts)) * num_bins, np.fromiter(map(len, texts), int, len(texts))
    )
    return np.bincount(
        offsets + _to_code_points(texts) % num_bins, minlength=len(texts) * num_bins
    ).reshape(-1, num_bins)


def _split_stems_and_digits(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Return the texts without digits, and a bitmask per text of its unary digit counts, up to ``_BITS_PER_DIGIT``."""
    column = pa.array(texts, pa.large_string())
    stems, digits = (
        pc.replace_substring_regex(column, pattern, "")
        for pattern in ("[0-9]+", "[^0-9]+")
    )
    digit_masks = (
        1 << np.minimum(_count_characters(digits.to_pylist(), 10), _BITS_PER_DIGIT)
    ) - 1
    return stems, (digit_masks << _BITS_PER_DIGIT * np.arange(10)).sum(axis=1)


def _min_matched_length(
    min_scores: np.ndarray, query_sizes: np.ndarray, text_sizes: np.ndarray
) -> np.ndarray:
    """Return the matched length needed to reach ``min_scores``, allowing for rounding and the containment bonus."""
    mean_sizes = (query_sizes + text_sizes) * 0.5
    required = (min_scores - 0.051) * 0.01 * mean_sizes
    return np.where(
        required - CONTAINMENT_BONUS * mean_sizes <= query_sizes,
        np.minimum(required, query_sizes),
        required,
    )


def _highest_scores(
    matched: np.ndarray, query_sizes: np.ndarray, text_sizes: np.ndarray
) -> np.ndarray:
    """Return score upper bounds for pairs with at most ``matched`` matching characters."""
    ratios = 2.0 * matched / (query_sizes + text_sizes) + CONTAINMENT_BONUS * (
        matched == query_sizes
    )
    return np.round(100 * np.minimum(ratios, 1) + 1e-9, 1)


def _partition_sorted_rotations(
    queries: DataFrame, texts: DataFrame, lowest_score: float, reach: int
) -> DataFrame:
    """Sort text and query rotations and range-partition them into slices. Query rows have a null ``text_id``.

    ``place`` is the number of text rotations before a row. Each slice overlaps its neighbors by ``reach`` text rows.
    """
    combined = project(texts, "text", "text_id").union(
        project(queries, text="query", text_id="NULL")
    )
    max_length = totals(texts, longest="max(length(text))")["longest"] or 0
    is_start = (
        "start = 1 OR substring(text, start - 1, 1) = ' '"
        f" OR pmod(hash(substring(text, start, 2)), {PAIRS_PER_ROTATION}) = 0"
    )
    # Drop queries that are too long to match even the longest text.
    eligible = combined.filter(f"length(text) * {lowest_score} <= 200 * {max_length}")
    eligible = materialize(
        derive_columns(
            eligible, starts=f"filter(sequence(1, length(text)), start -> {is_start})"
        )
    )
    rotation = f"substring(concat(text, chr(1), text), start, least(length(text), {SORT_KEY_LENGTH}))"
    sort_key = f"overlay({rotation} PLACING chr(least(length(text), 127)) FROM {PREFIX_LENGTH + 1} FOR 0)"
    rotations = project(
        derive_columns(eligible, start="explode(starts)"),
        "text",
        "text_id",
        key=sort_key,
    )

    def add_local_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            is_text = to_numpy(batch["text_id"].is_valid())
            yield batch.append_column(
                "place", pa.array(offset + np.cumsum(is_text) - is_text)
            )
            offset += is_text.sum()

    num_rotations = totals(eligible, rows="sum(size(starts))")["rows"] or 0
    num_tasks = choose_task_count(
        texts.sparkSession, num_rotations, 1000, MOST_TASK_ROTATIONS
    )
    sort_cols = ("key", "text", "text_id")
    sorted_df = (
        rotations.repartitionByRange(num_tasks, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("key")
    )
    locally_indexed = sorted_df.mapInArrow(
        add_local_positions, "text string, text_id bigint, place bigint"
    )
    locally_indexed = materialize(
        derive_columns(locally_indexed, slice="spark_partition_id()")
    )
    slices = aggregate(locally_indexed, ["slice"], size="count(text_id)")
    slices = materialize(
        derive_columns(slices, first=f"sum(size) {over([], ['slice'])} - size")
    )
    globally_indexed = size_aware_join(
        locally_indexed, slices, ["slice"], num_tasks * ROW_BYTES
    )
    globally_indexed = project(
        globally_indexed, "text", "text_id", "slice", place="first + place"
    )
    overlap_expr = f"concat(sequence(first - {reach}, first - 1), sequence(first + size, first + size + {reach - 1}))"
    overlap_positions = project(slices, "slice", place=f"explode({overlap_expr})")
    text_rows = globally_indexed.filter("text_id IS NOT NULL").drop("slice")
    overlap_rows = size_aware_join(
        text_rows,
        overlap_positions,
        ["place"],
        num_tasks * 2 * reach * ROW_BYTES,
        "inner",
    )
    return globally_indexed.unionByName(overlap_rows).repartitionById(
        num_tasks, "slice"
    )


def _select_candidate_pairs(
    rows: pa.Table, reach: int, max_candidates: int, lowest_score: float
) -> pa.Table:
    """For each query row in a slice, select the top ``max_candidates`` neighbors by score upper bound (``hope``)."""
    is_text = to_numpy(rows["text_id"].is_valid())
    texts = rows.filter(is_text).sort_by("place")
    queries = rows.filter(~is_text).sort_by("place")
    _, first_idx, inverse_idx = np.unique(
        to_numpy(texts["text_id"]), return_index=True, return_inverse=True
    )
    distinct_texts = texts.select(["text", "text_id"]).take(first_idx)
    query_strings = queries["text"].to_pylist()
    encoded_texts = _Letters(distinct_texts["text"].to_pylist())
    centers = np.searchsorted(to_numpy(texts["place"]), to_numpy(queries["place"]))
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    batch_size = max(1, _PAIRS_AT_ONCE // (2 * reach))
    for start in range(0, len(query_strings) if len(texts) else 0, batch_size):
        neighbors = inverse_idx.take(
            centers[start : start + batch_size, None] + np.arange(-reach, reach),
            mode="clip",
        )
        scaled_bounds = np.rint(
            10
            * _score_bounds(
                query_strings[start : start + batch_size], encoded_texts, neighbors
            )
        ).astype(int)
        ranked = np.sort(-scaled_bounds << 32 | neighbors)
        # Deduplicate texts that appear in the window under several rotations.
        is_first = np.diff(ranked, prepend=ranked[:, :1] - 1) > 0
        rows, cols = np.nonzero(
            is_first & (np.cumsum(is_first, axis=1) <= max_candidates)
        )
        neg_bounds, text_idx = np.divmod(ranked[rows, cols], 1 << 32)
        results.append(
            [
                values[-neg_bounds / 10 >= lowest_score]
                for values in (start + rows, text_idx, -neg_bounds / 10)
            ]
        )
    query_idx, text_idx, bounds = map(np.concatenate, zip(*results, strict=True))
    pairs = distinct_texts.take(text_idx)
    return pairs.add_column(0, "query", queries["text"].take(query_idx)).append_column(
        "hope", pa.array(bounds)
    )


def _score_bounds(
    queries: list[str], texts: _Letters, neighbors: np.ndarray
) -> np.ndarray:
    """Return score upper bounds for each query against the texts indexed by its row of ``neighbors``.

    Matched characters form a common subsequence, so the LCS bounds the score. Pairs that are too long for
    bit-parallel LCS are scored exactly.
    """
    encoded = _Letters(queries)
    query_idx = np.arange(len(queries)).repeat(neighbors.shape[1])
    text_idx = neighbors.ravel()
    matched = encoded.most_matched(query_idx, texts, text_idx)
    query_sizes = encoded.sizes[query_idx]
    text_sizes = texts.sizes[text_idx]

    def get_pair_strings(pairs: np.ndarray) -> tuple[list[str], list[str]]:
        return [queries[i] for i in query_idx[pairs].tolist()], [
            texts.texts[i] for i in text_idx[pairs].tolist()
        ]

    ratios = 2.0 * matched / (query_sizes + text_sizes)
    full_matches = np.flatnonzero(matched == query_sizes)
    ratios[full_matches] += [
        CONTAINMENT_BONUS * (query in text)
        for query, text in zip(*get_pair_strings(full_matches), strict=True)
    ]
    bounds = np.round(100 * np.minimum(ratios, 1) + 1e-9, 1)
    too_long = np.flatnonzero(np.maximum(query_sizes, text_sizes) > _WORD_BITS)
    bounds[too_long] = list(map(match_score, *get_pair_strings(too_long)))
    return bounds.reshape(neighbors.shape)


def _score_pairs(pairs: DataFrame) -> DataFrame:
    @F.arrow_udf("double")
    def match_score_udf(queries: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(match_score, queries.to_pylist(), texts.to_pylist()), pa.float64()
        )

    # Mark the UDF nondeterministic so that Spark doesn't re-evaluate it for each filter on its result.
    return pairs.withColumn(
        "score", match_score_udf.asNondeterministic()("query", "text")
    )
