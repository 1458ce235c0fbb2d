"""Hamming-distance self-join of 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into ``m`` parts and give part ``i`` a threshold ``t[i] >= -1`` with ``sum(t) = distance - m + 1``. Two
fingerprints within the distance then differ by at most ``t[i]`` bits in some part ``i`` (Qin et al., "GPH:
Similarity Search in Hamming Space", 2018). Thresholds are chosen per fingerprint to minimize the expected number of
candidates, which avoids probing hot buckets. Cost estimates affect only performance, never the result.
"""

import math
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.texts import lookup_sorted
from rentlens.operators.batches import releases_memory

FINGERPRINT_BITS = 64
MAX_TRACKED_BUCKETS = 100_000
MIN_HOT_BUCKET_SIZE = 8
_PROBES_PER_BATCH = 1 << 19


class FingerprintPart(NamedTuple):
    """A subset of the fingerprint bits, with the keys and sizes of its hot buckets and its mean bucket size."""

    bits: list[int]
    crowded_keys: np.ndarray
    crowded_sizes: np.ndarray
    mean_size: float

    def flips(self, num_bits: int) -> np.ndarray:
        """Return all masks with exactly ``num_bits`` of this part's bits set."""
        return np.array(
            [
                bit_mask(flipped_bits)
                for flipped_bits in combinations(self.bits, num_bits)
            ],
            np.int64,
        )

    def ring_cost(self, fingerprints: np.ndarray, radius: int) -> np.ndarray:
        """Estimate each fingerprint's cost (probes plus candidates) for the buckets exactly ``radius`` bits away."""
        keys = fingerprints & bit_mask(self.bits)
        flip_masks = self.flips(radius)
        costs = np.full(len(keys), len(flip_masks) * (1 + self.mean_size))
        for mask in flip_masks:
            is_hot, indices = lookup_sorted(self.crowded_keys, keys ^ mask)
            costs[is_hot] += self.crowded_sizes[indices]
        return costs


def find_hamming_pairs(
    fingerprints: DataFrame, distance: int, num_parts: int | None = None
) -> DataFrame:
    """Find the pairs ``node > other`` of distinct bigints in column ``node`` that differ in at most ``distance`` bits.

    A pair may appear once per part. ``fingerprints`` is scanned several times. A fingerprint that hits hot buckets
    in every part falls back to an exact lookup of each possible neighbor. This bounds the work per fingerprint,
    and buckets larger than that bound are never probed or shuffled.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"distance must be between 0 and {FINGERPRINT_BITS - 1}")
    num_fingerprints, correlations = _bit_correlations(fingerprints)
    bit_groups = group_bits(
        correlations, num_parts or choose_part_count(num_fingerprints, distance)
    )
    parts = _compute_part_stats(fingerprints, bit_groups, num_fingerprints)
    fallback_part = FingerprintPart(
        list(range(FINGERPRINT_BITS)), np.empty(0, np.int64), np.empty(0, np.int64), 0.0
    )
    fallback_cost = _hamming_ball_size(FINGERPRINT_BITS, distance)
    broadcast_parts = fingerprints.sparkSession.sparkContext.broadcast(
        [tuple(part) for part in (*parts, fallback_part)]
    )

    def emit_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in (batch["node"].to_numpy() for batch in batches):
            for part_index, part in enumerate(
                map(FingerprintPart._make, broadcast_parts.value)
            ):
                yield from _generate_probes(
                    values[part.ring_cost(values, 0) <= fallback_cost],
                    part_index,
                    part,
                    0,
                )

    @releases_memory
    def emit_probe_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_parts = list(map(FingerprintPart._make, broadcast_parts.value))
        for values in (batch["node"].to_numpy() for batch in batches):
            thresholds, costs = choose_thresholds(values, all_parts[:-1], distance)
            thresholds[:, costs > fallback_cost] = -1
            for part_index, max_radii in enumerate(
                [*thresholds, np.where(costs > fallback_cost, distance, -1)]
            ):
                for radius in range(max_radii.max(initial=-1) + 1):
                    yield from _generate_probes(
                        values[max_radii >= radius],
                        part_index,
                        all_parts[part_index],
                        radius,
                    )

    nodes_df = fingerprints.select("node")
    schema = "part int, key bigint, node bigint"
    buckets_df = nodes_df.mapInArrow(emit_bucket_keys, schema).withColumnRenamed(
        "node", "other"
    )
    candidates_df = nodes_df.mapInArrow(emit_probe_keys, schema).join(
        buckets_df.hint("merge"), ["part", "key"]
    )
    return candidates_df.filter(
        f"node > other AND bit_count(node ^ other) <= {distance}"
    ).select("node", "other")


def group_bits(correlations: np.ndarray, num_parts: int) -> list[list[int]]:
    """Split the bits into parts of near-equal width, greedily adding the bit most correlated with each part."""
    abs_correlations = np.abs(correlations) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining_parts in range(num_parts, 0, -1):
        width = len(unassigned) // remaining_parts
        group = [
            unassigned.pop(
                abs_correlations[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    abs_correlations[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(sorted(group))
    return groups


def choose_part_count(num_fingerprints: int, distance: int) -> int:
    """Return the number of parts that minimizes probes plus expected collisions, assuming random fingerprints."""

    def estimate_cost(num_parts: int) -> float:
        width = FINGERPRINT_BITS // num_parts
        num_probes = sum(
            _hamming_ball_size(width, (distance - part_index) // num_parts)
            for part_index in range(num_parts)
        )
        return num_probes * (1 + num_fingerprints / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def choose_thresholds(
    fingerprints: np.ndarray, parts: list[FingerprintPart], distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost thresholds, with shape (parts, fingerprints), and their estimated costs.

    A larger radius is evaluated only for fingerprints whose current best cost exceeds that radius's probe count.
    """
    costs = np.full((len(parts), distance + 2, len(fingerprints)), np.inf)
    costs[:, 0] = 0
    best_costs = np.full(len(fingerprints), np.inf)
    for radius in range(distance + 1):
        for part, part_costs in zip(parts, costs):
            if (
                can_improve := best_costs > _hamming_ball_size(len(part.bits), radius)
            ).any():
                part_costs[radius + 1, can_improve] = part_costs[
                    radius, can_improve
                ] + part.ring_cost(fingerprints[can_improve], radius)
        allocations, best_costs = allocate_min_cost(costs)
    return allocations - 1, best_costs


def allocate_min_cost(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Allocate units to parts at minimum total cost, using dynamic programming vectorized over cases.

    ``costs[part, units, case]`` covers every allocation from zero to all units. Returns the units allocated per
    part and case, and the total cost per case.
    """
    total_units = costs.shape[1] - 1
    case_indices = np.arange(costs.shape[2])
    min_costs, backpointers = costs[0], []
    for part_costs in costs[1:]:
        options = [
            part_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(total_units + 1)
        ]
        backpointers.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    remaining = np.full(len(case_indices), total_units)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[remaining, case_indices])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]), min_costs[total_units]


def bit_mask(bits: list[int] | tuple[int, ...]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, num_flips) for num_flips in range(radius + 1))


def _bit_correlations(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of fingerprints and the correlation matrix of their bits."""

    @releases_memory
    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1))
        for batch in batches:
            bits = np.column_stack(
                [bit_matrix(batch["node"].to_numpy()), np.ones(len(batch))]
            )
            cooccurrences += bits.T @ bits
        yield pa.record_batch(
            {"cell": np.arange(cooccurrences.size), "together": cooccurrences.ravel()}
        )

    partial_counts_df = fingerprints.select("node").mapInArrow(
        count_cooccurrences, "cell bigint, together double"
    )
    cell_counts = (
        partial_counts_df.groupBy("cell")
        .agg(F.sum("together").alias("together"))
        .toArrow()
    )
    cooccurrences = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1))
    cooccurrences.flat[cell_counts["cell"].to_numpy()] = cell_counts[
        "together"
    ].to_numpy()
    num_fingerprints = int(cooccurrences[FINGERPRINT_BITS, FINGERPRINT_BITS])
    moments = cooccurrences / max(num_fingerprints, 1)
    covariances = moments[:FINGERPRINT_BITS, :FINGERPRINT_BITS] - np.outer(
        moments[FINGERPRINT_BITS, :FINGERPRINT_BITS],
        moments[FINGERPRINT_BITS, :FINGERPRINT_BITS],
    )
    stddevs = np.sqrt(np.maximum(np.diag(covariances), 1e-12))
    return num_fingerprints, covariances / np.outer(stddevs, stddevs)


def _compute_part_stats(
    fingerprints: DataFrame, bit_groups: list[list[int]], num_fingerprints: int
) -> list[FingerprintPart]:
    """Compute bucket sizes for each part, retaining at most the ``MAX_TRACKED_BUCKETS`` largest hot buckets overall."""
    bucket_keys = F.array(
        *(F.col("node").bitwiseAND(F.lit(bit_mask(bits))) for bits in bit_groups)
    )
    bucket_sizes_df = (
        fingerprints.select(F.posexplode(bucket_keys).alias("part", "key"))
        .groupBy("part", "key")
        .count()
    )
    expected_size = num_fingerprints / 2 ** min(map(len, bit_groups))
    hot_buckets_df = (
        bucket_sizes_df.filter(
            F.col("count") >= MIN_HOT_BUCKET_SIZE * max(expected_size, 1)
        )
        .orderBy(F.desc("count"))
        .limit(MAX_TRACKED_BUCKETS)
    )
    part_indices, keys, sizes = (
        column.to_numpy() for column in hot_buckets_df.toArrow().sort_by("key").columns
    )
    return [
        FingerprintPart(
            bits,
            keys[part_indices == i],
            sizes[part_indices == i],
            num_fingerprints / 2 ** len(bits),
        )
        for i, bits in enumerate(bit_groups)
    ]


def _generate_probes(
    fingerprints: np.ndarray, part_index: int, part: FingerprintPart, radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches pairing each fingerprint with every bucket key exactly ``radius`` bits from its own."""
    flip_masks = part.flips(radius)
    batch_size = max(_PROBES_PER_BATCH // max(len(flip_masks), 1), 1)
    for start in range(0, len(fingerprints), batch_size):
        batch = fingerprints[start : start + batch_size]
        keys = np.bitwise_xor.outer(batch & bit_mask(part.bits), flip_masks).ravel()
        part_indices = np.full(len(keys), part_index, np.int32)
        yield pa.record_batch(
            {"part": part_indices, "key": keys, "node": batch.repeat(len(flip_masks))}
        )
