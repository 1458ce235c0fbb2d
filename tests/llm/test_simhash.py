"""Tests for SimHash fingerprints, Hamming distance search and connected components."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from rentlens.llm import pigeonhole
from rentlens.llm.components import connected_components
from rentlens.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from rentlens.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    reference_connected_components,
    with_conflicting_columns,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64(b" ".join(words[i : i + 3]), 42).intdigest()
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_short_text_is_a_single_shingle_matching_spark_xxhash64(spark):
    assert (
        fingerprint(b" Two\n\tWORDS ")
        == spark.range(1).select(F.xxhash64(F.lit("two words"))).first()[0]
    )
    assert fingerprint(b" ") == 0


@pytest.fixture(scope="module")
def corpus():
    near_duplicates = [
        (n, f"{random_text(n % 3, 900)} {random_text(n, n // 6)}") for n in range(60)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        (None, "ONE"),
        (7, "a second text of id seven"),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    groups = reference_connected_components(range(len(rows)), edges)
    ids_by_group = {
        group: [rows[n][0] for n in groups if groups[n] == group]
        for group in groups.values()
    }
    min_ids = {
        group: min((doc_id for doc_id in ids if doc_id is not None), default=None)
        for group, ids in ids_by_group.items()
    }
    return (
        rows,
        [(rows[n][0], fingerprints[n], min_ids[groups[n]]) for n in groups],
        list(min_ids.values()),
    )


def test_groups_match_brute_force(spark, corpus):
    rows, expected, _ = corpus
    assert sort_rows(
        near_duplicate_groups(
            with_conflicting_columns(documents(spark, rows))
        ).collect()
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark, corpus, nothing_is_small):
    rows, _, min_ids = corpus
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = [(row.doc_id, row.text) for row in deduplicated_df.collect()]
    assert set(actual) <= set(rows)
    assert sorted((doc_id for doc_id, _ in actual), key=repr) == sorted(
        min_ids, key=repr
    )


@pytest.mark.parametrize(
    ("most", "parts"), [(2, None), (2, 2), (1, None), (3, 6), (0, None)]
)
def test_hamming_search_finds_all_pairs_among_clustered_fingerprints(
    spark, many_partitions, most, parts
):
    rng = random.Random(most)
    center = rng.getrandbits(64)
    values = {
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(1500)
    }
    values = np.array(
        [
            to_signed_int64(value)
            for value in values | {rng.getrandbits(64) for _ in range(200)}
        ]
    )
    df = create_local_df(spark, values[:, None].tolist(), "node bigint").repartition(3)
    is_near = np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= most
    expected = {
        (values[a], values[b])
        for a, b in np.argwhere(is_near & (values[:, None] > values))
    }
    assert (
        set(map(tuple, pigeonhole.find_hamming_pairs(df, most, parts).collect()))
        == expected
    )


def test_allocation_minimizes_total_cost():
    costs = np.random.default_rng(0).random((4, 4, 50)).cumsum(axis=1)
    allocations, totals = pigeonhole.allocate_min_cost(costs)
    candidates = [
        candidate for candidate in product(range(4), repeat=4) if sum(candidate) == 3
    ]
    assert totals == pytest.approx(
        np.min(
            [costs[range(4), candidate].sum(axis=0) for candidate in candidates], axis=0
        )
    )
    assert np.take_along_axis(costs, allocations[:, None], axis=1).sum(
        axis=(0, 1)
    ) == pytest.approx(totals)
    assert set(allocations.sum(axis=0)) == {3}


def test_thresholds_skip_the_part_where_a_fingerprint_has_a_hot_key():
    empty = np.empty(0, np.int64)
    parts = [
        pigeonhole.FingerprintPart(
            list(range(21)), np.array([5]), np.array([1000]), 0.0
        ),
        pigeonhole.FingerprintPart(list(range(21, 42)), empty, empty, 0.0),
        pigeonhole.FingerprintPart(list(range(42, 64)), empty, empty, 0.0),
    ]
    thresholds, _ = pigeonhole.choose_thresholds(np.array([5, 1 << 20]), parts, 2)
    assert thresholds.T.tolist() == [[-1, 1, 0], [0, 0, 0]]


def test_correlated_bits_share_a_part_and_larger_inputs_use_wider_parts():
    correlations = (np.arange(64)[:, None] % 2 == np.arange(64) % 2) * -0.8
    assert pigeonhole.group_bits(correlations, 2) == [
        list(range(0, 64, 2)),
        list(range(1, 64, 2)),
    ]
    assert [
        pigeonhole.choose_part_count(count, 2) for count in (10**5, 10**10)
    ] == [3, 2]


def test_connected_components_merge_across_partitions(spark, nothing_is_small):
    nodes = random.Random(3).sample(range(-500, 500), 260)
    edges = [
        *zip(nodes[:100], nodes[1:101]),
        *((nodes[101], other) for other in nodes[102:250]),
        (nodes[255],) * 2,
    ]
    components_df = connected_components(
        create_local_df(spark, edges * 2, "node bigint, other bigint"),
        links_per_task=100,
    )
    expected = [
        (node, root)
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    ]
    assert sort_rows(components_df.collect()) == sort_rows(expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
