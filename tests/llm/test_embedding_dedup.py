"""Tests for embedding-based near-duplicate detection."""

import math

import numpy as np
import pytest

from rentlens.llm.embedding_dedup import (
    PrincipalAxes,
    embedding_groups,
    find_similar_pairs,
    make_tile,
)
from rentlens.operators.frames import create_local_df
from tests.llm.corpora import (
    sort_rows,
    reference_connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(count: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(dim)
    centers = rng.normal(size=(count // 8, dim)) * np.linspace(2, 0.2, dim)
    vectors = centers[rng.integers(len(centers), size=count)] + 0.42 * rng.normal(
        size=(count, dim)
    )
    vectors[: count // 3] = vectors[0] + (np.arange(count // 3) % 2)[
        :, None
    ] * rng.normal(0, 0.1, (count // 3, dim))
    return vectors


def pairwise_cosine_similarity(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms)


@pytest.mark.parametrize(
    ("width", "threshold", "block_rows"), [(32, 0.9, 600), (3, 0.999, 100)]
)
def test_groups_match_brute_force(spark, many_partitions, width, threshold, block_rows):
    vectors = make_clustered_vectors(1500, width)
    adjacency = (pairwise_cosine_similarity(vectors) >= threshold) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    result_df = embedding_groups(
        create_local_df(spark, enumerate(vectors.tolist()), SCHEMA),
        threshold,
        block_rows,
    )
    assert sorted(result_df.collect()) == [
        (n, adjacency[n].sum(), root, n == root) for n, root in roots.items()
    ]


def test_prunes_dissimilar_pairs_before_full_vector_comparison():
    vectors = np.random.default_rng(0).normal(size=(400, 64))
    axes = PrincipalAxes(np.eye(64), np.full(64, 1 / 64))
    indices = np.arange(200)
    left, right = (
        make_tile(indices, indices, half, axes, 0.9)._replace(vectors=None)
        for half in np.split(vectors, 2)
    )
    assert [len(side) for side in find_similar_pairs(left, right, 0.9)] == [0, 0]


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [0.0, -0.0]),
        (4, [0.0, 0.0]),
        (5, [1.0, None]),
        (6, [1.0, math.nan]),
        (7, [math.inf, 1.0]),
        (8, [1e300, 2e300]),
        (9, [1e-300, 2e-300]),
        (None, [1.0, 2.0]),
        (10, [-1.0, 0.5]),
        (10, [-1.0, 0.5]),
        (11, [1.0, 2.0, 0.0]),
        (12, [1.0, 2.0, 0.1]),
        (13, [3.0]),
        (None, None),
    ]
    expected = [
        *((n, 0, n, True) for n in (1, 2, 3, 4, 5, 6, 7, 13)),
        (8, 2, 8, True),
        (9, 2, 8, False),
        (None, 2, 8, False),
        (10, 1, 10, True),
        (10, 1, 10, True),
        (11, 1, 11, True),
        (12, 1, 11, False),
        (None, 0, None, False),
    ]
    assert sort_rows(
        embedding_groups(
            with_conflicting_columns(create_local_df(spark, rows, SCHEMA))
        ).collect()
    ) == sort_rows(expected)


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0, 0, 0]), (2, [9.0, 3, 3, 1]), (3, [9.0, -3, -3, -1.000001])]
    result_df = embedding_groups(create_local_df(spark, rows, SCHEMA))
    assert sorted(result_df.collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(create_local_df(spark, [], SCHEMA)).isEmpty()
