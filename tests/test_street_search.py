"""Tests for street-level candidate pruning in fuzzy search. All addresses and typos are synthetic."""

import random

import numpy as np

from rentlens.operators import fuzzy
from rentlens.operators.frames import create_local_df


def test_dissimilar_street_is_pruned_with_one_comparison(monkeypatch):
    def spy_most_matched(
        letters, query_indices, *args, original=fuzzy._Letters.most_matched
    ):
        comparison_counts.append(len(query_indices))
        return original(letters, query_indices, *args)

    texts = [f"{number} fraw yauq" for number in range(5000)] + ["12 quay wharf"]
    comparison_counts = []
    monkeypatch.setattr(fuzzy._Letters, "most_matched", spy_most_matched)
    assert fuzzy._TextBlock(texts).best("12 quay warf", 70, 10) == [(5000, 96.0)]
    assert sum(comparison_counts) <= 3


def test_batched_queries_match_brute_force_for_any_digit_pattern(monkeypatch):
    batch_limits = {
        "_QUERIES_AT_ONCE": 7,
        "_STEMS_AT_ONCE": 5,
        "_PAIRS_AT_ONCE": 9,
        "_CONTENDER_BYTES": 99,
    }
    for name, value in batch_limits.items():
        monkeypatch.setattr(fuzzy, name, value)
    rng = random.Random(6)
    lengths = [*range(1, 20), 33, 64, 70]
    alphabets = ("ab 012", "11112", "abc d", "a1İé東\0")
    samples = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.choice(lengths)))
        for _ in range(380)
    ]
    queries = samples[:80]
    texts = list(dict.fromkeys(samples[80:]))
    ranked = [
        sorted(
            (-fuzzy.match_score(query, text), index) for index, text in enumerate(texts)
        )[:5]
        for query in queries
    ]
    for min_scores in (
        np.full(len(queries), 30.0),
        np.array([-top_k[-1][0] for top_k in ranked]),
    ):
        expected = [
            (n, index, -neg_score)
            for n, top_k in enumerate(ranked)
            for neg_score, index in top_k
            if -neg_score >= min_scores[n]
        ]
        assert sorted(
            fuzzy._TextBlock(texts).best_for_each(queries, min_scores, 5)
        ) == sorted(expected)


def test_addresses_are_indexed_by_a_subset_of_rotations(spark):
    addresses = [f"{number} harborview parkway" for number in range(1000, 1200)]
    texts_df = create_local_df(
        spark, enumerate(addresses), "text_id bigint, text string"
    )
    rotations_df = fuzzy._partition_sorted_rotations(
        create_local_df(spark, [["1100 harborveiw"]], "query string"), texts_df, 30, 1
    )
    assert 3 * len(addresses) < rotations_df.count() < sum(map(len, addresses)) / 2
