"""Tests for address normalization, lookup and fuzzy search. All addresses and typos are synthetic."""

import random
from collections import Counter
from difflib import SequenceMatcher

import pytest

from rentlens.functions.address import normalize_address
from rentlens.operators import fuzzy
from rentlens.operators.frames import create_local_df, project
from rentlens.plans.search import (
    address_lookup,
    address_suggestions,
    fuzzy_address_search,
)
from rentlens.serving.search import look_up_addresses, search_addresses
from tests.helpers import column, make_input_df, to_pandas


def reference_match_score(query, text):
    ratio = SequenceMatcher(None, query, text, autojunk=False).ratio() + 0.2 * (
        query in text
    )
    return round(100 * min(ratio, 1) + 1e-9, 1)


def make_searches_df(spark, queries):
    return make_input_df(
        spark, "address_searches", [{"query_text": query} for query in queries]
    )


def make_records_df(spark, addresses):
    return make_input_df(
        spark,
        "property_records",
        [{"property_address": address} for address in addresses],
    )


def test_normalization(spark):
    cases = {
        "  12  MAIN Street\t": "12 main st",
        "1 Northeast Road": "1 neast rd",
        "West\tLane": "west lane",
        "É": "é",
        None: "",
    }
    normalized_df = project(
        make_searches_df(spark, cases),
        "search_id",
        text=normalize_address("query_text"),
    )
    assert column(normalized_df, "text") == list(cases.values())


def test_exact_matches_take_precedence_over_normalized_matches(spark):
    records_df = make_records_df(
        spark, ["1 ELM STREET", "1 Elm St", "1 Elm St", "", None]
    )
    result_df = look_up_addresses(
        make_searches_df(spark, ["1 Elm St", "1 elm street", "", None, "2 Elm St"]),
        records_df,
    )
    assert column(result_df, "match_kind") == [
        "exact",
        "normalized",
        "none",
        "none",
        "none",
    ]
    assert column(result_df, "matches") == [2, 3, 0, 0, 0]
    assert column(result_df, "property_id") == [2, 1, None, None, None]


def test_scores_match_difflib_reference():
    rng = random.Random(4)
    for _ in range(2000):
        query, text = (
            "".join(rng.choices("abc 1é", k=rng.randint(1, 25))) for _ in range(2)
        )
        assert fuzzy.match_score(query, text) == reference_match_score(query, text)


def test_search_has_high_recall_for_strong_matches(spark, data_dir, tables):
    queries = dict(
        project(
            tables["address_searches"],
            "search_id",
            text=normalize_address("query_text"),
        ).collect()
    )
    texts = dict(
        project(
            tables["property_records"],
            "property_id",
            text=normalize_address("property_address"),
        ).collect()
    )
    result = to_pandas(fuzzy_address_search(spark, data_dir), "search_id", "rank")
    assert all(
        hit.score
        == reference_match_score(queries[hit.search_id], texts[hit.property_id])
        >= 30
        for hit in result.itertuples()
    )
    assert result.equals(
        result.sort_values(
            ["search_id", "score", "property_id"], ascending=[True, False, True]
        )
    )
    expected = Counter(
        (search_id, score)
        for search_id, query in queries.items()
        if len(query) > 1
        for score in sorted(
            fuzzy.match_score(query, text)
            for text in texts.values()
            if len(text) > len(query) / 2
        )[-10:]
        if score >= 80
    )
    actual = Counter(zip(result["search_id"], result["score"], strict=True))
    assert (expected & actual).total() >= 0.93 * expected.total()


@pytest.mark.parametrize("houses", [100, 101, 3000])
@pytest.mark.parametrize("street", ["oak st", "harborview rd"])
def test_search_finds_best_house_numbers_for_any_street_size(spark, street, houses):
    rng = random.Random(11)
    addresses = [
        f"{number} {street}" for number in rng.sample(range(1, 99_999), houses)
    ]
    spellings = (
        street,
        street[:-5] + street[-4] + street[-5] + street[-3:],
        street[:2] + street[3:],
    )
    queries = (
        addresses[:15]
        + [f"{rng.randrange(1, 99_999)} {spellings[n % 3]}" for n in range(45)]
        + [street]
    )
    result = to_pandas(
        search_addresses(
            make_searches_df(spark, queries), make_records_df(spark, addresses)
        )
    )
    assert (
        result.query("search_id == property_id <= 15")["score"].tolist() == [100] * 15
    )
    expected = Counter(
        (search_id, score)
        for search_id, query in enumerate(queries, 1)
        for score in sorted(fuzzy.match_score(query, address) for address in addresses)[
            -10:
        ]
    )
    assert (
        expected & Counter(zip(result["search_id"], result["score"], strict=True))
    ).total() >= 0.95 * expected.total()


def test_candidate_pairs_scale_with_query_count_and_matches_ignore_partitioning(
    spark, monkeypatch
):
    def make_inputs(num_queries):
        numbers = random.Random(num_queries).sample(range(99_999), 11 * num_queries)
        queries_df = create_local_df(
            spark, [[f"{n} oak st"] for n in numbers[:num_queries]], "query string"
        )
        return queries_df, create_local_df(
            spark,
            [(f"{n} oak st", n) for n in numbers[num_queries:]],
            "text string, text_id bigint",
        )

    def spy_score_bounds(queries, texts, neighbors, original=fuzzy._score_bounds):
        pair_count.add(neighbors.size)
        return original(queries, texts, neighbors)

    pair_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(fuzzy, "_score_bounds", spy_score_bounds)
    baseline_matches = sorted(
        fuzzy.find_best_matches(*make_inputs(40), 10, 30, reach=8).collect()
    )
    baseline_pairs = pair_count.value
    fuzzy.find_best_matches(*make_inputs(400), 10, 30, reach=8).collect()
    assert pair_count.value - baseline_pairs == pytest.approx(
        10 * baseline_pairs, rel=0.05
    )
    monkeypatch.setattr(fuzzy, "MOST_TASK_ROTATIONS", 300)
    assert (
        sorted(fuzzy.find_best_matches(*make_inputs(40), 10, 30, reach=8).collect())
        == baseline_matches
    )


@pytest.mark.parametrize("reach", [1, fuzzy.DEFAULT_WINDOW_SIZE])
def test_matches_equal_brute_force_for_any_window_size(spark, monkeypatch, reach):
    monkeypatch.setattr(fuzzy, "MOST_CELL_TEXTS", 200)
    monkeypatch.setattr(fuzzy, "MOST_CELL_QUERIES", 25)
    rng = random.Random(5)
    lengths = [*range(1, 25), 64, 65, 90]
    samples = [
        "".join(rng.choices("abci 1é\0東", k=rng.choice(lengths))) for _ in range(640)
    ]
    queries = {*samples[:40], "a" * 300, "zzz"}
    texts = list(dict.fromkeys([*samples[40:], "a" * 280]))
    expected = [
        (query, texts[text_id], text_id, -neg_score)
        for query in queries
        for neg_score, text_id in sorted(
            (-reference_match_score(query, text), text_id)
            for text_id, text in enumerate(texts)
        )[:10]
        if -neg_score >= 30
    ]
    queries_df = create_local_df(spark, [[query] for query in queries], "query string")
    texts_df = create_local_df(spark, enumerate(texts), "text_id bigint, text string")
    assert sorted(
        map(
            tuple,
            fuzzy.find_best_matches(queries_df, texts_df, 10, 30, reach).collect(),
        )
    ) == sorted(expected)


def test_matches_equal_brute_force_on_250_000_addresses(spark):
    rng = random.Random(8)
    streets = [
        f"{a}{b} {c}"
        for a in ("oak", "elm", "ash", "fir", "yew")
        for b in ("by", "ton")
        for c in ("st", "rd")
    ]
    texts = [
        f"{number} {street}"
        for street in streets
        for number in rng.sample(range(1, 99_999), 12_500)
    ]
    queries = ["48213 oakbx st", "9175 emlton rd", "60342xfirby"]
    queries_df = create_local_df(spark, [[query] for query in queries], "query string")
    texts_df = create_local_df(spark, enumerate(texts), "text_id bigint, text string")
    matches = fuzzy.find_best_matches(queries_df, texts_df, 10, 30).collect()
    for query in queries:
        expected = sorted(
            (-fuzzy.match_score(query, text), text_id)
            for text_id, text in enumerate(texts)
        )[:10]
        assert (
            sorted((-hit.score, hit.text_id) for hit in matches if hit.query == query)
            == expected
        )


def test_suggestions_have_high_recall_for_weak_matches(
    spark, data_dir, tables, records
):
    unresolved = (
        address_lookup(spark, data_dir)
        .where("match_kind = 'none' AND length(normalized_query) > 1")
        .collect()
    )
    texts = column(
        project(tables["property_records"], text=normalize_address("property_address")),
        "text",
    )
    result = to_pandas(address_suggestions(spark, data_dir))
    assert set(result["search_id"]) <= {row.search_id for row in unresolved}
    assert (
        result["year_built"].tolist()
        == records.year_built.fillna(0)[result["property_id"]].tolist()
    )
    top_scores = {
        row.search_id: sorted(
            fuzzy.match_score(row.normalized_query, text) for text in texts
        )[-10:]
        for row in unresolved
        if len(row.normalized_query) < 200
    }
    actual = Counter(zip(result["search_id"], result["score"], strict=True))
    for score_limit in (101, 80):
        expected = Counter(
            (search_id, s)
            for search_id, scores in top_scores.items()
            if scores[-1] < score_limit
            for s in scores
            if s >= 30
        )
        assert (expected & actual).total() >= 0.9 * expected.total() > 0


def test_search_handles_long_strings_and_empty_tables(spark):
    long_address = "Unit 7, " + "the long and winding estate, " * 8
    searches_df = make_searches_df(spark, [long_address[2:], "x" * 5000])
    records_df = make_records_df(spark, [long_address, "x st"])
    assert [
        (row.search_id, row.score)
        for row in search_addresses(searches_df, records_df).collect()
    ] == [(1, 100)]
    assert search_addresses(searches_df, records_df.limit(0)).isEmpty()
    assert search_addresses(searches_df.limit(0), records_df).isEmpty()


def test_search_handles_dense_streets_and_duplicate_addresses(spark):
    records_df = make_records_df(
        spark,
        ["7 Quay Wharf"] * 30
        + [f"{number} Harborview Rd" for number in range(100, 400)]
        + ["", None],
    )
    result = to_pandas(
        search_addresses(
            make_searches_df(spark, ["7 quay warf", "250 Harborveiw Road", "7", " \t"]),
            records_df,
        ),
        "rank",
    )
    assert set(result["search_id"]) == {1, 2}
    assert result[result["search_id"] == 1]["property_id"].tolist() == list(
        range(1, 11)
    )
    assert result[result["search_id"] == 2]["property_id"].iloc[0] == 181


def test_texts_with_low_character_overlap_are_pruned_before_computing_score_bounds(
    monkeypatch,
):
    def spy_highest_scores(matched, *sizes, original=fuzzy._highest_scores):
        candidate_counts.append(len(matched))
        return original(matched, *sizes)

    texts = [f"{number} elm road" for number in range(5000)] + [
        "12 quay wharf",
        "12 quay wharves",
    ]
    candidate_counts = []
    monkeypatch.setattr(fuzzy, "_highest_scores", spy_highest_scores)
    matches = fuzzy._TextBlock(texts).best("12 quay warf", 70, 10)
    scores = [
        (index, fuzzy.match_score("12 quay warf", text))
        for index, text in enumerate(texts)
    ]
    assert (
        sorted(matches)
        == [(index, score) for index, score in scores if score >= 70]
        != []
    )
    assert sum(candidate_counts) < 100
