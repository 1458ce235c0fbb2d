"""Tests for detecting and removing benchmark contamination."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from rentlens.llm import decontamination
from rentlens.llm.decontamination import decontaminate, find_contamination
from rentlens.llm.texts import split_words
from rentlens.operators.frames import create_local_df
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
)

QUESTION = random_text(1, 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION.upper()),
    (9, "said TWICE"),
    (3, "ÉTÉ"),
    (4, None),
    (5, "?!"),
    (None, "without an id"),
    (6, random_text(2, 13)),
    (6, random_text(2, 13)),
    (7, random_text(3, 12)),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_local_df(spark, items, "item_id bigint, text string")


def brute_force_contamination(text):
    def tokenize(value):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (value or "").encode().lower())

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item)) for item_id, item in BENCHMARK_ITEMS if tokenize(item)
    ):
        size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 250])
def test_contamination_matches_brute_force_for_any_block_size(spark, block_bytes):
    rng, rows = random.Random(0), list(EDGE_CASE_ROWS)
    for doc_id in range(60):
        item = rng.choice([QUESTION, random_text(2, 13), random_text(3, 12)])
        passage = item.split()[rng.randrange(2) : rng.randrange(11, 31)]
        rows.append(
            (
                doc_id,
                f"{random_text(doc_id + 9, rng.randrange(400))} {rng.choice([' ', ', ', '-']).join(passage)}",
            )
        )
    result_df = find_contamination(
        with_conflicting_columns(documents(spark, rows)),
        benchmark(spark),
        block_bytes=block_bytes,
    )
    result_df = result_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in rows
    )


def test_drops_documents_at_five_percent_overlap(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [(n, f"{random_text(2, 13)} {'filler ' * n}") for n in (247, 248)]
            + [(0, None)],
        )
    )
    clean_df = decontaminate(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df.collect()) == sort_rows(
        docs_df.filter("doc_id != 247").collect()
    )


def test_removes_spans_by_character_offset(spark):
    rows = [
        (1, f"😀 Größe: {QUESTION}! Then, Said -- twice; end"),
        (2, "Clean."),
        (3, None),
        (4, "said twice"),
    ]
    clean_df = decontaminate(
        with_conflicting_columns(documents(spark, rows)),
        benchmark(spark),
        remove="spans",
    )
    texts = dict(clean_df.select("doc_id", "text").collect())
    assert texts == {1: "😀 Größe: ! Then, ; end", 2: "Clean.", 3: None, 4: ""}


def test_ignores_cross_document_windows_and_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "_place_factors",
        lambda seed, window: np.ones(window, np.uint64),
    )
    window_index = decontamination._index_windows(
        pa.array(["1"]), pa.array(["a b c"]), 13
    )
    is_hit, _, _ = decontamination._find_window_matches(
        split_words(pa.array(["c b a", "a b", "c", "a b c"])), window_index
    )
    assert is_hit.tolist() == [False] * 6 + [True] * 3


def test_handles_empty_inputs_and_avoids_shuffle(spark):
    docs_df = create_local_df(spark, [(1, QUESTION)], "doc_id bigint, text string")
    assert decontaminate(docs_df, benchmark(spark, [])).count() == 1
    assert decontaminate(docs_df.limit(0), benchmark(spark)).isEmpty()
    plan = get_physical_plan(decontaminate(docs_df, benchmark(spark)))
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1
