"""Tests for the Kneser-Ney language model and the quality filter. The low-quality texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rentlens.llm.bloom import build_filter, might_contain
from rentlens.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    MAX_VOCABULARY_SIZE,
    train_language_model,
    with_perplexity,
)
from rentlens.llm.quality import drop_low_quality, rate_quality
from rentlens.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
)

TRUSTED_TEXTS = [
    random_text(number, 30 + number).capitalize() + "." for number in range(80)
] + ["", "In 1999, A.B.C."]
WORDS, SHAPES = 120, 2


def get_word_shape(word):
    char_classes = re.sub(
        r"[0-9]", "0", re.sub(r"[A-Z]", "A", re.sub(r"[a-z]|[^\x00-\x7f]", "a", word))
    )
    return "shape", re.sub(r"(.)\1+", r"\1", char_classes)


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney, following the recursive definition."""

    def __init__(self, texts, order, min_count=1):
        word_counts = Counter(word for text in texts for word in text.split())
        self.order = order
        self.words = {word for word, count in word_counts.items() if count >= min_count}
        shape_counts = Counter(
            get_word_shape(word)
            for word in word_counts.elements()
            if word not in self.words
        )
        self.shapes = set(
            sorted(shape_counts, key=lambda shape: (-shape_counts[shape], shape))[
                :SHAPES
            ]
        )
        self.spellings = Counter(
            self.token(word) for word in word_counts if word not in self.words
        )
        self.spellings[("rare",)] = len(word_counts)
        self.totals = Counter()
        self.freed = Counter()
        self.masses = Counter()
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        occurrences = Counter(
            ngram[offset:] for ngram in counts.elements() for offset in range(order)
        )
        for length in range(order, 0, -1):
            count_freqs = Counter(counts.values())
            ratio = count_freqs[1] / max(count_freqs[1] + 2 * count_freqs[2], 1)
            estimates = [
                (
                    k - (k + 1) * ratio * count_freqs[k + 1] / count_freqs[k]
                    if count_freqs[k] * count_freqs[k + 1]
                    else 0
                )
                for k in (1, 2, 3)
            ]
            self.discounts[length] = (
                0,
                *(estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS),
            )
            for ngram, count in counts.items():
                discount = (
                    self.discounts[length][min(count, 3)]
                    if occurrences[ngram] >= min_count
                    else count
                )
                self.masses[ngram] = count - discount
                self.freed[ngram[:-1]] += discount
                self.totals[ngram[:-1]] += count
            counts = Counter(ngram[1:] for ngram in counts)

    def token(self, word):
        return (
            word
            if word in self.words
            else (
                get_word_shape(word)
                if get_word_shape(word) in self.shapes
                else ("rare",)
            )
        )

    def grams(self, text):
        words = [word.decode() for word in (text or "").encode().split()]
        word_tokens = [
            ("rare",) if words[max(i - 2, 0) : i] == [w, w] else self.token(w)
            for i, w in enumerate(words)
        ]
        tokens = [("begin",)] * (self.order - 1) + [*word_tokens, ("end",)]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + len(self.shapes) + 2)
        backoff_prob = self.probability(ngram[1:])
        total = self.totals[ngram[:-1]]
        return (
            (self.masses[ngram] + self.freed[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def perplexity(self, text):
        counts = Counter(self.grams(text))
        log_prob = sum(
            n * math.log(self.probability(ngram) / (self.spellings[ngram[-1]] + 1))
            for ngram, n in counts.items()
        )
        return math.exp(-log_prob / counts.total())


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, enumerate(TRUSTED_TEXTS)), 3, WORDS, SHAPES, min_count=1
    )


@pytest.mark.parametrize("common_grams", [0, 300, 10**6])
def test_perplexity_matches_reference_for_any_broadcast_size(
    spark, model, nothing_is_small, common_grams
):
    reference = ReferenceKneserNeyModel(TRUSTED_TEXTS, 3)
    tokens = [*reference.words, *reference.shapes, ("rare",), ("end",)]
    assert sum(
        reference.probability(("ka", "lo", token)) for token in tokens
    ) == pytest.approx(1)
    assert reference.discounts[3][1:] != FALLBACK_DISCOUNTS
    rows = [
        *EDGE_CASE_ROWS,
        (1, TRUSTED_TEXTS[5]),
        (2, "ka " * 9),
        *((n, random_text(n, 25)) for n in range(200, 220)),
    ]
    actual = with_perplexity(
        documents(spark, rows).selectExpr("text AS copy", "text"), model, common_grams
    ).collect()
    assert Counter(row.copy for row in actual) == Counter(text for _, text in rows)
    for row in actual:
        assert row.perplexity == pytest.approx(reference.perplexity(row.copy), rel=1e-5)


@pytest.mark.parametrize(
    ("order", "words", "min_count"),
    [(2, MAX_VOCABULARY_SIZE, 2), (3, MAX_VOCABULARY_SIZE, 3), (4, WORDS, 2)],
)
def test_rare_ngrams_are_counted_despite_per_shard_pruning(
    spark, monkeypatch, order, words, min_count
):
    monkeypatch.setattr("rentlens.llm.gram_counts.TOKENS_PER_SHARD", 1500)
    monkeypatch.setattr("rentlens.llm.gram_counts.FREQUENT_ID_BITS", 4)
    reference = ReferenceKneserNeyModel(TRUSTED_TEXTS, order, min_count)
    context = ("mi", "ka", "lo")[1 - order :]
    tokens = [*reference.words, *reference.shapes, ("rare",), ("end",)]
    assert sum(
        reference.probability((*context, token)) for token in tokens
    ) == pytest.approx(1)
    pruned_model = train_language_model(
        documents(spark, enumerate(TRUSTED_TEXTS)), order, words, SHAPES, min_count
    )
    rows = [*EDGE_CASE_ROWS, *enumerate(TRUSTED_TEXTS)]
    for row in with_perplexity(
        documents(spark, rows).selectExpr("text AS copy", "text"), pruned_model
    ).collect():
        assert row.perplexity == pytest.approx(reference.perplexity(row.copy), rel=1e-5)


def test_supports_words_outside_broadcast_vocabulary_and_ngrams_over_63_bits(spark):
    words = [f"w{number}" for number in range(33_000)]
    training_texts = [
        " ".join(words[start : start + 50]) for start in range(0, len(words), 50)
    ] * 2 + TRUSTED_TEXTS
    model = train_language_model(
        documents(spark, enumerate(training_texts)), 4, WORDS, SHAPES, min_count=2
    )
    reference = ReferenceKneserNeyModel(training_texts, 4, min_count=2)
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*training_texts[::40], " ".join(words[90::-1])]),
    ]
    for row in with_perplexity(
        documents(spark, rows).selectExpr("text AS copy", "text"), model
    ).collect():
        assert row.perplexity == pytest.approx(reference.perplexity(row.copy), rel=1e-5)
    assert (
        len(model.vocabulary.words) <= WORDS
        and 4 * model.vocabulary.coding.id_bits > 63
    )


def test_model_learns_infrequent_words_and_their_order(spark):
    words = sorted(set(random_text(1, 30_000).split()))
    rare_words = [f"zu{word}" for word in words[:300]]
    model = train_language_model(
        documents(spark, enumerate([" ".join(words)] * 5 + [" ".join(rare_words)] * 3))
    )
    assert len(model.vocabulary.words) == len(words) + len(rare_words) > 2000
    texts = [rare_words, rare_words[::-1], [f"xq{word}" for word in rare_words]]
    scored = (
        with_perplexity(documents(spark, enumerate(map(" ".join, texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    fluent, reversed_order, gibberish = (row.perplexity for row in scored)
    assert 100 * fluent < reversed_order < gibberish / 100


def test_bloom_filter_has_no_false_negatives_at_any_size(spark, monkeypatch):
    monkeypatch.setattr("rentlens.llm.bloom.CELLS_PER_FETCH", 2000)
    keys_df = spark.range(-20_000, 20_000, 2)
    keys = np.arange(-20_000, 20_000, 2)
    default_filter = build_filter(keys_df)
    saturated_filter = build_filter(keys_df, most_cells=8)
    assert (
        might_contain(default_filter, keys).all()
        and might_contain(default_filter, keys + 1).mean() < 0.01
    )
    assert might_contain(saturated_filter, keys).all() and len(saturated_filter) == 8
    assert not might_contain(build_filter(keys_df.limit(0)), keys).any()


def test_quantile_threshold_is_per_language_and_keeps_ties(spark, model):
    rows = [
        (n, random_text(n, 20) + " ???" * (n % 20), lang)
        for n, lang in zip(range(300, 340), ["aa", None] * 20)
    ]
    rows += [(n, "all the same", "bb") for n in range(10)]
    ratings = rate_quality(
        documents(spark, rows), make_labels_df(spark, []), 0.75, model
    ).collect()
    assert Counter(row.lang for row in ratings if row.keep) == {
        "aa": 15,
        None: 15,
        "bb": 10,
    }
    for row in ratings:
        assert row.threshold == max(
            other.perplexity
            for other in ratings
            if other.keep and other.lang == row.lang
        )


def test_drops_low_quality_documents_and_preserves_clean_rows_and_columns(spark):
    rng = random.Random(0)
    clean = [(n, random_text(n, 150), "aa") for n in range(1000, 1240)]
    low_quality = [
        (
            n,
            random_text(n, n)
            + rng.choice([" | ", "$$$ "]).join(random_text(n, 80).upper().split()),
            "aa",
        )
        for n in range(60)
    ]
    labels = [(n, int(n >= 1000)) for n, _, _ in (clean + low_quality)[::2]] + [
        (None, 1),
        (1001, None),
        (0, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean, *low_quality, *EDGE_CASE_ROWS])
    )
    retained = drop_low_quality(docs_df, make_labels_df(spark, labels)).collect()
    retained_clean = [row for row in retained if row.doc_id not in range(60)]
    assert sort_rows(retained_clean) == sort_rows(
        row for row in docs_df.collect() if row.doc_id not in range(60)
    )
    assert len(retained) - len(retained_clean) <= 20


def test_empty_input_returns_no_ratings(spark):
    assert rate_quality(documents(spark, []), make_labels_df(spark, [(1, 1)])).isEmpty()
