"""Tests for language identification with rank-order n-gram profiles."""

import unicodedata
from collections import Counter

import pytest

from rentlens.llm.language_id import identify_language, learn_profiles
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    random_text,
    with_conflicting_columns,
)

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": ("ka", "sch", "ung", "ei", "ör", "ta"),
    "cc": ("да", "не", "то", "ка", "ый"),
}


def build_ngram_profile(texts, size):
    counts = Counter()
    for text in texts:
        normalized = "".join(
            c.lower()[0] if unicodedata.category(c)[0] in "LM" else " "
            for c in text or ""
        )
        for word, frequency in Counter(normalized.split()).items():
            for length in (1, 2, 3):
                for start in range(len(word) + 3 - length):
                    counts[f" {word} "[start : start + length]] += frequency
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def find_closest_language(text, profiles):
    if not any(map(str.isalpha, text or "")):
        return "und", 0
    doc_profile = build_ngram_profile([text], 40)
    distance, language = min(
        (
            sum(
                abs(ngrams.index(ngram) - rank) if ngram in ngrams else 60
                for rank, ngram in enumerate(doc_profile)
            ),
            language,
        )
        for language, ngrams in profiles.items()
    )
    return language, pytest.approx(1 - distance / (60 * len(doc_profile)))


def test_profiles_and_predictions_match_brute_force(spark):
    train_rows = [
        (n, random_text(n, 50, syllables).title(), lang)
        for lang, syllables in LANGUAGES.items()
        for n in range(20)
    ]
    ignored_rows = [*EDGE_CASE_ROWS, (1, "42", "dd"), (2, None, "aa")]
    profiles = learn_profiles(
        with_conflicting_columns(documents(spark, train_rows + ignored_rows)), 60
    )
    assert profiles == {
        lang: build_ngram_profile([row[1] for row in train_rows if row[2] == lang], 60)
        for lang in LANGUAGES
    }

    test_rows = [
        (n, random_text(n, 12, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for n in range(50, 60)
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*test_rows, *EDGE_CASE_ROWS, (0, "\N{COMBINING ACUTE ACCENT}")]
        )
    )
    predictions = identify_language(docs_df, profiles, 40).collect()
    assert len(predictions) == len(test_rows) + len(EDGE_CASE_ROWS) + 1
    for row in predictions:
        assert (row.lang_pred, row.score) == find_closest_language(row.text, profiles)
        assert row.lang in (None, row.lang_pred)


def test_handles_empty_inputs(spark):
    assert learn_profiles(documents(spark, [])) == {}
    assert identify_language(documents(spark, [(1, "word")]), {}).select(
        "lang_pred", "score"
    ).first() == ("und", 0)
    assert identify_language(documents(spark, []), {"aa": ["a"]}).isEmpty()
