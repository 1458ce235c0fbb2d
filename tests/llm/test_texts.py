"""Tests for text batch slicing, word splitting and token encoding."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentlens.llm import texts
from rentlens.llm.tokens import DEFAULT_TOKENIZER, Encoder
from tests.llm.corpora import documents, reference_token_ids, tokenizer

FRAGMENTS = (
    *"aZé1 .,!'-\n\tßİΣ你😀\u0301\u030c\x1c\x85\xa0\u2003",
    "'s",
    "'LL",
    "word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
)
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
    min_size=1,
    max_size=5,
)


@settings(database=None, deadline=None, derandomize=True)
@given(TEXTS)
def test_split_words_matches_bytes_split(samples):
    words = texts.split_words(pa.array(["skipped", *samples]).slice(1))
    actual = [
        words.values[start:stop].to_pylist()
        for start, stop in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in samples
    ]


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def named_encoder(request):
    return request.param, Encoder(tokenizer(request.param).to_str(), 7)


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(TEXTS)
def test_encoder_matches_reference_tokenizer(named_encoder, samples):
    name, encode = named_encoder
    ids, offsets = encode(pa.array(samples))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        reference_token_ids(text, 7, name) for text in samples
    ]


def test_slices_are_size_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(texts, "SLICE_BYTES", 10)
    values = ["abcd", "", "efghijk", "x" * 35, "", "yz"]
    slices = [
        batch["text"].to_pylist()
        for batch in texts.slice_batches([pa.record_batch({"text": values})])
    ]
    assert slices == [["abcd", "", "efghijk"], ["x" * 35], ["", "yz"]]


def test_word_cache_returns_correct_values_when_full(monkeypatch):
    monkeypatch.setattr(texts, "REMEMBERED_WORDS", 2)
    cache_misses = []
    cache = texts.WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or pc.utf8_length(words)
    )
    for words in (["a", "BB", "bb"], ["ccc", "a"], [], ["bb", "ccc"]):
        assert cache(
            pa.array(words, pa.large_string()), pc.utf8_lower
        ).to_pylist() == list(map(len, words))
    assert cache_misses == ["a", "bb", "ccc", "ccc"]


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic input with deliberately invalid UTF-8.
    invalid_df = documents(spark, [(1, "")]).selectExpr("string(X'61FF62') AS text")
    assert invalid_df.select(texts.clean_text()).first().text == "a�b"
