"""Tests for the string kernel and the toxicity model. The insulting sentences are synthetic test data."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rentlens.llm import string_kernel, toxicity
from rentlens.llm.toxicity import (
    TrainingSettings,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from rentlens.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
)

INSULTS = ("idiot", "stupid", "worthless", "pathetic")
WORDS = ["idiot", "idiiot", "riot", "banana", "bandana", "a", "", "été"]


def make_sentence(seed, phrase):
    return f"{random_text(seed, 6)} {phrase} {random_text(seed + 1000, 5)}."


def subsequences(word):
    weights = Counter()
    for length in string_kernel.SUBSEQUENCE_LENGTHS:
        for indices in combinations(range(len(word) + 2), length):
            if (
                skipped := indices[-1] - indices[0] + 1 - length
            ) <= string_kernel.MAX_SKIPPED_CHARS:
                weights["".join(f" {word} "[i] for i in indices)] += (
                    string_kernel.DECAY**skipped
                )
    return {
        subseq: weight / math.hypot(*weights.values())
        for subseq, weight in weights.items()
    }


def test_kernel_computes_gap_weighted_common_subsequences():
    vectors = list(map(subsequences, WORDS))
    expected = [
        [
            sum(weight * b.get(subseq, 0) for subseq, weight in a.items())
            for b in vectors
        ]
        for a in vectors
    ]
    assert string_kernel.kernel_matrix(WORDS, WORDS) == pytest.approx(
        np.array(expected)
    )


def test_svm_is_exact_when_all_examples_are_landmarks():
    words = [word for word in WORDS if word]
    labels = np.array([1.0, 1, -1, -1, -1, -1, -1])
    svm = string_kernel.fit_svm(words, labels, np.full(len(words), 3.0), words)
    margins = svm.decision_function()(pa.array(words)).to_numpy()
    assert margins == pytest.approx(
        string_kernel.kernel_matrix(words, words) @ svm.coefficients + svm.bias,
        abs=1e-5,
    )
    assert svm.coefficients == pytest.approx(
        2 * 3.0 * labels * np.maximum(1 - labels * margins, 0), abs=1e-3
    )


def test_joins_spaced_letters_and_splits_long_words_at_character_boundaries():
    words = toxicity._split_raw_words(pa.array(["a b", "c d e", "", "你" * 30]))
    assert words.values.to_pylist() == ["a", "b", "cde", "你" * 21, "你" * 9]
    assert words.bounds.tolist() == [0, 2, 3, 3, 5]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, make_sentence(n, "studio riot path" if n % 5 else rng.choice(INSULTS)))
        for n in range(600)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (-5, 1),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*rows, (-5, None)]))
    return train_toxicity_model(
        docs_df,
        create_local_df(spark, labels, "doc_id bigint, toxic int"),
        TrainingSettings(100, 400, 128, 1),
    )


def test_flags_obfuscated_insults_but_not_similar_benign_words(spark, model):
    toxic = [
        "IDIOT!",
        "idiiot",
        "id-iot",
        "i.d.i.o.t",
        "s t u p i d",
        "stuupid",
        "worthxless",
        "pathetc",
    ]
    toxic.append("idi\N{ZERO WIDTH SPACE}ot")
    benign = ["studio", "riot", "path", "a b"]
    docs_df = documents(
        spark,
        [(n, make_sentence(n + 700, word)) for n, word in enumerate(toxic + benign)],
    )
    predictions = [
        row.predicted
        for row in score_toxicity(docs_df, model).orderBy("doc_id").collect()
    ]
    assert dict(zip(toxic + benign, predictions)) == dict.fromkeys(
        toxic, 1
    ) | dict.fromkeys(benign, 0)


def test_edge_case_rows_are_scored_without_truncation_and_keep_their_columns(
    spark, model
):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_ROWS, (0, random_text(0, 50_000) + " stupid idiot" * 200)],
        )
    )
    scores = score_toxicity(docs_df, model).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.doc_id == 0) for row in scores
    )
    assert sort_rows(drop_toxic(docs_df, model).collect()) == sort_rows(
        docs_df.filter("NOT doc_id <=> 0").collect()
    )
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_predicts_non_toxic_when_training_labels_lack_a_class(spark, labels):
    docs_df = documents(spark, [(1, "idiot"), (2, "you idiot")])
    fallback_model = train_toxicity_model(
        docs_df, create_local_df(spark, labels, "doc_id bigint, toxic int")
    )
    assert [
        row.score < 0.5 for row in score_toxicity(docs_df, fallback_model).collect()
    ] == [True, True]
