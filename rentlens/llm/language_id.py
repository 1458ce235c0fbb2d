"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the most frequent character n-grams of length one to three, extracted from lowercased alphabetic words
padded with a space on each side. Frequency ties are broken by length and then by code point. The distance from a
document to a language is the out-of-place measure: the sum of the n-grams' rank differences between the two profiles.
"""

import unicodedata
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.texts import (
    annotate,
    clean_text,
    to_code_points,
    lookup_sorted,
    slice_batches,
    ranges,
)
from rentlens.operators.frames import aggregate
from rentlens.operators.ranking import top_per_group

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
MAX_PROFILE_ENTRIES = 2_000_000
_CODE_POINT_BITS = 21
_SPACE = ord(" ")


def learn_profiles(
    labeled_df: DataFrame, profile_size: int = LANGUAGE_PROFILE_SIZE
) -> dict[str, list[str]]:
    """Return the ``profile_size`` most frequent n-grams for each ``lang``, counted across all of its texts.

    Rows with a null language are ignored, and a language whose texts contain no letters gets no profile.
    """

    def count_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                ngrams, counts = _count_ngrams(
                    np.concatenate(_normalized_code_points(texts))
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    texts_df = labeled_df.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), clean_text()
    )
    partial_counts_df = texts_df.mapInArrow(
        count_by_language, "lang string, gram bigint, count bigint"
    )
    counts_df = aggregate(partial_counts_df, ["lang", "gram"], count="sum(count)")
    entries = (
        top_per_group(counts_df, ["lang"], ["count DESC", "gram"], profile_size)
        .limit(MAX_PROFILE_ENTRIES + 1)
        .toArrow()
    )
    if len(entries) > MAX_PROFILE_ENTRIES:
        raise ValueError(
            f"The profiles have more than {MAX_PROFILE_ENTRIES} entries: too many languages."
        )
    profiles: dict[str, list[str]] = {}
    entries = entries.sort_by("rank")
    for language, ngram in zip(
        entries["lang"].to_pylist(), entries["gram"].to_pylist()
    ):
        profiles.setdefault(language, []).append(_decode_ngram(ngram))
    return profiles


def identify_language(
    docs: DataFrame,
    profiles: Mapping[str, Sequence[str]],
    doc_profile_size: int = DOCUMENT_PROFILE_SIZE,
) -> DataFrame:
    """Add ``lang_pred``, the nearest language, and ``score``, from 1 (zero distance) to 0 (maximum distance).

    An n-gram missing from a language's profile incurs a penalty equal to the largest profile size. Ties go to the
    language that sorts first. If there are no profiles, or the text is null or has no letters, the result is ``und``
    with a score of 0.
    """
    languages = sorted(profiles)
    entries = sorted(
        (_encode_ngram(ngram), language_id, rank)
        for language_id, language in enumerate(languages)
        for rank, ngram in enumerate(profiles[language])
    )
    penalty = max([doc_profile_size, *map(len, profiles.values())])
    broadcast_entries = docs.sparkSession.sparkContext.broadcast(
        np.array(entries, np.int64).reshape(-1, 3).T.copy()
    )

    def predict_languages(text_batches: Iterator[pa.Array]) -> Iterator[dict]:
        ngrams, language_ids, ranks = broadcast_entries.value
        known_ngrams, group_starts, group_sizes = np.unique(
            ngrams, return_index=True, return_counts=True
        )

        def find_nearest_language(code_points: np.ndarray) -> tuple[str, float]:
            doc_ngrams, counts = _count_ngrams(code_points)
            doc_profile = doc_ngrams[
                np.argsort(-counts, kind="stable")[:doc_profile_size]
            ]
            is_known, positions = lookup_sorted(known_ngrams, doc_profile)
            matches = ranges(group_starts[positions], group_sizes[positions])
            rank_diffs = np.abs(
                ranks[matches]
                - np.repeat(np.flatnonzero(is_known), group_sizes[positions])
            )
            similarities = np.bincount(
                language_ids[matches], penalty - rank_diffs, len(languages)
            )
            return languages[similarities.argmax()], similarities.max() / (
                penalty * max(len(doc_profile), 1)
            )

        for texts in text_batches:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_pylist()
            predictions = [
                (
                    find_nearest_language(code_points)
                    if has_letter and languages
                    else (UNDETERMINED, 0.0)
                )
                for code_points, has_letter in zip(
                    _normalized_code_points(texts), has_letters
                )
            ]
            yield dict(zip(("lang_pred", "score"), map(list, zip(*predictions))))

    return annotate(docs, predict_languages, "lang_pred string, score double")


def _normalized_code_points(texts: pa.Array) -> list[np.ndarray]:
    """Return each text as lowercased, space-padded code points, with all but letters and combining marks as spaces."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = to_code_points("".join(padded))
    translation_table = np.zeros(code_points.max() + 1, np.uint32)
    translation_table[code_points] = _SPACE
    for code_point in np.flatnonzero(translation_table):
        if unicodedata.category(chr(code_point))[0] in "LM":
            translation_table[code_point] = ord(chr(code_point).lower()[0])
    return np.split(
        translation_table[code_points], np.cumsum([len(text) for text in padded])[:-1]
    )


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct integer-encoded n-grams in ascending order and their counts. N-grams never span words."""
    unigrams = code_points.astype(np.int64)
    is_letter = code_points != _SPACE
    bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
    ngrams = [
        unigrams[is_letter],
        bigrams[is_letter[:-1] | is_letter[1:]],
        trigrams[is_letter[1:-1]],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(character) << _CODE_POINT_BITS * position
        for position, character in enumerate(reversed(ngram))
    )


def _decode_ngram(encoded: int) -> str:
    prefix, last_code_point = divmod(encoded, 1 << _CODE_POINT_BITS)
    return (_decode_ngram(prefix) if prefix else "") + chr(last_code_point)
