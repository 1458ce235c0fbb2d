"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), trained and applied using joins.

The model is a table with one ``weight`` per n-gram, such that a text's log-probability is the sum of the weights
of its n-grams of all orders. Each weight is the n-gram's log-probability gain over backing off, plus the log of the
backoff factor it applies to the next token. Scoring is therefore a single join of n-gram counts with the table.

Both the vocabulary and the table grow with the training corpus. The probability mass of a pruned n-gram goes to its
context's backoff, so the distribution for every context still sums to one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rentlens.functions.sql import literal
from rentlens.llm.bloom import build_filter, might_contain
from rentlens.llm.gram_counts import NgramCounts, count_ngrams
from rentlens.llm.steps import short_lived_shuffles, stored
from rentlens.llm.texts import (
    clean_text,
    lookup_sorted,
    slice_batches,
    temp_column_name,
)
from rentlens.llm.vocabulary import (
    BEGIN,
    END,
    FIRST_SHAPE,
    RARE_SHAPE,
    NgramCodec,
    Vocabulary,
    find_frequency_cutoff,
    ngram_end_positions,
    extract_ngrams,
    build_vocabulary,
    with_unlisted_words,
)
from rentlens.operators.batches import releases_memory, to_numpy
from rentlens.operators.frames import aggregate, derive_columns, project
from rentlens.storage import materialize_as_parquet

# Discounts for counts of 1, 2 and 3 or more, used when the corpus is too small or too repetitive to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
MIN_COUNT = 3
# Broadcast size limits, at 20 bytes per word and 12 per n-gram. Entries beyond these limits are joined instead.
MAX_VOCABULARY_SIZE = 2_000_000
MAX_COMMON_NGRAMS = 2_000_000
_PARTIAL_SCORES_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "log_p": pa.float64(),
        "open_grams": pa.list_(pa.struct({"gram": pa.int64(), "repeats": pa.int64()})),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``weights`` holds each ``gram`` key, its ``weight`` and raw count (``seen`` >= ``min_count``)."""

    order: int
    min_count: int
    vocabulary: Vocabulary
    weights: DataFrame
    unlisted_words: DataFrame


def train_language_model(
    corpus: DataFrame,
    order: int = 3,
    max_words: int = MAX_VOCABULARY_SIZE,
    max_shapes: int = 20,
    min_count: int = MIN_COUNT,
) -> LanguageModel:
    """Train a model on the entire ``text`` column, which is scanned multiple times. Empty input gives a uniform model.

    Words and n-grams that occur fewer than ``min_count`` times are pruned; a value of 1 disables pruning.
    Pruned words are scored by word shape, using up to ``max_shapes`` shapes. Up to ``max_words`` frequent words are
    broadcast and the rest are joined, which affects the query plan but not the perplexities.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    if min_count < 1:
        raise ValueError("min_count must be at least 1")
    texts = corpus.select(clean_text())
    with short_lived_shuffles(corpus.sparkSession):
        vocabulary, unlisted_words = build_vocabulary(
            texts, min_count, max_words, max_shapes
        )
        counts = count_ngrams(
            with_unlisted_words(texts, vocabulary, unlisted_words),
            vocabulary,
            order,
            min_count,
        )
        return LanguageModel(
            order,
            min_count,
            vocabulary,
            _estimate_weights(counts, vocabulary),
            unlisted_words,
        )


def with_perplexity(
    docs: DataFrame, model: LanguageModel, max_common_ngrams: int = MAX_COMMON_NGRAMS
) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` (including the end token) and the per-token ``perplexity``.

    Listed words and up to ``max_common_ngrams`` frequent n-grams would be hot join keys, so they are broadcast and
    scored map-side. Per-document counts of all other n-grams are joined with the model's shards, after a Bloom filter
    drops those known to be absent from the model.
    """
    order = model.order
    sc = docs.sparkSession.sparkContext
    ngram_weights_df = model.weights.where(
        ~F.col("gram").between(0, model.vocabulary.first_unlisted - 1)
    )
    is_common = F.col("seen") > max(
        model.min_count, find_frequency_cutoff(ngram_weights_df, max_common_ngrams)
    )
    common_table = (
        ngram_weights_df.where(is_common)
        .select("gram", "weight")
        .toArrow()
        .sort_by("gram")
    )
    rare_weights_df = ngram_weights_df.where(~is_common).select("gram", "weight")
    broadcast_ngrams = sc.broadcast(
        (
            *map(to_numpy, common_table.columns),
            build_filter(rare_weights_df.select("gram")),
        )
    )
    broadcast_words = sc.broadcast((tuple(model.vocabulary), _unigram_weights(model)))

    @F.arrow_udf(from_arrow_schema(_PARTIAL_SCORES_SCHEMA))
    @releases_memory
    def compute_partial_scores(
        columns: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(*broadcast_words.value[0])
        word_weights = broadcast_words.value[1]
        for batch in slice_batches(
            pa.record_batch(list(pair), ["text", "unlisted"]) for pair in columns
        ):
            token_ids, doc_indices = vocabulary.encode(batch, order)
            end_positions = ngram_end_positions(token_ids)
            target_positions = np.flatnonzero(token_ids != BEGIN)
            positions_by_order = [
                np.flatnonzero(token_ids >= vocabulary.first_unlisted),
                *[end_positions] * (order - 2),
                target_positions,
            ]
            ngram_keys = np.concatenate(
                [
                    vocabulary.coding.keys(extract_ngrams(token_ids, n, positions))
                    for n, positions in enumerate(positions_by_order, 1)
                ]
            )
            common_sums, unresolved_ngrams = _score_common_ngrams(
                ngram_keys,
                doc_indices[np.concatenate(positions_by_order)],
                *broadcast_ngrams.value,
            )
            log_p = (
                np.bincount(
                    doc_indices[end_positions],
                    word_weights.take(token_ids[end_positions], mode="clip"),
                )
                + common_sums
            )
            yield pa.record_batch(
                [np.bincount(doc_indices[target_positions]), log_p, unresolved_ngrams],
                _PARTIAL_SCORES_SCHEMA,
            ).to_struct_array()

    # Pack the pass-through columns into a struct to avoid name collisions. The placeholder keeps it non-empty.
    placeholder_col = temp_column_name("filler")
    input_df = docs.withColumn(placeholder_col, F.lit(True))
    input_df = input_df.select(
        F.struct("*").dropFields("text", "n_tokens", "perplexity").alias("others"),
        "text",
    )
    input_df = with_unlisted_words(input_df, model.vocabulary, model.unlisted_words)
    partial_scores = compute_partial_scores.asNondeterministic()(
        clean_text(), "unlisted"
    )
    partial_df = input_df.select("others", partial_scores.alias("found")).select(
        "others", "found.*"
    )
    partial_df = materialize_as_parquet(
        derive_columns(partial_df, row="monotonically_increasing_id()")
    )
    matches_df = partial_df.selectExpr("row", "inline(open_grams)").join(
        rare_weights_df, "gram"
    )
    scored_df = partial_df.join(
        aggregate(matches_df, ["row"], joined="sum(repeats * double(weight))"),
        "row",
        "left",
    )
    # Round so that identical texts get the same score regardless of floating-point summation order.
    perplexity_expr = (
        "exp(-round((log_p + coalesce(joined, 0)) / n_tokens, 7)) AS perplexity"
    )
    return scored_df.selectExpr("others.*", "n_tokens", perplexity_expr).drop(
        placeholder_col
    )


def _estimate_weights(counts: NgramCounts, vocabulary: Vocabulary) -> DataFrame:
    """Build the weights table, interpolating each order with the one below and unigrams with a uniform distribution."""
    weight_terms, lower_order_df = [], None
    for length, counts_df in enumerate(counts.kept[1:], 1):
        discounts = _estimate_discounts(
            [counts.frequencies[length, count] for count in range(5)]
        )
        ngrams_df = project(
            counts_df.where("count > 0"),
            "gram",
            "seen",
            mass=f"count - {literal(discounts)}[int(least(count, 3)) - 1]",
            context=vocabulary.coding.context("gram"),
            suffix=vocabulary.coding.suffix("gram"),
        )
        contexts_df = stored(
            _backoff_weights(ngrams_df, counts.kept[length - 1]), counts.shards
        )
        if lower_order_df is None:
            ngrams_df = derive_columns(
                ngrams_df, lower=f"1D / {vocabulary.id_count - END}"
            )
        else:
            ngrams_df = ngrams_df.join(
                project(lower_order_df, suffix="gram", lower="probability"), "suffix"
            )
        interpolated_df = project(
            ngrams_df.join(contexts_df.drop("seen"), "context"),
            "gram",
            "seen",
            probability="mass / total + backoff * lower",
            weight="float(ln(probability / (backoff * lower)))",
        )
        lower_order_df = stored(interpolated_df, counts.shards)
        weight_terms += [
            lower_order_df.drop("probability"),
            project(contexts_df, "seen", gram="context", weight="float(ln(backoff))"),
        ]
    weights_df = aggregate(
        reduce(DataFrame.unionByName, weight_terms),
        ["gram"],
        weight="float(sum(weight))",
        seen="max(seen)",
    )
    return stored(_with_ngram_keys(weights_df, vocabulary.coding), counts.shards)


def _with_ngram_keys(df: DataFrame, codec: NgramCodec) -> DataFrame:
    """Replace each packed ``gram`` with its integer key."""

    @F.arrow_udf("bigint")
    def compute_keys(packed: pa.Array) -> pa.Array:
        keys = np.empty(len(packed), np.int64)
        lengths = to_numpy(pc.binary_length(packed)) // codec.id_bytes
        for length in np.unique(lengths).tolist():
            keys[lengths == length] = codec.keys(
                codec.unpack(packed.filter(lengths == length), length)
            )
        return pa.array(keys)

    return df.withColumn("gram", compute_keys("gram"))


def _estimate_discounts(count_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3 or more from the number of n-grams with each count from 0 to 4."""
    if not all(count_of_counts[1:]):
        return FALLBACK_DISCOUNTS
    ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    discounts = tuple(
        k - (k + 1) * ratio * count_of_counts[k + 1] / count_of_counts[k]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _backoff_weights(ngrams_df: DataFrame, lower_order_df: DataFrame) -> DataFrame:
    """Compute each ``context``'s backoff: the fraction of its ``total`` not covered by its n-grams' discounted counts."""
    masses_df = aggregate(ngrams_df, ["context"], mass="sum(mass)")
    contexts_df = masses_df.join(
        project(lower_order_df, "seen", "total", context="gram"), "context"
    )
    return project(contexts_df, "context", "seen", "total", backoff="1 - mass / total")


def _score_common_ngrams(
    ngram_keys: np.ndarray,
    doc_indices: np.ndarray,
    common_keys: np.ndarray,
    common_weights: np.ndarray,
    bloom_filter: np.ndarray,
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each document's summed weights for common n-grams, and its unresolved n-grams with their ``repeats``.

    An n-gram is unresolved, and must be joined later, if it is not in ``common_keys`` but passes the Bloom filter.
    """
    unique_keys, inverse = np.unique(ngram_keys, return_inverse=True)
    is_common, positions = lookup_sorted(common_keys, unique_keys)
    weights = np.zeros(len(unique_keys))
    weights[is_common] = common_weights[positions]
    sums = np.bincount(doc_indices, weights[inverse])
    is_unresolved = (~is_common & might_contain(bloom_filter, unique_keys))[inverse]
    pairs, repeats = np.unique(
        (doc_indices[is_unresolved] << 32) + inverse[is_unresolved], return_counts=True
    )
    pair_doc_indices, pair_key_indices = np.divmod(pairs, 1 << 32)
    unresolved = pa.record_batch(
        {"gram": unique_keys[pair_key_indices], "repeats": repeats}
    ).to_struct_array()
    return sums, pa.ListArray.from_arrays(
        np.searchsorted(pair_doc_indices, np.arange(len(sums) + 1)).astype(np.int32),
        unresolved,
    )


def _unigram_weights(model: LanguageModel) -> np.ndarray:
    """Return each token id's weight plus the log-probability of backing off from the empty context (gram 0).

    The last entry is shared by all unlisted words, whose individual weights are looked up like higher-order n-grams.
    """
    vocabulary = model.vocabulary
    unigrams = (
        model.weights.where(F.col("gram").between(0, vocabulary.first_unlisted - 1))
        .drop("seen")
        .toArrow()
    )
    weights = np.zeros(vocabulary.first_unlisted + 1)
    weights[to_numpy(unigrams["gram"])] = to_numpy(unigrams["weight"])
    weights[END:] += weights[0] - math.log(vocabulary.id_count - END)
    weights[RARE_SHAPE : FIRST_SHAPE + len(vocabulary.shapes)] -= np.log(
        vocabulary.spellings
    )
    return weights
