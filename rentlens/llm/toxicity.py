"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

A single insult makes a sentence toxic regardless of its length, so the SVM classifies words and is trained on
labelled sentences as bags of words (Andrews et al., "Support Vector Machines for Multiple-Instance Learning", 2002).
Words from clean sentences are negative examples, and the highest-scoring words of a toxic sentence (its witnesses)
are positive examples. Labelled documents are handled the same way. A text's score increases with the count and the
fraction of its words that the SVM flags.

Obfuscated spellings are handled in two ways. Normalization lowercases words, keeps only letters, marks and digits,
and joins spaced-out letters, so "I.D.I.O.T" and "i d i o t" both become "idiot". The kernel tolerates the remaining
variants, such as "idiiot".
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.sql import literal
from rentlens.llm.string_kernel import KernelSVM, fit_svm
from rentlens.llm.texts import (
    WordCache,
    WordBatch,
    annotate,
    distinct_pairs,
    ranges,
    split_words,
    strings_from_buffer,
    utf8_bytes,
)
from rentlens.operators.batches import to_list_array, to_numpy
from rentlens.operators.frames import aggregate, derive_columns, project, totals
from rentlens.operators.ranking import top_per_group
from rentlens.operators.sampling import sample_fixed_size
from rentlens.storage import materialize_as_parquet

DEFAULT_THRESHOLD = 0.7
MIN_SPACED_LETTERS = 3
# Longer runs of non-whitespace are scored in chunks to bound the kernel's memory use.
MAX_WORD_BYTES = 64
STEM_LENGTHS = (4, 6)
# Maximum positive examples per toxic bag, and the minimum log-odds of being an insult for a word to qualify.
MAX_WITNESSES_PER_BAG = 5
MIN_WITNESS_SCORE = 6.0
# A word counts as a full insult at margin >= 0. Its weight falls linearly to zero at this distance below 0.
_DOUBT = 0.5


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training the SVM.

    At most ``toxic_rows`` toxic and ``clean_rows`` clean rows are sampled by id hash. Training runs ``passes`` rounds
    of hard negative mining, each of which scores all clean words and adds the ``negatives_per_pass`` hardest.
    """

    toxic_rows: int = 3000
    clean_rows: int = 12_000
    landmarks: int = 768
    passes: int = 3
    negatives_per_pass: int = 1000
    cost: float = 8.0


class ToxicityModel(NamedTuple):
    """A word-level SVM and the logistic regression weights that map a text's features to a score."""

    machine: KernelSVM
    curve: tuple[float, float, float]


def train_toxicity_model(
    texts: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train a model on ``texts`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``toxic``).

    Texts may be sentences or longer, and are deduplicated. Rows with a null id or label are ignored, and an id with
    conflicting labels is treated as toxic. If there are no positive or no negative example words, the model scores
    every text below 0.5.
    """
    sample_df = texts.select("doc_id", "text").join(
        F.broadcast(_sample_labels(labels, settings)), "doc_id"
    )
    bags = annotate(
        project(sample_df, "toxic", "text", bag="xxhash64(text)"),
        _extract_distinct_words,
        "words array<string>",
    )
    bags = materialize_as_parquet(
        aggregate(
            bags, ["bag"], toxic="max(toxic)", words="first(words)", text="first(text)"
        )
    )
    bag_words = project(bags, "bag", "toxic", word="explode(words)").filter(
        "word != ''"
    )
    words = materialize_as_parquet(
        aggregate(
            bag_words,
            ["word"],
            clean="count_if(toxic = 0)",
            toxic="count_if(toxic = 1)",
        )
    )
    witnesses = _select_witnesses(bag_words, words)
    clean_words = project(words.filter("clean > toxic"), "clean", text="word")
    negatives = _get_top_words(clean_words, "clean", settings.negatives_per_pass)
    if not witnesses or not negatives:
        return ToxicityModel(KernelSVM([], np.empty(0), -1.0), (-1.0, 0.0, 0.0))

    svm = _fit_svm(witnesses, negatives, settings)
    for _ in range(settings.passes):
        hard_negatives = _get_top_words(
            _find_margin_violators(clean_words, svm),
            "margin",
            settings.negatives_per_pass,
        )
        negatives = list(dict.fromkeys(hard_negatives + negatives))
        svm = _fit_svm(witnesses, negatives, settings)
    features = (
        _add_toxicity_features(bags, svm, "signals")
        .select("bag", "toxic", "signals")
        .toArrow()
        .sort_by("bag")
    )
    return ToxicityModel(
        svm,
        _fit_logistic_regression(
            to_numpy(features["signals"]), to_numpy(features["toxic"])
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score``, between 0 and 1, and ``predicted``, which is 1 if the score is at least ``threshold``.

    Every word of a text is scored. A null text or one without words gets the same score as a text with no flagged
    words.
    """
    log_odds = " + ".join(
        f"{literal(weight)} * score[{i}]" for i, weight in enumerate(model.curve)
    )
    scored_df = _add_toxicity_features(docs, model.machine, "score").withColumn(
        "score", F.expr(f"1 / (1 + exp(-({log_odds})))")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving the input schema."""
    scored_df = score_toxicity(
        docs.select(F.struct("*").alias("row"), "text"), model, threshold
    )
    return scored_df.filter("predicted = 0").select("row.*")


def _add_toxicity_features(
    docs: DataFrame, svm: KernelSVM, output_col: str
) -> DataFrame:
    """Add a feature array of ``[1, log1p(insult count), log1p(insults per 100 words)]``."""
    svm_bc = docs.sparkSession.sparkContext.broadcast(tuple(svm))

    def compute_features(slices: Iterator[pa.Array]) -> Iterator[dict]:
        get_margins = WordCache(KernelSVM(*svm_bc.value).decision_function())
        for texts in slices:
            words = _split_raw_words(texts)
            insult_weights = np.clip(
                1 + get_margins(words.values, _normalize).to_numpy() / _DOUBT, 0, 1
            )
            insult_counts = np.bincount(words.owners(), insult_weights, len(texts))
            insult_rates = 100 * insult_counts / (np.diff(words.bounds) + 1)
            yield {
                output_col: to_list_array(
                    np.column_stack(
                        [
                            np.ones(len(texts)),
                            np.log1p(insult_counts),
                            np.log1p(insult_rates),
                        ]
                    )
                )
            }

    return annotate(docs, compute_features, f"{output_col} array<double>")


def _find_margin_violators(clean_words: DataFrame, svm: KernelSVM) -> DataFrame:
    """Return the clean words that are misclassified or fall inside the SVM margin, with their ``margin``."""
    svm_bc = clean_words.sparkSession.sparkContext.broadcast(tuple(svm))

    def compute_margins(slices: Iterator[pa.Array]) -> Iterator[dict]:
        get_margins = KernelSVM(*svm_bc.value).decision_function()
        return ({"margin": get_margins(words)} for words in slices)

    return annotate(clean_words, compute_margins, "margin double").filter("margin > -1")


def _split_raw_words(texts: pa.Array) -> WordBatch:
    """Split texts on whitespace, merging each run of ``MIN_SPACED_LETTERS`` or more single letters into one word."""
    words = split_words(texts)
    is_single_letter = pc.utf8_length(words.values).to_numpy() == 1
    is_single_letter[is_single_letter] = pc.utf8_is_alpha(
        words.values.filter(is_single_letter)
    ).to_numpy(zero_copy_only=False)
    continues_run = np.append(is_single_letter, False) & np.append(
        False, is_single_letter
    )
    continues_run[words.bounds] = False
    run_ids = np.cumsum(~continues_run)
    word_starts = np.flatnonzero(
        ~continues_run | (np.bincount(run_ids)[run_ids] < MIN_SPACED_LETTERS)
    )
    data, offsets = utf8_bytes(words.values)
    chunk_counts = -(-np.diff(offsets[word_starts]) // MAX_WORD_BYTES)
    starts = np.repeat(
        offsets[word_starts[:-1]], chunk_counts
    ) + MAX_WORD_BYTES * ranges(0, chunk_counts)
    while (is_continuation_byte := data[starts] >> 6 == 0b10).any():
        starts -= is_continuation_byte
    bounds = np.searchsorted(starts, offsets[words.bounds])
    return WordBatch(
        strings_from_buffer(data, starts),
        bounds,
        np.repeat(words.positions[word_starts[:-1]], chunk_counts),
    )


def _normalize(words: pa.Array) -> pa.Array:
    has_non_alnum = pc.invert(pc.utf8_is_alnum(words))
    stripped = pc.replace_substring_regex(
        words.filter(has_non_alnum), r"[^\pL\pM\pN]", ""
    )
    return pc.utf8_lower(pc.replace_with_mask(words, has_non_alnum, stripped))


def _extract_distinct_words(slices: Iterator[pa.Array]) -> Iterator[dict]:
    for texts in slices:
        words = _split_raw_words(texts)
        encoded = _normalize(words.values).dictionary_encode()
        text_indices, word_indices = distinct_pairs(
            words.owners(), encoded.indices.to_numpy()
        )
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        yield {
            "words": pa.ListArray.from_arrays(
                offsets, encoded.dictionary.take(word_indices)
            )
        }


def _sample_labels(labels: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Sample at most ``toxic_rows`` toxic and ``clean_rows`` clean ids, with their labels."""
    valid_df = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    valid_df = materialize_as_parquet(
        aggregate(valid_df, ["doc_id"], toxic="max(int(boolean(toxic)))")
    )
    counts = totals(
        valid_df, toxic_rows="count_if(toxic = 1)", clean_rows="count_if(toxic = 0)"
    )
    toxic_df = sample_fixed_size(
        valid_df.filter("toxic = 1"),
        "doc_id",
        settings.toxic_rows,
        counts["toxic_rows"],
        "toxicity",
    )
    clean_df = sample_fixed_size(
        valid_df.filter("toxic = 0"),
        "doc_id",
        settings.clean_rows,
        counts["clean_rows"],
        "toxicity",
    )
    return toxic_df.unionByName(clean_df).select("doc_id", "toxic")


def _select_witnesses(bag_words: DataFrame, words: DataFrame) -> dict[str, int]:
    """Return the top-scoring words of the toxic bags, each mapped to the number of bags that selected it.

    ``words`` has the ``toxic`` and ``clean`` bag counts of each word. Candidates occur in at least as many toxic bags
    as clean ones, and score higher if other words that share one of their stems also skew toxic.
    """
    toxic_rate = (
        totals(words, share="(sum(toxic) + 1) / (sum(toxic + clean) + 2)")["share"]
        or 0.5
    )
    # Log-likelihood ratio of a word's counts, assuming insults occur in clean bags 20 times less often than chance.
    words = derive_columns(
        words,
        evidence=f"toxic * ln({literal((1 - (1 - toxic_rate) / 20) / toxic_rate)}) - clean * ln(20)",
    )
    word_stems = derive_columns(
        words,
        stem=f"explode(array_distinct(transform({literal(STEM_LENGTHS)}, n -> left(word, n))))",
    )
    stem_scores = aggregate(word_stems, ["stem"], stem_evidence="sum(evidence)")
    word_scores = aggregate(
        word_stems.filter("toxic >= clean").join(stem_scores, "stem"),
        ["word"],
        suspicion="round(max(greatest(evidence, stem_evidence)), 6)",
    )
    candidates = bag_words.filter("toxic = 1").join(
        word_scores.filter(f"suspicion >= {MIN_WITNESS_SCORE}"), "word"
    )
    witnesses = top_per_group(
        candidates,
        ["bag"],
        ["suspicion DESC", "xxhash64(bag, word)"],
        MAX_WITNESSES_PER_BAG,
    )
    return dict(sorted(witnesses.groupBy("word").count().collect()))


def _get_top_words(words: DataFrame, order_col: str, limit: int) -> list[str]:
    return [row.text for row in words.orderBy(F.desc(order_col), "text").take(limit)]


def _fit_svm(
    witnesses: dict[str, int], negatives: list[str], settings: TrainingSettings
) -> KernelSVM:
    """Fit the SVM on the current examples. Landmarks are the most frequent witnesses, then the hardest negatives."""
    positives = sorted(witnesses, key=witnesses.get, reverse=True)
    landmarks = (positives[: settings.landmarks // 2] + negatives)[: settings.landmarks]
    labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
    costs = settings.cost * np.array(
        [*map(witnesses.get, positives), *[1] * len(negatives)], float
    )
    return fit_svm(positives + negatives, labels, costs, landmarks)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, float, float]:
    """Fit logistic regression by Newton's method. A small L2 penalty keeps the weights finite on separable data."""
    penalty = np.diag([0.001, 0.1, 0.1])
    weights = np.zeros(3)
    for _ in range(60):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (features.T * probs * (1 - probs)) @ features + penalty
        weights += np.clip(
            np.linalg.solve(hessian, features.T @ (labels - probs) - penalty @ weights),
            -1,
            1,
        )
    return tuple(weights.tolist())
