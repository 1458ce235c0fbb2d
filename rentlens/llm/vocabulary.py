"""Build a language model vocabulary and encode texts as n-grams of token ids.

Texts are split on whitespace, preserving case and punctuation. Words that are frequent enough in the training text get
their own id. Out-of-vocabulary words map to their word shape, such as "Aa," for "Monday,", and all words of a shape are
treated as equally likely. The third and later consecutive occurrences of a word map to ``RARE_SHAPE``; otherwise,
repeating a frequent word would make a text look fluent.

Only the most frequent ("listed") words are broadcast; ids for the remaining ("unlisted") words come from a join. In
DataFrames an n-gram is stored as the concatenated bytes of its token ids, which supports any vocabulary size.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rentlens.llm.bloom import build_filter, might_contain
from rentlens.llm.texts import (
    clean_text,
    distinct_pairs,
    lookup_sorted,
    slice_batches,
    group_ids_from_sizes,
    ranges,
    split_words,
    strings_from_buffer,
    utf8_bytes,
)
from rentlens.operators.batches import releases_memory, to_numpy
from rentlens.operators.frames import aggregate, derive_columns, project, totals
from rentlens.operators.hashing import hash64
from rentlens.operators.joins import lookup_join
from rentlens.operators.ranking import with_rank
from rentlens.storage import materialize_as_parquet

BEGIN, END, RARE_SHAPE, FIRST_SHAPE = 1, 2, 3, 4
_SHAPE_TRANSLATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


class NgramCodec(NamedTuple):
    """Encodes n-grams as bytes or integer keys. Tasks hold n-grams as a matrix of ids with one n-gram per column."""

    id_bits: int

    @property
    def id_bytes(self) -> int:
        """The number of bytes per id in a packed n-gram."""
        return (self.id_bits + 7) // 8

    def keys(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a bigint key per n-gram: its bit-packed ids if they fit in 63 bits, otherwise a negative hash."""
        keys = np.zeros(ngrams.shape[1], np.int64)
        if len(ngrams) * self.id_bits > 63:
            return hash64(keys, *ngrams).view(np.int64) | np.iinfo(np.int64).min
        for ids in ngrams:
            keys <<= self.id_bits
            keys |= ids
        return keys

    def pack(self, ngrams: np.ndarray) -> pa.Array:
        """Serialize n-grams to an Arrow binary array."""
        length, count = ngrams.shape
        data = (
            np.ascontiguousarray(ngrams.T, "<i8")
            .reshape(-1, 1)
            .view(np.uint8)[:, : self.id_bytes]
        )
        offsets = (np.arange(count + 1) * length * self.id_bytes).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            count,
            [None, pa.py_buffer(offsets), pa.py_buffer(data.flatten())],
        )

    def unpack(self, packed: pa.Array, length: int) -> np.ndarray:
        """Deserialize the output of ``pack`` into n-grams of ``length`` ids."""
        data = np.zeros((len(packed) * length, 8), np.uint8)
        data[:, : self.id_bytes] = utf8_bytes(packed.cast(pa.binary()))[0].reshape(
            -1, self.id_bytes
        )
        return data.view("<i8").reshape(len(packed), length).T

    def context(self, ngram_expr: str) -> str:
        """Return a SQL expression that drops the last id of a packed n-gram."""
        return f"substring({ngram_expr}, 1, length({ngram_expr}) - {self.id_bytes})"

    def suffix(self, ngram_expr: str) -> str:
        """Return a SQL expression that drops the first id of a packed n-gram."""
        return f"substring({ngram_expr}, {self.id_bytes + 1})"


class Vocabulary(NamedTuple):
    """Maps word shapes and words to ids. Shapes come before words, and each group is ordered by descending frequency.

    ``words`` holds the sorted 64-bit hashes of the listed words. ``unlisted`` is the number of unlisted words, whose
    ids follow theirs. ``spellings`` holds the number of distinct words, plus one, covered by ``RARE_SHAPE`` and then
    by each of the ``shapes``. ``RARE_SHAPE`` can represent any word, so it uses the total number of distinct words.
    ``tokens`` is the token count of the training text.
    """

    shapes: pa.Array
    words: np.ndarray
    word_ids: np.ndarray
    spellings: np.ndarray
    tokens: int
    unlisted: int

    @property
    def first_unlisted(self) -> int:
        """The first unlisted word id. All lower ids can be resolved without a join."""
        return FIRST_SHAPE + len(self.shapes) + len(self.words)

    @property
    def id_count(self) -> int:
        """The size of the id space (the largest id plus one)."""
        return self.first_unlisted + self.unlisted

    @property
    def coding(self) -> NgramCodec:
        """The n-gram codec for this vocabulary's ids."""
        return NgramCodec((self.id_count - 1).bit_length())

    def encode(
        self, batch: pa.RecordBatch, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the index of the text that each id belongs to.

        Each text is padded with ``order - 1`` leading ``BEGIN`` ids and one trailing ``END``. The batch must have a
        ``text`` column and the ``unlisted`` column added by ``with_unlisted_words``.
        """
        texts = batch["text"]
        tokens = split_words(texts)
        encoded = tokens.values.dictionary_encode()
        lengths = np.diff(tokens.bounds)
        starts = tokens.bounds[:-1] + order * np.arange(len(texts)) + order - 1
        ids = np.full(len(tokens.values) + order * len(texts), BEGIN)
        indices = encoded.indices.to_numpy()
        is_repeated = (
            (indices == np.roll(indices, 1))
            & (indices == np.roll(indices, 2))
            & (ranges(0, lengths) >= 2)
        )
        distinct_ids = self._ids(encoded.dictionary, batch["unlisted"].flatten())
        ids[ranges(starts, lengths)] = np.where(
            is_repeated, RARE_SHAPE, distinct_ids[indices]
        )
        ids[starts + lengths] = END
        return ids, group_ids_from_sizes(lengths + order)

    def _ids(self, words: pa.Array, unlisted: pa.StructArray) -> np.ndarray:
        hashes = _hash_words(words)
        ids = np.zeros(len(words), np.int64)
        for known_hashes, known_ids in (
            (self.words, self.word_ids),
            map(to_numpy, unlisted.sort(by="word").flatten()),
        ):
            is_known, indices = lookup_sorted(known_hashes, hashes)
            ids[is_known] = known_ids[indices]
        shape_indices = pc.index_in(_word_shapes(words.filter(ids == 0)), self.shapes)
        ids[ids == 0] = (
            pc.add(shape_indices, FIRST_SHAPE).fill_null(RARE_SHAPE).to_numpy()
        )
        return ids


def extract_ngrams(
    ids: np.ndarray, length: int, end_positions: np.ndarray
) -> np.ndarray:
    """Return the n-grams of ``length`` ids that end at ``end_positions``, as a matrix with one n-gram per column."""
    return np.stack([ids[end_positions - lag] for lag in reversed(range(length))])


def ngram_end_positions(ids: np.ndarray) -> np.ndarray:
    """Return the position of every token and of each text's last ``BEGIN``, which ends the first token's contexts."""
    return np.flatnonzero((ids != BEGIN) | (np.roll(ids, -1) != BEGIN))


def build_vocabulary(
    texts: DataFrame, min_count: int, max_listed: int, max_shapes: int
) -> tuple[Vocabulary, DataFrame]:
    """Assign ids to words that occur at least ``min_count`` times in ``text``, and to the top shapes of the rest.

    The vocabulary lists up to ``max_listed`` words, and the returned DataFrame maps each remaining ``word`` to its
    ``id``. The ids do not depend on ``max_listed``.
    """

    @releases_memory
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words, counts = split_words(batch["text"]).values.value_counts().flatten()
            yield pa.record_batch(
                {
                    "word": _hash_words(words),
                    "shape": _word_shapes(words).cast("utf8"),
                    "seen": counts,
                }
            )

    partial_counts = texts.mapInArrow(
        count_words, "word bigint, shape string, seen bigint"
    )
    counts = materialize_as_parquet(
        aggregate(partial_counts, ["word", "shape"], seen="sum(seen)")
    )
    stats = totals(
        counts,
        words="count(*)",
        own=f"count_if(seen >= {min_count})",
        tokens="coalesce(sum(seen), 0)",
    )
    vocab_df = counts.filter(F.col("seen") >= min_count).select("word", "seen")
    is_listed = F.col("seen") > find_frequency_cutoff(vocab_df, max_listed)
    listed_words = vocab_df.filter(is_listed).toArrow()
    hashes = to_numpy(
        listed_words.sort_by([("seen", "descending"), ("word", "ascending")])["word"]
    )
    shape_counts = aggregate(
        counts.filter(F.col("seen") < min_count),
        ["shape"],
        seen="sum(seen)",
        words="count(*)",
    )
    shapes = shape_counts.orderBy(F.desc("seen"), "shape").take(max_shapes)
    ranks = np.argsort(hashes).astype(np.int32)
    vocabulary = Vocabulary(
        pa.array([row.shape for row in shapes], pa.large_string()),
        hashes[ranks],
        FIRST_SHAPE + len(shapes) + ranks,
        1 + np.array([stats["words"], *(row.words for row in shapes)]),
        stats["tokens"],
        stats["own"] - len(hashes),
    )
    if not vocabulary.unlisted:
        return vocabulary, project(vocab_df.limit(0), "word", id="0L")
    ranked_df = with_rank(vocab_df.filter(~is_listed), [], ["seen DESC", "word"])
    return vocabulary, materialize_as_parquet(
        project(ranked_df, "word", id=f"rank + {vocabulary.first_unlisted - 1}")
    )


def with_unlisted_words(
    docs: DataFrame, vocabulary: Vocabulary, unlisted_words: DataFrame
) -> DataFrame:
    """Add ``unlisted``, an array of the ``word`` and ``id`` of each unlisted word in ``text``, or null if none."""
    if not vocabulary.unlisted:
        return derive_columns(
            docs, unlisted="CAST(NULL AS array<struct<word: bigint, id: bigint>>)"
        )
    lookup_bc = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.words, build_filter(unlisted_words.select("word")))
    )

    @releases_memory
    def find_candidate_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        listed_hashes, bloom_filter = lookup_bc.value
        for batch in slice_batches(batches):
            tokens = split_words(batch["text"])
            encoded = tokens.values.dictionary_encode()
            hashes = _hash_words(encoded.dictionary)
            word_indices = encoded.indices.to_numpy()
            is_candidate = (
                ~lookup_sorted(listed_hashes, hashes)[0]
                & might_contain(bloom_filter, hashes)
            )[word_indices]
            text_indices, word_indices = distinct_pairs(
                tokens.owners()[is_candidate], word_indices[is_candidate]
            )
            yield pa.record_batch(
                {
                    "text_key": batch["text_key"].take(text_indices),
                    "word": hashes[word_indices],
                }
            )

    # Hash collisions on the join key are harmless: the colliding texts just receive each other's words as well.
    keyed_df = docs.withColumn("text_key", F.xxhash64(clean_text()))
    candidates = keyed_df.select("text_key", clean_text()).mapInArrow(
        find_candidate_words, "text_key bigint, word bigint"
    )
    matched_df = aggregate(
        candidates.join(unlisted_words, "word"),
        ["text_key"],
        unlisted="collect_set(struct(word, id))",
    )
    return lookup_join(keyed_df, materialize_as_parquet(matched_df), ["text_key"]).drop(
        "text_key"
    )


def find_frequency_cutoff(df: DataFrame, max_rows: int) -> int:
    """Return a ``seen`` threshold that at most ``max_rows`` rows exceed, within 5% of the smallest such threshold."""
    histogram = aggregate(
        derive_columns(df, band="floor(16 * log2(seen))"),
        ["band"],
        top="max(seen)",
        rows="count(*)",
    )
    cumulative_rows = 0
    for _, bucket_max, bucket_rows in sorted(histogram.collect(), reverse=True):
        cumulative_rows += bucket_rows
        if cumulative_rows > max_rows:
            return bucket_max
    return 0


def _hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, word_bytes), np.uint64, len(words)).view(
        np.int64
    )


def _word_shapes(tokens: pa.Array) -> pa.Array:
    """Map capitals to "A", digits to "0" and other letters to "a", then collapse runs of the same character."""
    data, offsets = utf8_bytes(tokens)
    shape_bytes = np.frombuffer(
        data.tobytes().translate(_SHAPE_TRANSLATION_TABLE), np.uint8
    )
    is_run_start = shape_bytes != np.roll(shape_bytes, 1)
    is_run_start[offsets[:-1]] = True
    return strings_from_buffer(
        shape_bytes[is_run_start],
        np.searchsorted(np.flatnonzero(is_run_start), offsets[:-1]),
    )
