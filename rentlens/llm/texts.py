"""Arrow helpers for processing text in size-bounded batches and splitting words without per-word Python objects."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentlens.operators.batches import releases_memory

SLICE_BYTES = 2 << 20
REMEMBERED_WORDS = 600_000
ASCII_WHITESPACE = b" \t\n\v\f\r"
NON_WHITESPACE_TABLE = bytes(byte not in ASCII_WHITESPACE for byte in range(256))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few times ``SLICE_BYTES``, unless the session already sets a limit."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, 4 * SLICE_BYTES)


def clean_text(name: str = "text") -> Column:
    """Return the text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def row_identity() -> Column:
    """Return a key that identifies documents even if ids are null or duplicated. Only duplicate rows share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:8]}"


def annotate(
    docs: DataFrame,
    annotator: Callable[[Iterator[pa.Array]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``annotator``, which yields one dict of columns per slice of texts.

    Only the text column is sent from the JVM to Python, and no shuffle is needed.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @releases_memory
    def annotate_batches(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = slice_batches(
            pa.record_batch({"text": texts}) for texts in text_arrays
        )
        for annotations in annotator(batch["text"] for batch in batches):
            yield pa.RecordBatch.from_pydict(
                annotations, arrow_schema
            ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not evaluate it a second time when filtering on its result.
    annotate_udf = F.arrow_udf(annotate_batches, output_schema).asNondeterministic()
    result_col = temp_column_name("found")
    annotated_df = docs.withColumn(result_col, annotate_udf(clean_text()))
    return (
        annotated_df.drop(*output_schema.names)
        .select("*", f"{result_col}.*")
        .drop(result_col)
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``SLICE_BYTES`` of ``text`` each, not counting the last row."""
    for batch in batches:
        _, start_rows = np.unique(
            utf8_bytes(batch["text"])[1][:-1] // SLICE_BYTES, return_index=True
        )
        for start_row, num_rows in zip(
            start_rows, np.diff(start_rows, append=len(batch))
        ):
            yield batch.slice(start_row, num_rows)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of the text boundaries."""
    if not pc.sum(pc.binary_length(texts)).as_py():
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    _, offset_buffer, data_buffer = texts.buffers()
    offset_type = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offset_buffer, offset_type, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffer(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and the start offset of each string."""
    return pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)
    )


class WordBatch(NamedTuple):
    """The flattened words of a batch of texts. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray
    positions: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return group_ids_from_sizes(np.diff(self.bounds))


def split_words(
    texts: pa.Array,
    word_byte_table: bytes = NON_WHITESPACE_TABLE,
    cuts: np.ndarray | None = None,
) -> WordBatch:
    """Split texts into runs of bytes that ``word_byte_table`` maps to 1, also splitting at the byte offsets ``cuts``.

    Word positions are byte offsets from the start of the first text.
    """
    data, text_offsets = utf8_bytes(texts)
    is_word_byte = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    follows_word_byte = np.append(False, is_word_byte)
    follows_word_byte[text_offsets] = False
    if cuts is not None:
        follows_word_byte[cuts] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]
    values = strings_from_buffer(
        data[is_word_byte], np.flatnonzero(is_word_start[is_word_byte])
    )
    positions = np.flatnonzero(is_word_start)
    return WordBatch(values, np.searchsorted(positions, text_offsets), positions)


class WordCache:
    """Memoizes an expensive per-word function, caching up to ``REMEMBERED_WORDS`` results without eviction."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.large_string())
        self._results = compute(self._words)

    def __call__(
        self, words: pa.Array, normalize: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the function's result for the normalized form of each word."""
        raw_words = words.dictionary_encode()
        normalized = normalize(raw_words.dictionary).dictionary_encode()
        cache_matches = (
            pc.index_in(self._words, normalized.dictionary).fill_null(-1).to_numpy()
        )
        result_indices = np.full(len(normalized.dictionary), -1)
        result_indices[cache_matches[cache_matches >= 0]] = np.flatnonzero(
            cache_matches >= 0
        )
        cache_misses = np.flatnonzero(result_indices < 0)
        result_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = normalized.dictionary.take(cache_misses)
        results = pa.concat_arrays([self._results, self._compute(new_words)])
        if len(results) <= REMEMBERED_WORDS:
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
        return results.take(result_indices[normalized.indices.to_numpy()]).take(
            raw_words.indices
        )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def group_ids_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def lookup_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` found in ``sorted_values``, and the indices of those matches."""
    indices = np.searchsorted(sorted_values, queries)
    is_found = indices < len(sorted_values)
    is_found[is_found] = sorted_values[indices[is_found]] == queries[is_found]
    return is_found, indices[is_found]


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the pairs formed by two arrays of non-negative 32-bit integers."""
    packed = np.sort((left.astype(np.int64) << 32) + right)
    return np.divmod(packed[np.diff(packed, prepend=-1) > 0], 1 << 32)
