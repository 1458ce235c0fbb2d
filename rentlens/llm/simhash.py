"""Near-duplicate document detection with SimHash (Charikar, 2002).

Text is split on ASCII whitespace, with A-Z lowercased. Each n-gram of ``shingle`` words is joined with spaces and
hashed with XXH64, and a fingerprint bit is set if it is set in more than half of those hashes. Documents whose
fingerprints differ in at most ``distance`` bits are linked, and each connected component forms a group.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from rentlens.llm.components import label_components
from rentlens.llm.pigeonhole import FINGERPRINT_BITS, bit_matrix, find_hamming_pairs
from rentlens.llm.texts import annotate, row_identity, temp_column_name
from rentlens.operators.frames import aggregate, project
from rentlens.storage import materialize_as_parquet

SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42
_MAX_HASHES_PER_CHUNK = np.iinfo(np.uint16).max


def fingerprint(text: bytes, shingle: int = SHINGLE_SIZE) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text.

    Text with fewer than ``shingle`` words is treated as a single shingle. Text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _MAX_HASHES_PER_CHUNK):
        bit_counts += bit_matrix(hashes[start : start + _MAX_HASHES_PER_CHUNK]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def near_duplicate_groups(
    docs: DataFrame, shingle: int = SHINGLE_SIZE, distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return each document's ``doc_id``, bigint ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Texts with no words have fingerprint 0 and are linked like any other. Rows are linked by text only, even if
    their ids are duplicated or null; a group with only null ids has a null ``component_id``. Other columns are
    ignored. Fingerprints are deduplicated before the search, so exact duplicates never generate pairs.
    """
    fingerprints_df, components_df = _group_fingerprints(docs, shingle, distance)
    joined_df = fingerprints_df.join(components_df, "node")
    return project(
        joined_df,
        doc_id="identity.doc_id",
        fingerprint="node",
        component_id="first_label.identity.doc_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_SIZE, distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Keep exactly one row with the minimum id from each of the ``near_duplicate_groups``, preserving all columns.

    The documents are joined only against the keys of rows to drop, so the text is shuffled at most once.
    """
    fingerprints_df, components_df = _group_fingerprints(docs, shingle, distance)
    join_key = temp_column_name("identity")
    row_counts_df = aggregate(
        fingerprints_df, ["node", "identity"], copies="count(*)"
    ).join(components_df, "node")
    row_counts_df = project(
        row_counts_df,
        "copies",
        is_first="identity = first_label.identity",
        **{join_key: "identity"}
    )
    duplicates_df = materialize_as_parquet(
        row_counts_df.filter("copies > 1 OR NOT is_first")
    )
    keyed_df = docs.withColumn(join_key, row_identity())
    # Exact duplicates share a join key, so the anti join drops them all. Restore one if it is first in its group.
    restored_df = keyed_df.join(
        materialize_as_parquet(duplicates_df.filter("is_first")), join_key, "left_semi"
    ).dropDuplicates([join_key])
    return (
        keyed_df.join(duplicates_df, join_key, "left_anti")
        .union(restored_df)
        .drop(join_key)
    )


def _group_fingerprints(
    docs: DataFrame, shingle: int, distance: int
) -> tuple[DataFrame, DataFrame]:
    """Compute fingerprints and their connected components.

    Returns each row's fingerprint as ``node``, and a mapping from each distinct fingerprint to its first row and
    the first row of its component.
    """
    if shingle < 1:
        raise ValueError("shingle must be at least 1")

    def compute_fingerprints(text_batches: Iterator[pa.Array]) -> Iterator[dict]:
        for texts in text_batches:
            yield {
                "node": [
                    fingerprint(text, shingle)
                    for text in texts.cast(pa.large_binary()).to_pylist()
                ]
            }

    texts_df = docs.select(row_identity().alias("identity"), "text")
    fingerprints_df = materialize_as_parquet(
        annotate(texts_df, compute_fingerprints, "node bigint").drop("text")
    )
    first_row_expr = "min(struct(identity.doc_id IS NULL AS lacks_id, identity))"
    distinct_df = materialize_as_parquet(
        aggregate(fingerprints_df, ["node"], label=first_row_expr)
    )
    return fingerprints_df, label_components(
        distinct_df, find_hamming_pairs(distinct_df, distance)
    )
