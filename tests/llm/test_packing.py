"""Tests for packing documents into sequences."""

from collections import Counter

import numpy as np
import pytest

from rentlens.llm.packing import PackingConfig, Piece, pack_best_fit, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    reference_token_ids,
    with_conflicting_columns,
)


def packed_lengths(lengths, open_windows, padding_share):
    pieces = [
        Piece(doc_id, 0, length, np.zeros(length))
        for doc_id, length in enumerate(lengths)
    ]
    windows = pack_best_fit(
        pieces, PackingConfig(length=10, padding_share=padding_share), open_windows
    )
    return [[len(piece.ids) for piece in window.pieces] for window in windows]


def test_assigns_pieces_by_best_fit_and_emits_fullest_window():
    assert packed_lengths([5, 7, 2, 6, 4, 23], 2, 1) == [
        [7, 2],
        [6, 4],
        [10],
        [10],
        [5, 3],
    ]


def test_splits_pieces_to_avoid_excess_padding():
    assert packed_lengths([6, 6, 6, 6], 2, 1) == [[6], [6], [6], [6]]
    assert packed_lengths([6, 6, 6, 6], 2, 0.1) == [[6, 4], [6, 2], [6]]


def test_packs_every_token_exactly_once(spark):
    rows = EDGE_CASE_ROWS + [
        (doc_id, random_text(doc_id, doc_id % 97)) for doc_id in range(1000, 1400)
    ]
    config = PackingConfig(length=256, open_windows=8, pad_id=49_000)
    sequences = pack_documents(
        with_conflicting_columns(documents(spark, rows)), config
    ).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    token_counts = Counter()
    for row in sequences:
        ids, offset = np.frombuffer(row.tokens, "<u4").tolist(), 0
        for piece in row.pieces:
            assert (piece.offset, piece.length > 0) == (offset, True)
            piece_tokens = enumerate(ids[offset : offset + piece.length], piece.start)
            token_counts.update(
                (piece.doc_id, piece.doc_tokens, *entry) for entry in piece_tokens
            )
            offset += piece.length
        assert offset == row.n_tokens
        assert ids[offset:] == [49_000] * (
            0 if offset.bit_count() == 1 else 256 - offset
        )
    encoded = [(doc_id, reference_token_ids(text, 2)) for doc_id, text in rows]
    assert token_counts == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded
        for entry in enumerate(ids)
    )
    assert sum(row.n_tokens < 0.98 * 256 for row in sequences) <= 1


def test_merges_partial_windows_across_partitions_and_skips_padding_at_power_of_two(
    spark,
):
    [sequence] = pack_documents(
        documents(spark, [(doc_id, "a") for doc_id in range(16)]).repartition(6)
    ).collect()
    assert (sequence.n_tokens, len(sequence.tokens), len(sequence.pieces)) == (
        32,
        4 * 32,
        16,
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, [])).isEmpty()


def test_config_rejects_zero_open_windows():
    with pytest.raises(ValueError, match="open_windows"):
        PackingConfig(open_windows=0)
