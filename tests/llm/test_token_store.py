"""Tests for writing token IDs to Parquet and reading them back."""

from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from rentlens.llm.token_store import FileLayout, write_token_store
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    reference_token_ids,
    with_conflicting_columns,
)

ENCODINGS = {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}
ROWS = EDGE_CASE_ROWS + [
    (number, random_text(number, number % 200)) for number in range(2000, 1000, -1)
]


@pytest.mark.parametrize(("encoding", "stored_as"), ENCODINGS.items())
def test_round_trip_and_selective_reads(
    spark, tmp_path, many_partitions, encoding, stored_as
):
    layout = FileLayout(
        encoding, row_group_bytes=16 << 10, page_bytes=2 << 10, page_rows=8
    )
    store = write_token_store(
        with_conflicting_columns(documents(spark, ROWS)),
        str(tmp_path / "store"),
        layout=layout,
    )
    actual = store.documents().orderBy("start").collect()
    assert sort_rows((row.doc_id, row.tokens) for row in actual) == sort_rows(
        (n, reference_token_ids(t, 1)) for n, t in ROWS
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.tokens) for row in actual)
    )

    footers = [
        pq.ParquetFile(path).metadata
        for path in (tmp_path / "store" / "tokens").glob("*.parquet")
    ]
    column_chunks = [
        footer.row_group(group).column(4)
        for footer in footers
        for group in range(footer.num_row_groups)
    ]
    assert len(column_chunks) > len(footers) > 1
    assert all(
        chunk.has_column_index and chunk.has_offset_index for chunk in column_chunks
    )
    assert all(
        stored_as in chunk.encodings
        for chunk in column_chunks
        if chunk.num_values > 1000
    )

    corpus = [token for row in actual for token in row.tokens]
    for start, stop in (
        (0, 1),
        (len(corpus) - 90_000, len(corpus) - 7),
        (len(corpus) - 2, len(corpus) + 5),
        (9, 9),
    ):
        range_rows = store.token_range(start, stop).orderBy("start").collect()
        assert [token for row in range_rows for token in row.tokens] == corpus[
            start:stop
        ]
    assert ",tokens#" in get_physical_plan(store.documents())
    assert ",tokens#" not in get_physical_plan(store.metadata())
    assert "EqualTo(doc_id,1500)" in get_physical_plan(
        store.documents().filter("doc_id = 1500")
    )


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    store = write_token_store(documents(spark, []), str(tmp_path / "store"))
    assert store.documents().isEmpty()
    assert store.token_range(0, 10).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_token_store(documents(spark, ROWS[:1]), store.path)
