"""End-to-end pipeline tests on a synthetic corpus with known cases for each filter."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rentlens.storage import materialize_as_parquet
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    reference_token_ids,
    with_conflicting_columns,
)

CLEAN_DOCS = [(n, random_text(n, 120), "aa") for n in range(1000, 1300)]
TOXIC_DOCS = [
    (n, f"{random_text(n, 50)} idiot {random_text(-n, 50)} stupid", "aa")
    for n in range(2000, 2040)
]
LOW_QUALITY_DOCS = [
    (n, random_text(n, n % 100) + "$$$ ".join(random_text(n, 80).upper().split()), "aa")
    for n in range(3000, 3040)
]
DUPLICATE_DOCS = [
    (4000, CLEAN_DOCS[0][1], "aa"),
    (4001, CLEAN_DOCS[1][1].replace(" ", "\n", 5), "aa"),
]
CONTAMINATED_DOCS = [(5000, f"{random_text(5000, 90)} {random_text(7, 30)}", "aa")]


@pytest.fixture
def folder(spark, tmp_path):
    labels = [
        {"doc_id": n, "quality": int(n < 3000), "toxic": int(n // 1000 == 2)}
        for n, *_ in CLEAN_DOCS + TOXIC_DOCS + LOW_QUALITY_DOCS
    ]
    pq.write_table(pa.Table.from_pylist(labels[::2]), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [random_text(7, 30)]}),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def test_each_stage_removes_only_expected_documents(spark, folder):
    rows = (
        CLEAN_DOCS
        + TOXIC_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + EDGE_CASE_ROWS
    )
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(folder / "documents.parquet")
    )
    docs_df, removed_ids = spark.read.parquet(str(folder / "documents.parquet")), {}
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize_as_parquet(stage(spark, docs_df, str(folder)))
        assert filtered_df.dtypes == docs_df.dtypes
        removed_ids[name] = {
            row.doc_id
            for row in docs_df.select("doc_id")
            .exceptAll(filtered_df.select("doc_id"))
            .collect()
        }
        docs_df = filtered_df
    assert removed_ids["toxicity"] == {n for n, *_ in TOXIC_DOCS}
    assert removed_ids["quality"] <= {n for n, *_ in LOW_QUALITY_DOCS}
    assert len(removed_ids["quality"]) >= 25
    assert removed_ids["near_duplicates"] == {4000, 4001, 101, 102, 108}
    assert removed_ids["decontamination"] == {5000}
    sequences = pack_stage(spark, docs_df, str(folder)).collect()
    assert sum(row.n_tokens for row in sequences) == sum(
        len(reference_token_ids(row.text, 2)) for row in docs_df.collect()
    )


def test_empty_corpus_returns_no_sequences(spark, folder):
    documents(spark, []).write.parquet(str(folder / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(folder)).isEmpty()
