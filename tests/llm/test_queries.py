"""Tests for the corpus queries on the sample tables, checked against SQL, plain Python or held-out labels."""

import struct
import zlib

import pytest

from rentlens.cli import main, discover_plans
from rentlens.llm import queries, queries_sql
from tests.helpers import assert_same_rows, collect_by_key
from tests.llm.corpora import run_sql, read_sample_rows, reference_token_ids
from tests.llm.test_simhash import reference_simhash


@pytest.fixture(scope="module")
def docs(data_dir):
    return {row["doc_id"]: row for row in read_sample_rows(data_dir, "documents")}


@pytest.fixture(scope="module")
def labels(data_dir):
    return {row["doc_id"]: row for row in read_sample_rows(data_dir, "labels")}


def checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def share(outcomes):
    outcomes = list(outcomes)
    return sum(outcomes) / len(outcomes)


def test_benchmark_overlap_matches_sql(spark, data_dir):
    expected = run_sql(queries_sql.BENCHMARK_OVERLAP, data_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, data_dir).toArrow(), expected)


def test_embedding_duplicates_match_sql(spark, data_dir):
    expected = run_sql(queries_sql.EMBEDDING_DUPLICATES, data_dir)
    assert_same_rows(queries.embedding_duplicates(spark, data_dir).toArrow(), expected)


def test_shards_include_every_document(spark, data_dir, docs):
    actual = collect_by_key(queries.document_shards(spark, data_dir), "doc_id")
    texts = {doc_id: row["text"].encode() for doc_id, row in docs.items()}
    digests = {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in actual.items()
    }
    assert digests == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {
        row["grown_shard"]
        for row in actual.values()
        if row["grown_shard"] != row["shard"]
    } == {8}


def test_exact_duplicates_share_a_simhash_group(spark, data_dir, docs):
    actual = collect_by_key(queries.simhash_groups(spark, data_dir), "doc_id")
    text_group_pairs = {
        (row["text"], actual[doc_id]["component_id"]) for doc_id, row in docs.items()
    }
    assert len(text_group_pairs) == len(dict(text_group_pairs)) < len(docs)
    for doc_id, row in docs.items():
        assert (
            actual[doc_id]["fingerprint"]
            == f"{reference_simhash(row['text']) % 2**64:016x}"
        )


def test_stored_and_packed_token_checksums_match_reference_tokenizer(
    spark, data_dir, docs
):
    stored = collect_by_key(queries.stored_tokens(spark, data_dir), "doc_id")
    start = 0
    for doc_id in sorted(docs):
        ids = reference_token_ids(docs[doc_id]["text"], 1)
        assert stored[doc_id] == {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": checksum(ids),
        }
        start += len(ids)
    chunks = queries.packed_pieces(spark, data_dir).collect()
    assert (
        sum(chunk.length for chunk in chunks)
        == start
        > 0.98 * 4096 * len({chunk.sequence_id for chunk in chunks})
    )
    for chunk in chunks:
        assert chunk.ids_crc32 == checksum(
            reference_token_ids(docs[chunk.doc_id]["text"], 2)[chunk.start :][
                : chunk.length
            ]
        )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, data_dir, docs, labels
):
    actual = collect_by_key(queries.toxicity_scores(spark, data_dir), "doc_id")
    assert {n: row["held_out"] for n, row in actual.items()} == {
        n: zlib.crc32(b"%d" % n) % 3 == 1 for n in docs
    }
    held_out = [
        (actual[n]["predicted"], row["toxic"])
        for n, row in labels.items()
        if actual[n]["held_out"]
    ]
    assert share(predicted for predicted, toxic in held_out if toxic) >= 0.8
    assert share(predicted for predicted, toxic in held_out if not toxic) <= 0.02


def test_language_detection_accuracy_on_held_out_documents(spark, data_dir, docs):
    actual = collect_by_key(queries.document_languages(spark, data_dir), "doc_id")
    assert {n: row["held_out"] for n, row in actual.items()} == {
        n: zlib.crc32(b"%d" % n) % 5 == 0 for n in docs
    }
    assert (
        share(
            row["lang_pred"] == docs[doc_id]["lang"]
            for doc_id, row in actual.items()
            if row["held_out"]
        )
        >= 0.98
    )


def test_quality_filter_keeps_high_quality_and_drops_most_low_quality_documents(
    spark, data_dir, docs, labels
):
    actual = collect_by_key(queries.document_quality(spark, data_dir), "doc_id")
    assert actual.keys() == docs.keys()
    assert (
        share(
            actual[doc_id]["keep"] for doc_id, row in labels.items() if row["quality"]
        )
        >= 0.98
    )
    assert (
        share(
            actual[doc_id]["keep"]
            for doc_id, row in labels.items()
            if not row["quality"]
        )
        <= 0.5
    )


def test_queries_are_exposed_as_cli_commands(spark, data_dir, docs, tmp_path):
    assert discover_plans([queries]).keys().isdisjoint({"read_table", "toxicity_model"})
    assert (
        main(
            [
                "document_shards",
                data_dir,
                "--shards",
                "3",
                "--result",
                str(tmp_path / "out"),
            ],
            [queries],
        )
        == 0
    )
    shards = [row.shard for row in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert (len(shards), set(shards)) == (len(docs), {0, 1, 2})
