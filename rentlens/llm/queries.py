"""Queries that run the corpus operators on a data directory and return compact results for storage and comparison.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` for a subset of them (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from rentlens.llm.decontamination import find_contamination
from rentlens.llm.embedding_dedup import embedding_groups
from rentlens.llm.language_id import identify_language, learn_profiles
from rentlens.llm.packing import list_pieces, pack_documents
from rentlens.llm.quality import rate_quality
from rentlens.llm.sharding import assign_shards, shard_for_key
from rentlens.llm.simhash import near_duplicate_groups
from rentlens.llm.texts import limit_arrow_batch_size
from rentlens.llm.token_store import token_ids_checksum, write_token_store
from rentlens.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from rentlens.operators.frames import project
from rentlens.operators.partitions import repartition_if_small
from rentlens.session import apply_job_settings
from rentlens.storage import new_temp_path

NUM_SHARDS = 8
# Holdout predicates: these documents are excluded from training so they can be used to measure accuracy.
IS_TOXICITY_HOLDOUT = "crc32(string(doc_id)) % 3 <=> 1"
IS_LANGUAGE_HOLDOUT = "crc32(string(doc_id)) % 5 <=> 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the session settings and read a table from the data directory, inferring the schema from its files."""
    apply_job_settings(spark)
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard, slot, size and checksum, and its shard after scaling to ``shards + 1``."""
    sharded_df = assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), shards
    )
    return project(
        sharded_df.withColumn("grown_shard", shard_for_key("doc_id", shards + 1)),
        "doc_id",
        size="coalesce(octet_length(text), 0) + 1L",
        text_crc32="crc32(coalesce(text, ''))",
        law="'key'",
        shard="shard",
        slot="slot",
        grown_shard="grown_shard",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(
        f"NOT {IS_TOXICITY_HOLDOUT}"
    )
    return train_toxicity_model(_load_documents(spark, data_dir), train_labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    scored_df = score_toxicity(
        _load_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return project(
        scored_df,
        "doc_id",
        held_out=IS_TOXICITY_HOLDOUT,
        score="score",
        predicted="predicted",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, with a digest of the matching item ids."""
    contamination_df = find_contamination(
        _load_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return project(
        contamination_df,
        "doc_id",
        "n_words",
        "n_hit",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(_load_documents(spark, data_dir))
    return project(
        groups_df,
        "doc_id",
        fingerprint="lower(lpad(hex(fingerprint), 16, '0'))",
        component_id="component_id",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the location of each document piece."""
    return list_pieces(pack_documents(_load_documents(spark, data_dir)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of good documents, and whether it passes the quality filter."""
    return rate_quality(
        _load_documents(spark, data_dir, "lang"), read_table(spark, data_dir, "labels")
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, token count and checksum."""
    store = write_token_store(
        read_table(spark, data_dir, "documents"),
        output_dir or new_temp_path(spark, "tokens"),
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", token_ids_checksum("tokens").alias("ids_crc32")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the minimum id in its group."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from profile training."""
    docs = _load_documents(spark, data_dir, "lang")
    predictions_df = identify_language(
        docs, learn_profiles(docs.filter(f"NOT {IS_LANGUAGE_HOLDOUT}"))
    )
    return project(
        predictions_df,
        "doc_id",
        held_out=IS_LANGUAGE_HOLDOUT,
        lang_pred="lang_pred",
        score="score",
    )


def _load_documents(
    spark: SparkSession, data_dir: str, *more_columns: str
) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    return repartition_if_small(
        docs.select("doc_id", "text", *more_columns), source=docs
    )
