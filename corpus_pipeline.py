"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory, which also contains the
``labels`` and ``benchmark`` tables. The first four stages only filter rows and preserve the input schema.
Null text is treated as empty, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from rentlens.llm.decontamination import decontaminate
from rentlens.llm.packing import pack_documents
from rentlens.llm.quality import drop_low_quality
from rentlens.llm.queries import read_table, toxicity_model
from rentlens.llm.simhash import drop_near_duplicates
from rentlens.llm.toxicity import drop_toxic
from rentlens.operators.partitions import repartition_if_small
from rentlens.storage import materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.7 or higher by the toxicity model for ``sf_dir``. Documents with no words are kept."""
    return drop_toxic(repartition_if_small(docs), toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity exceeds their language's threshold. All are kept if there are no labels."""
    return drop_low_quality(
        repartition_if_small(docs), read_table(spark, sf_dir, "labels")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near duplicates. Identical rows collapse to one."""
    return drop_near_duplicates(repartition_if_small(docs), shingle=3, distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 4,096-token sequences. Return one row per sequence, with its ``doc_ids``."""
    return pack_documents(docs).selectExpr("*", "pieces.doc_id AS doc_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
