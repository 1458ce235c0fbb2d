"""Quality filter that drops documents with unusually high perplexity under a language model of trusted text.

Perplexity varies by language, so each language's threshold is a quantile over all its documents (after Wenzek et al.,
"CCNet", 2020). By default, the quantile is the fraction of good documents estimated from that language's labels.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.sql import literal
from rentlens.llm.kneser_ney import LanguageModel, train_language_model, with_perplexity
from rentlens.llm.texts import row_identity, temp_column_name
from rentlens.operators.frames import aggregate, derive_columns
from rentlens.operators.joins import lookup_join
from rentlens.operators.ranking import with_rank
from rentlens.storage import materialize_as_parquet

# Upper bound of the Wilson score interval (z = 2), so that languages with few labels have few documents rejected.
_GOOD_SHARE_UPPER_BOUND = "(good + 2 + 2 * sqrt(good * (labelled - good) / greatest(labelled, 1) + 1)) / (labelled + 4)"


def rate_quality(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Return each document's ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, language ``threshold`` and ``keep``.

    ``labels`` assigns a ``quality`` of 1 (good) or 0 to a subset of ids. If no ``model`` is given, one is trained on
    all good documents. Null labels are ignored, and an id with conflicting labels is treated as not good.

    Documents with a null language form their own group. All documents in a language without labels are kept, unless
    ``quantile`` is given. The threshold is inclusive. Empty or null text is scored as just the end token. Other
    columns are ignored.
    """
    scored_df = _score_documents(docs, labels, quantile, model)
    return scored_df.select(
        "identity.doc_id",
        "language.lang",
        "n_tokens",
        "perplexity",
        "threshold",
        "keep",
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Return the documents that pass ``rate_quality``, with their original columns."""
    join_key = temp_column_name("key")
    rejected_df = _score_documents(docs, labels, quantile, model).filter("NOT keep")
    rejected_df = materialize_as_parquet(
        rejected_df.select(F.struct("identity", "language").alias(join_key)).distinct()
    )
    keyed_df = docs.withColumn(
        join_key,
        F.struct(row_identity().alias("identity"), F.struct("lang").alias("language")),
    )
    return keyed_df.join(rejected_df, join_key, "left_anti").drop(join_key)


def _score_documents(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None,
    model: LanguageModel | None,
) -> DataFrame:
    if quantile is not None and not 0 < quantile <= 1:
        raise ValueError("quantile must be above 0 and at most 1")
    valid_labels_df = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
    doc_labels_df = materialize_as_parquet(
        aggregate(valid_labels_df, ["doc_id"], is_good="min(boolean(quality))")
    )
    if model is None:
        good_ids_df = doc_labels_df.filter("is_good").select("doc_id")
        model = train_language_model(
            lookup_join(
                docs.select("doc_id", "text"), good_ids_df, ["doc_id"], "left_semi"
            )
        )

    # Wrap the language in a struct to make joins on it null-safe.
    texts_df = docs.select(
        row_identity().alias("identity"), F.struct("lang").alias("language"), "text"
    )
    scored_df = materialize_as_parquet(with_perplexity(texts_df, model))
    label_counts_df = aggregate(
        derive_columns(scored_df, doc_id="identity.doc_id").join(
            doc_labels_df, "doc_id", "left"
        ),
        ["language"],
        labelled="double(count(is_good))",
        good="double(count_if(is_good))",
    )
    quantiles_df = materialize_as_parquet(
        derive_columns(
            label_counts_df,
            level=_GOOD_SHARE_UPPER_BOUND if quantile is None else literal(quantile),
        )
    )
    # Ranking uses range partitioning, so quantiles are exact without sending a whole language to one task.
    ranked_df = with_rank(scored_df, ["language"], ["perplexity", "identity"]).join(
        quantiles_df, "language"
    )
    thresholds_df = aggregate(
        ranked_df.filter("rank - 1 < level * group_rows"),
        ["language"],
        threshold="max(perplexity)",
    )
    return derive_columns(
        scored_df.join(materialize_as_parquet(thresholds_df), "language"),
        keep="perplexity <= threshold",
    )
