"""Feature attribution for logged predictions, using saved feature weights when the model is no longer available."""

from pyspark.sql import DataFrame

from rentlens.analysis.predictions import join_property_records
from rentlens.columns import MEASURE_COLUMNS
from rentlens.functions.numeric import is_finite
from rentlens.functions.sql import literal
from rentlens.operators.frames import derive_columns, existing_columns, project
from rentlens.operators.joins import lookup_join, materialize_for_reuse
from rentlens.operators.ranking import over, top_per_group

BASE_RENT = 12.43
MIN_IMPACT = 0.005


def attribute_by_weights(
    predictions: DataFrame,
    weights: DataFrame,
    records: DataFrame,
    base_rent: float = BASE_RENT,
    top_n: int = 10,
) -> DataFrame:
    """Attribute each prediction's difference from the base rent to its run's ``top_n`` most important features.

    A feature with a negative value in the property record gets a negative impact. Impacts are
    proportional to the weights, so features are ranked once per run rather than once per prediction.
    """
    measures = existing_columns(records, MEASURE_COLUMNS)
    with_total_df = derive_columns(
        weights, total=f"sum(importance) {over(['run_id'])}"
    ).filter("total > 0")
    top_features_df = derive_columns(
        top_per_group(
            with_total_df, ["run_id"], ["abs(importance) DESC", "feature"], top_n
        ),
        measure=f"int(array_position({literal(measures)}, feature))",
    )
    # Keep the join small: pack the signs into one bitmask column and join only the few records with a negative value.
    bitmask_expr = " + ".join(
        f"IF({name} < 0, {1 << bit_index}L, 0L)"
        for bit_index, name in enumerate(measures, 1)
    )
    negatives_df = project(records, "property_id", negative_bits=bitmask_expr).filter(
        "negative_bits > 0"
    )
    with_bitmask_df = join_property_records(
        predictions.filter(is_finite("predicted")), negatives_df, ["negative_bits"]
    )
    contributions_df = derive_columns(
        lookup_join(
            with_bitmask_df, materialize_for_reuse(top_features_df), ["run_id"], "inner"
        ),
        portion=f"(predicted - {literal(base_rent)}) * importance / total",
    )
    return project(
        contributions_df.filter(f"abs(portion) > {literal(MIN_IMPACT)}"),
        "prediction_id",
        "rank",
        "feature",
        impact="IF(bit_get(negative_bits, measure) = 1, -abs(portion), portion)",
    )
