"""Profile derived features and validate the invariant of each feature family."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rentlens.features.matrix import RANDOMLY_IMPUTED_FEATURES
from rentlens.features.ratios import RATIO_FEATURES
from rentlens.features.temporal import TEMPORAL_FEATURES
from rentlens.functions.numeric import is_finite, dispersion
from rentlens.functions.sql import case_when, literal, translate
from rentlens.operators.frames import (
    conform_to_schema,
    derive_columns,
    melt,
    numeric_columns,
    project,
    totals,
)
from rentlens.operators.quantiles import Quantile, summarize
from rentlens.storage import materialize_as_parquet


def feature_family(name: str) -> str:
    """Return a derived feature's family based on its name, falling back to the step that produces it."""
    family_matches = {
        "missing_flag": name.endswith("_was_missing"),
        "outlier_flag": "_is_outlier_" in name,
        "target_encoding": name.endswith("_target_encoded"),
        "frequency": name.endswith("_frequency"),
        "log": name.startswith("log_"),
        "interaction": name.endswith("_interaction"),
        "ratio": name in RATIO_FEATURES,
        "temporal": name in TEMPORAL_FEATURES,
    }
    return next(
        (family for family, is_match in family_matches.items() if is_match),
        "geospatial",
    )


def audit_features(df: DataFrame, stored_columns: Sequence[str]) -> DataFrame:
    """Profile numeric features not in ``stored_columns`` and count violations of their family's invariant.

    Flags must be 0 or 1, logs non-negative, ratios finite, and target encodings close to the observed rent range.
    """
    features = [
        name
        for name in numeric_columns(df)
        if name not in (*stored_columns, *RANDOMLY_IMPUTED_FEATURES)
    ]
    df = materialize_as_parquet(
        conform_to_schema(df, dict.fromkeys(["rent", *features], "double"))
    )
    rent_stats = totals(
        df, rows="count(*)", low="0.5D * min(rent)", high="1.5D * max(rent)"
    )
    is_non_binary = "value NOT IN (0, 1)"
    violation_conditions = {
        "missing_flag": is_non_binary,
        "outlier_flag": is_non_binary,
        "log": "value < 0",
        "ratio": f"NOT {is_finite('value')}",
        "target_encoding": f"value NOT BETWEEN {literal(rent_stats['low'])} AND {literal(rent_stats['high'])}",
    }
    aggregations = {
        "null_count": "count_if(value IS NULL)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "mean_value": "avg(value)",
        "median_value": Quantile("value"),
        "std_value": dispersion("value", "stddev_samp"),
    }
    stats_df = summarize(
        melt(df, [], features, "feature", "value"),
        ["feature"],
        aggregations
        | {
            f"as_{family}": f"count_if({condition})"
            for family, condition in violation_conditions.items()
        },
        largest_group=rent_stats["rows"],
    )
    return project(
        derive_columns(
            stats_df,
            family=translate(
                "feature", {name: feature_family(name) for name in features}
            ),
        ),
        "feature",
        "family",
        *aggregations,
        violations=case_when(
            {
                f"family = {literal(family)}": f"as_{family}"
                for family in violation_conditions
            },
            0,
        ),
    )
