"""Detect target leakage and columns that appear to have been computed before the train/val/test split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rentlens.audits.findings import Finding
from rentlens.columns import IS_TRAIN, MEASURE_COLUMNS, RENT_LEAKAGE_COLUMNS, SPLITS
from rentlens.functions.numeric import correlation, dispersion
from rentlens.functions.sql import classify, null_as_false, is_in
from rentlens.operators.frames import (
    aggregate,
    double_cast_exprs,
    derive_columns,
    create_local_df,
    melt,
    existing_columns,
    project,
)

# Column name substrings that suggest a statistic computed over the full dataset.
PRECOMPUTED_NAME_PATTERNS = (
    "_scaled",
    "_normalized",
    "_encoded",
    "_mean",
    "_std",
    "_median",
    "cluster",
    "pca",
    "embedding",
)


def check_precomputed_columns(columns: Sequence[str]) -> list[Finding]:
    """Return a warning for each column whose name suggests it was computed across all splits."""
    suspect_columns = (
        name
        for name in columns
        if any(pattern in name.lower() for pattern in PRECOMPUTED_NAME_PATTERNS)
    )
    return [Finding("precomputed_feature", name, "warning") for name in suspect_columns]


def scan_target_leakage(records: DataFrame, target: str = "rent") -> DataFrame:
    """Correlate each measure with the target on the train split, and flag near-equal standard deviations across splits."""
    measures = [
        name for name in existing_columns(records, MEASURE_COLUMNS) if name != target
    ]
    unpivoted_df = melt(
        records.filter(is_in("split", SPLITS)),
        ["split", target],
        double_cast_exprs(measures),
        "column_name",
        "value",
    )
    pairs_df = derive_columns(
        unpivoted_df.filter("value IS NOT NULL"),
        y=f"IF({IS_TRAIN}, {target}, NULL)",
        x="IF(y IS NOT NULL, value, NULL)",
    )
    stddev_exprs = {
        f"{split}_std": dispersion(f"IF(split = '{split}', value, NULL)", "stddev_samp")
        for split in SPLITS
    }
    stats_df = aggregate(
        pairs_df,
        ["column_name"],
        n="count(x)",
        correlation=f"IF(count(x) > 10, {correlation('x', 'y')}, NULL)",
        **stddev_exprs,
    )
    column_names_df = create_local_df(
        records.sparkSession, [[name] for name in measures], "column_name string"
    )
    stddevs_match = " AND ".join(
        f"abs({split}_std - train_std) < 0.01D * train_std" for split in ("val", "test")
    )
    return project(
        column_names_df.join(stats_df, "column_name", "left"),
        "column_name",
        n="coalesce(n, 0)",
        correlation="correlation",
        level=classify(
            {
                "error": "abs(correlation) > 0.99D",
                "warning": f"abs(correlation) > 0.7D AND {is_in('column_name', RENT_LEAKAGE_COLUMNS)}",
            },
            "ok",
        ),
        **{name: name for name in stddev_exprs},
        same_spread=null_as_false(
            f"train_std > 0 AND train_std != 1 AND {stddevs_match}"
        ),
    )
