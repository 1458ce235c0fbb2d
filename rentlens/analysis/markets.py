"""Summary statistics for the building inventory in each market."""

from pyspark.sql import DataFrame

from rentlens.functions.grading import type_group
from rentlens.operators.frames import aggregate, derive_columns, project
from rentlens.operators.quantiles import Quantile, summarize


def profile_markets(records: DataFrame) -> DataFrame:
    """Return one row per market and building type, with the type's count and market-level size, rents and centroid."""
    with_market_df = derive_columns(
        records.filter("market_name IS NOT NULL"),
        secondary_type="coalesce(secondary_type, 'unknown')",
    )
    aggregations = {
        "n": "count(*)",
        "mean_rent": "avg(rent)",
        "median_rent": Quantile("rent"),
        "min_rent": "min(rent)",
        "max_rent": "max(rent)",
        "mean_rba": "avg(rba)",
        "center_latitude": "avg(latitude)",
        "center_longitude": "avg(longitude)",
    }
    type_counts_df = aggregate(
        with_market_df, ["market_name", "secondary_type"], type_count="count(*)"
    )
    market_stats_df = summarize(with_market_df, ["market_name"], aggregations)
    profile_df = derive_columns(
        type_counts_df, type_group=type_group("secondary_type")
    ).join(market_stats_df, "market_name")
    return project(
        profile_df,
        "market_name",
        "secondary_type",
        "type_group",
        "type_count",
        *aggregations
    )
