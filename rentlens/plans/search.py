"""Queries over the property records: address search, comparable buildings and market statistics."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.analysis.markets import profile_markets
from rentlens.serving.comparables import (
    find_portfolio_comparables,
    find_request_comparables,
)
from rentlens.serving.search import (
    SUGGESTION_SEARCH_LIMIT,
    look_up_addresses,
    search_addresses,
    suggest_buildings,
)
from rentlens.sources.tables import Tables


def address_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each address query to a property record by exact match, falling back to a normalized match."""
    tables = Tables(spark, data_dir)
    return look_up_addresses(tables["address_searches"], tables["property_records"])


def fuzzy_address_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten best fuzzy matches for each address query, tolerating typos and partial addresses."""
    tables = Tables(spark, data_dir)
    return search_addresses(tables["address_searches"], tables["property_records"])


def address_suggestions(
    spark: SparkSession, data_dir: str, reach: int = SUGGESTION_SEARCH_LIMIT
) -> DataFrame:
    """Suggest ten buildings for each unmatched address query, with the values that prefill the quote form.

    Low-similarity matches are included. The search is exhaustive; ``reach`` affects only performance.
    """
    tables = Tables(spark, data_dir)
    return suggest_buildings(
        tables["address_searches"], tables["property_records"], reach
    )


def market_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar buildings in the same market for each valuation request."""
    tables = Tables(spark, data_dir)
    return find_request_comparables(
        tables["valuation_requests"], tables["property_records"]
    )


def portfolio_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's thirty nearest comparable candidates, using exact nearest-neighbor search."""
    return find_portfolio_comparables(Tables(spark, data_dir)["property_records"])


def market_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each market's size, rents, centroid and building type distribution."""
    return profile_markets(Tables(spark, data_dir)["property_records"])
