"""Exact and fuzzy matching of user-entered addresses against property records."""

from pyspark.sql import DataFrame

from rentlens.functions.address import normalize_address
from rentlens.functions.sql import classify
from rentlens.operators.frames import aggregate, derive_columns, project
from rentlens.operators.fuzzy import DEFAULT_WINDOW_SIZE, find_best_matches
from rentlens.operators.joins import lookup_join, materialize_for_reuse
from rentlens.operators.ranking import top_per_group
from rentlens.storage import materialize

MIN_MATCH_SCORE = 30
# Suggestions are mostly weak matches that lie farther from their query, so they need a wider search window.
SUGGESTION_SEARCH_LIMIT = 256
_RESULT_COLUMNS = ("property_id", "property_address", "market_name", "rent")


def look_up_addresses(searches: DataFrame, records: DataFrame) -> DataFrame:
    """Resolve each search to the first record with an exact address match, falling back to a normalized match."""
    addresses = aggregate(
        records.filter("property_address IS NOT NULL"),
        ["property_address"],
        matches="count(*)",
        first=f"min(struct({', '.join(_RESULT_COLUMNS)}))",
    )
    normalized = derive_columns(
        addresses, normalized_query=normalize_address("property_address")
    )
    addresses = materialize_for_reuse(normalized).filter("normalized_query != ''")
    exact_lookup = project(
        addresses, query_text="property_address", exact_matches="matches", exact="first"
    )
    normalized_lookup = aggregate(
        addresses,
        ["normalized_query"],
        alike_matches="sum(matches)",
        alike="min(first)",
    )
    queries = derive_columns(searches, normalized_query=normalize_address("query_text"))
    return project(
        lookup_join(
            lookup_join(queries, exact_lookup, ["query_text"]),
            materialize_for_reuse(normalized_lookup),
            ["normalized_query"],
        ),
        "search_id",
        "normalized_query",
        match_kind=classify(
            {"exact": "exact_matches > 0", "normalized": "alike_matches > 0"}, "none"
        ),
        matches="coalesce(exact_matches, alike_matches, 0)",
        **{name: f"coalesce(exact, alike).{name}" for name in _RESULT_COLUMNS},
    )


def search_addresses(
    searches: DataFrame,
    records: DataFrame,
    top_k: int = 10,
    reach: int = DEFAULT_WINDOW_SIZE,
) -> DataFrame:
    """Return the ``top_k`` fuzzy address matches and their scores for each search of two or more characters.

    Queries and addresses are deduplicated before matching, so repeated values are not scored again.
    """
    queries = project(
        searches.filter("length(query_text) >= 2"),
        "search_id",
        query=normalize_address("query_text"),
    )
    addresses = project(
        records,
        "property_id",
        "property_address",
        text=normalize_address("property_address"),
    )
    # Records with the same address get the same score, so only the lowest ids per address can reach the top k.
    candidates = materialize(
        top_per_group(addresses.filter("text != ''"), ["text"], ["property_id"], top_k)
    )
    distinct_addresses = project(
        candidates.filter("rank = 1"), "text", text_id="property_id"
    )
    matches = find_best_matches(
        project(queries.filter("query != ''"), "query").distinct(),
        distinct_addresses,
        top_k,
        MIN_MATCH_SCORE,
        reach,
    )
    matched_records = lookup_join(
        materialize(matches), candidates.drop("rank"), ["text"], "inner"
    )
    hits = materialize_for_reuse(
        top_per_group(matched_records, ["query"], ["score DESC", "property_id"], top_k)
    )
    results = lookup_join(queries, hits, ["query"], "inner")
    return project(
        results, "search_id", "property_id", "property_address", "score", "rank"
    )


def suggest_buildings(
    searches: DataFrame, records: DataFrame, reach: int = SUGGESTION_SEARCH_LIMIT
) -> DataFrame:
    """Suggest up to ten buildings, with their quote form fields, for each search ``look_up_addresses`` can't resolve."""
    unresolved = look_up_addresses(searches, records).filter("match_kind = 'none'")
    hits = search_addresses(
        materialize(searches.join(unresolved, "search_id", "left_semi")),
        records,
        reach=reach,
    )
    form_fields = project(
        records,
        "property_id",
        "property_address",
        "market_name",
        "secondary_type",
        "rba",
        year_built="coalesce(year_built, 0)",
        stories="coalesce(stories, 0D)",
        latitude="latitude",
        longitude="longitude",
        rent="rent",
    )
    suggestions = hits.drop("property_address").join(form_fields, "property_id")
    return project(
        suggestions,
        "search_id",
        "rank",
        "property_id",
        "score",
        *form_fields.columns[1:],
    )
