"""Nearest-neighbor search for comparable buildings within a market."""

from pyspark.sql import DataFrame

from rentlens.functions.geo import haversine_miles
from rentlens.functions.sql import classify
from rentlens.operators.frames import derive_columns, project
from rentlens.operators.joins import lookup_join
from rentlens.operators.neighbors import nearest_neighbors
from rentlens.operators.ranking import top_per_group

NUM_CANDIDATES = 30
# Feature space for the candidate search: location, size, year built and stories, scaled to similar ranges.
FEATURE_EXPRS = {
    "north": "radians(coalesce(latitude, 0))",
    "east": "radians(coalesce(longitude, 0))",
    "bulk": "ln(1D + IF(rba >= 0, rba, 1)) / 5",
    "vintage": "(coalesce(year_built, 1980) - 1900D) / 125",
    "height": "coalesce(stories, 1) / 20D",
}
_ATTRIBUTE_COLUMNS = (
    "secondary_type",
    "rba",
    "year_built",
    "stories",
    "latitude",
    "longitude",
)


def find_request_comparables(
    requests: DataFrame, records: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` most similar records per request, from the ``3 * top_k`` nearest neighbors in its market.

    The similarity score is out of 100: 30 for the market, 20 for a matching type, and up to 20, 15, 10 and 5 for
    size, year built, stories and location respectively, each decaying linearly with the difference.
    """
    neighbors = nearest_neighbors(
        _project_features(requests, "request_id", "probe_id"),
        _project_features(records, "property_id", "point_id"),
        "market_name",
        FEATURE_EXPRS,
        3 * top_k,
    )
    request_attrs = project(
        requests,
        probe_id="request_id",
        **{f"asked_{name}": name for name in _ATTRIBUTE_COLUMNS},
    )
    candidates = lookup_join(
        neighbors.withColumnRenamed("rank", "nearness").join(request_attrs, "probe_id"),
        project(records, "rent", *_ATTRIBUTE_COLUMNS, point_id="property_id"),
        ["point_id"],
        "inner",
    )
    diff_by_weight = {
        20: "IF(asked_rba > 0, abs(rba - asked_rba) / asked_rba, NULL)",
        15: "abs(double(year_built) - coalesce(asked_year_built, 2000)) / 50",
        10: "abs(stories - coalesce(asked_stories, 3)) / 5",
        5: "miles / 50",
    }
    score_expr = " + ".join(
        f"greatest(0D, {weight} * (1 - {diff_expr}))"
        for weight, diff_expr in diff_by_weight.items()
    )
    scored = derive_columns(
        candidates,
        miles=haversine_miles(
            "asked_latitude", "asked_longitude", "latitude", "longitude"
        ),
        similarity=f"round(30 + IF(secondary_type = asked_secondary_type, 20, 0) + {score_expr} + 1e-9, 1)",
    )
    top_matches = top_per_group(
        scored, ["probe_id"], ["similarity DESC", "nearness"], top_k
    )
    return project(
        top_matches.withColumnsRenamed(
            {"probe_id": "request_id", "point_id": "property_id"}
        ),
        "request_id",
        "rank",
        "property_id",
        "similarity",
        "miles",
        "rent",
        annual_revenue="rent * rba",
        match_band=classify(
            {"high": "similarity >= 80", "medium": "similarity >= 60"}, "low"
        ),
    )


def find_portfolio_comparables(
    records: DataFrame, top_k: int = NUM_CANDIDATES
) -> DataFrame:
    """Return each record's ``top_k`` nearest neighbors in the same market, excluding the record itself."""
    neighbors = nearest_neighbors(
        _project_features(records, "property_id", "probe_id"),
        _project_features(records, "property_id", "point_id"),
        "market_name",
        FEATURE_EXPRS,
        top_k + 1,
    )
    top_neighbors = top_per_group(
        neighbors.filter("probe_id != point_id").drop("rank"),
        ["probe_id"],
        ["distance", "point_id"],
        top_k,
    )
    with_market = top_neighbors.join(
        project(records, "market_name", probe_id="property_id"), "probe_id"
    )
    return project(
        with_market.withColumnsRenamed(
            {"probe_id": "property_id", "point_id": "neighbor_id"}
        ),
        "property_id",
        "rank",
        "market_name",
        "neighbor_id",
        "distance",
    )


def _project_features(buildings: DataFrame, id_col: str, id_alias: str) -> DataFrame:
    return project(buildings, "market_name", **{id_alias: id_col}, **FEATURE_EXPRS)
