"""DuckDB SQL equivalents of the ``search`` queries. Nearest-neighbor searches use brute-force pairwise comparison."""

from rentlens.functions.address import ABBREVIATIONS
from rentlens.plans.common_sql import (
    RECORDS_CTE,
    REQUESTS_CTE,
    render_per_column,
    miles,
)


def _normalized(column: str) -> str:
    address_expr = (
        rf"regexp_replace(lower(coalesce({column}, '')), '^\s+|\s+$', '', 'g')"
    )
    for word, abbreviation in ABBREVIATIONS.items():
        address_expr = f"replace({address_expr}, ' {word}', ' {abbreviation}')"
    return rf"regexp_replace({address_expr}, '\s+', ' ', 'g')"


ADDRESS_MATCHES = f"""
WITH {RECORDS_CTE}, typed AS (SELECT *, {_normalized("query_text")} AS normalized_query FROM address_searches),
found AS (
    SELECT search_id, if(property_address = query_text, 'exact', 'normalized') AS kind, count(*) AS n,
           min(property_id) AS property_id
    FROM typed JOIN records ON normalized_query = {_normalized("property_address")} WHERE normalized_query <> ''
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY kind) = 1
)
SELECT search_id, normalized_query, coalesce(kind, 'none') AS match_kind, coalesce(n, 0) AS matches, property_id,
       property_address, market_name, rent
FROM typed LEFT JOIN found USING (search_id) LEFT JOIN records USING (property_id)
"""

_FEATURE_VECTOR_EXPR = """
[radians(coalesce(latitude, 0)), radians(coalesce(longitude, 0)), ln(1 + if(rba >= 0, rba, 1)) / 5,
 (coalesce(year_built, 1980) - 1900) / 125, coalesce(stories, 1) / 20] AS spot"""
_DISTANCE_EXPR = (
    f"sqrt({render_per_column('pow(a.spot[@] - b.spot[@], 2)', '12345', ' + ')})"
)

PORTFOLIO_NEIGHBORS = f"""
WITH {RECORDS_CTE}, stock AS (SELECT property_id, market_name, {_FEATURE_VECTOR_EXPR} FROM records)
SELECT a.property_id, row_number() OVER (PARTITION BY a.property_id ORDER BY {_DISTANCE_EXPR}, b.property_id)::INT AS rank,
       market_name, b.property_id AS neighbor_id, {_DISTANCE_EXPR} AS distance
FROM stock a JOIN stock b USING (market_name) WHERE a.property_id <> b.property_id QUALIFY rank <= 30
"""

REQUEST_COMPARABLES = f"""
WITH {RECORDS_CTE}, {REQUESTS_CTE}, nearest AS (
    SELECT request_id, property_id,
           row_number() OVER (PARTITION BY request_id ORDER BY {_DISTANCE_EXPR}, property_id) AS place
    FROM (SELECT *, {_FEATURE_VECTOR_EXPR} FROM requests) a JOIN (SELECT *, {_FEATURE_VECTOR_EXPR} FROM records) b USING (market_name)
    QUALIFY place <= 30
), scored AS (
    SELECT request_id, property_id, place, rent, rent * b.rba AS annual_revenue,
           {miles("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS miles,
           round(30 + if(a.secondary_type = b.secondary_type, 20, 0)
               + if(a.rba > 0, greatest(0, 20 * (1 - abs(b.rba - a.rba) / a.rba)), 0)
               + greatest(0, 15 * (1 - abs(b.year_built - coalesce(a.year_built, 2000)) / 50))
               + greatest(0, 10 * (1 - abs(b.stories - coalesce(a.stories, 3)) / 5))
               + greatest(0, 5 * (1 - miles / 50)) + 1e-9, 1) AS similarity
    FROM nearest JOIN requests a USING (request_id) JOIN records b USING (property_id)
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, place)::INT AS rank,
       property_id,
       similarity, miles, rent, annual_revenue,
       CASE WHEN similarity >= 80 THEN 'high' WHEN similarity >= 60 THEN 'medium' ELSE 'low' END AS match_band
FROM scored QUALIFY rank <= 10
"""

MARKET_STATISTICS = f"""
WITH {RECORDS_CTE}, mix AS (
    SELECT market_name, coalesce(secondary_type, 'unknown') AS secondary_type, count(*) AS type_count
    FROM records GROUP BY 1, 2
), figures AS (
    SELECT market_name, count(*) AS n, {render_per_column("@(rent) AS @_rent", ["mean", "median", "min", "max"])},
           avg(rba) AS mean_rba,
           avg(latitude) AS center_latitude, avg(longitude) AS center_longitude
    FROM records GROUP BY market_name
)
SELECT market_name, secondary_type,
       CASE WHEN secondary_type IN ('Warehouse', 'Distribution', 'Manufacturing', 'Truck Terminal') THEN 'industrial'
            WHEN secondary_type = 'Service' THEN 'service' WHEN secondary_type = 'Showroom' THEN 'retail'
            WHEN secondary_type IN ('Food Processing', 'Refrigeration/Cold Storage') THEN 'specialty' ELSE 'other' END
           AS type_group,
       type_count, figures.* EXCLUDE (market_name)
FROM mix JOIN figures USING (market_name)
"""
