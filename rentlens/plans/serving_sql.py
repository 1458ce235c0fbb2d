"""DuckDB SQL equivalents of the queries in ``serving``."""

from rentlens.plans.common_sql import MARKET_CENTERS_CTE, RECORDS_CTE, REQUESTS_CTE

REQUEST_ERRORS = f"""
WITH {REQUESTS_CTE}, known AS (
    SELECT list(DISTINCT market_name) AS known_markets, list(DISTINCT secondary_type) AS known_types
    FROM property_records WHERE split = 'train'
)
SELECT request_id, concat_ws(',',
           if(market_name IS NULL, 'missing_market', NULL), if(secondary_type IS NULL, 'missing_type', NULL),
           if(rba IS NULL, 'missing_rba', NULL), if(year_built IS NULL, 'missing_year', NULL),
           if(rba <= 0, 'rba_not_positive', NULL), if(rba > 10000000, 'rba_too_large', NULL),
           if(year_built < 1800, 'year_too_old', NULL), if(year_built > 2025, 'year_in_future', NULL),
           if(latitude < 24 OR latitude > 50, 'latitude_range', NULL),
           if(longitude < -125 OR longitude > -65, 'longitude_range', NULL),
           if(stories <= 0, 'stories_not_positive', NULL),
           if(market_name <> '' AND NOT list_contains(known_markets, market_name), 'unknown_market', NULL),
           if(secondary_type <> '' AND NOT list_contains(known_types, secondary_type), 'unknown_type', NULL)) AS errors,
       if(errors = '', 0, len(string_split(errors, ',')))::INT AS error_count, errors = '' AS accepted
FROM requests, known
"""

REQUEST_COORDINATES = f"""
WITH {REQUESTS_CTE}, {RECORDS_CTE}, {MARKET_CENTERS_CTE}, sources AS (
    SELECT request_id, latitude, longitude, 'request' AS located_by, 1 AS preference FROM requests
    UNION ALL SELECT request_id, r.latitude, r.longitude, 'record', 2
        FROM requests JOIN records r ON picked_property_id = property_id WHERE r.latitude <> 0
    UNION ALL SELECT request_id, center_latitude, center_longitude, 'market', 3
        FROM requests JOIN centers USING (market_name)
    UNION ALL SELECT request_id, 42.3601, -71.0589, 'default', 4 FROM requests
)
SELECT * EXCLUDE (preference) FROM sources WHERE latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY preference) = 1
"""
