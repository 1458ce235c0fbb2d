"""DuckDB SQL for the expected output of the jobs in ``streams`` once all input has been processed."""

from rentlens.plans.common_sql import PARSED_EXPORTS_CTE

EXPORT_FILE_REPORT = f"""
WITH {PARSED_EXPORTS_CTE}, checked AS (SELECT *, (percent_leased < 0 OR percent_leased > 100 OR rba <= 0) IS NOT TRUE AS ok
    FROM parsed)
SELECT export_file, min(exported_at) AS first_exported_at, count(*) AS received, count(*) FILTER (ok) AS accepted,
       count(*) FILTER (NOT ok) AS rejected, count(*) FILTER (ok AND rent IS NULL) AS without_rent,
       count(*) FILTER (ok AND (rent < 0.5 OR rent > 200)) AS odd_rent,
       count(*) FILTER (ok AND market_name IS NULL) AS without_market, avg(rent) FILTER (ok) AS mean_rent
FROM checked GROUP BY export_file
"""

LATEST_LISTINGS = f"""
WITH {PARSED_EXPORTS_CTE}
SELECT row_id, property_address, market_name, rent, last_sale_date, count(*) OVER address AS times_seen,
       max(exported_at) OVER address AS last_exported_at
FROM parsed WHERE rent IS NOT NULL WINDOW address AS (PARTITION BY property_address)
QUALIFY row_number() OVER (PARTITION BY property_address ORDER BY last_sale_date DESC NULLS LAST, row_id) = 1
"""

WEEKLY_ACCURACY = """
WITH once AS (
    SELECT DISTINCT *, CASE WHEN isfinite(actual) AND isfinite(predicted) THEN actual - predicted END AS e
    FROM rent_predictions
)
SELECT run_id, date_trunc('week', make_timestamp(epoch_us(scored_at)))::DATE AS week_start,
       coalesce(market_name, 'Unknown Market') AS market_name, count(*) AS predictions, count(e) AS compared,
       avg(abs(e)) AS mae, avg(e) AS bias, count(*) FILTER (abs(e) > 0.15 * abs(actual)) AS needs_review
FROM once LEFT JOIN property_records USING (property_id) GROUP BY 1, 2, 3
"""
