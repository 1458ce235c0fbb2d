"""DuckDB SQL equivalents of the ``opportunities`` queries."""

from rentlens.plans.common_sql import RECORDS_CTE, REQUESTS_CTE, SPECIAL_TYPES

_SCORES_CTE = """
scores AS (
    SELECT property_id, prediction_id, actual, predicted, predicted - actual AS rent_diff,
           rent_diff / actual * 100 AS upside_pct, least(100, greatest(-100, 2 * upside_pct)) AS score,
           CASE WHEN score > 20 THEN 'Strong Buy' WHEN score > 10 THEN 'Buy' WHEN score >= -10 THEN 'Fair Value'
                WHEN score >= -20 THEN 'Avoid' ELSE 'Strong Avoid' END AS category
    FROM rent_predictions WHERE isfinite(predicted) AND isfinite(actual) AND actual <> 0
    QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY scored_at DESC, prediction_id DESC) = 1
)"""

OPPORTUNITY_SCORES = f"""
WITH {_SCORES_CTE}
SELECT *, CASE WHEN score > 10 THEN 'BUY' WHEN score >= -10 THEN 'HOLD/MONITOR' ELSE 'PASS' END AS action,
       CASE WHEN abs(score) > 20 THEN 'High' WHEN score > 10 THEN 'Medium-High' ELSE 'Medium' END AS conviction,
       CASE WHEN score > 20 THEN 'Immediate' WHEN score > 10 THEN '30-60 days' WHEN score >= -10 THEN 'As needed'
            ELSE 'N/A' END AS timeline
FROM scores
"""

WEIGHTED_OPPORTUNITIES = f"""
WITH {_SCORES_CTE}
SELECT property_id, prediction_id, score, category,
       CASE WHEN predicted > 20 THEN 'LOW'
            WHEN predicted > 15 OR secondary_type IN {SPECIAL_TYPES} OR year_built IS NULL OR year_built > 2015
                 OR r.market_name IS NULL OR is_small THEN 'MEDIUM' ELSE 'HIGH' END AS confidence,
       (CASE confidence WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 0.7 ELSE 0.4 END)::DOUBLE AS weight,
       score * weight AS weighted_score,
       CASE WHEN weighted_score > 20 THEN 'Strong Buy' WHEN weighted_score > 10 THEN 'Buy'
            WHEN weighted_score >= -10 THEN 'Fair Value' WHEN weighted_score >= -20 THEN 'Avoid'
            ELSE 'Strong Avoid' END AS weighted_category,
       weighted_category <> category AS is_changed
FROM scores LEFT JOIN property_records r USING (property_id) LEFT JOIN markets m ON m.market_name = r.market_name
"""

DISTRESS_FLAGS = f"""
WITH {RECORDS_CTE}
SELECT property_id, (vacancy_pct > 20) IS TRUE AS high_vacancy, (days_on_market > 90) IS TRUE AS extended_dom,
       (percent_leased < 70) IS TRUE AS low_occupancy,
       (year_built < 1995 AND coalesce(year_renovated, year_built) < 2005) IS TRUE AS deferred_maintenance,
       high_vacancy::INT + extended_dom::INT + low_occupancy::INT + deferred_maintenance::INT AS distress_count,
       distress_count >= 2 AS is_distressed
FROM records
"""

VALUE_ADD_FLAGS = f"""
WITH {RECORDS_CTE}, {_SCORES_CTE}
SELECT property_id, upside_pct, (upside_pct > 10) IS TRUE AS has_rent_upside,
       (year_built < 2000) IS TRUE AS renovation_candidate, year_renovated IS NULL AS never_renovated,
       (renovation_candidate AND never_renovated AND upside_pct > 5) IS TRUE AS renovation_opportunity,
       (percent_leased < 80 AND upside_pct > 5) IS TRUE AS lease_up_opportunity,
       has_rent_upside::INT + renovation_candidate::INT + renovation_opportunity::INT + lease_up_opportunity::INT
           AS value_add_score,
       value_add_score >= 2 AS is_value_add
FROM records LEFT JOIN scores USING (property_id)
"""

_FLAGGED_CTE = f"""
{_SCORES_CTE}, flagged AS (
    SELECT scores.*, property_address, market_name, is_distressed, is_value_add FROM scores
    LEFT JOIN property_records USING (property_id) LEFT JOIN ({DISTRESS_FLAGS}) USING (property_id)
    LEFT JOIN ({VALUE_ADD_FLAGS}) USING (property_id)
)"""

PORTFOLIO_SUMMARY = f"""
WITH {_FLAGGED_CTE}
SELECT coalesce(f.category, 'All') AS category, count(*) AS n, count(*) / (SELECT count(*) FROM flagged) AS share,
       avg(score) AS mean_score, avg(upside_pct) AS mean_upside_pct, count(*) FILTER (is_distressed) AS distressed,
       count(*) FILTER (is_value_add) AS value_add
FROM flagged f GROUP BY ROLLUP (f.category) HAVING count(*) > 0
"""

MARKET_OPPORTUNITIES = f"""
WITH {_FLAGGED_CTE}
SELECT market_name, count(*) AS n, avg(score) AS mean_score, avg(upside_pct) AS mean_upside_pct,
       avg(actual) AS mean_actual,
       avg(predicted) AS mean_predicted, row_number() OVER (ORDER BY avg(score) DESC, market_name)::INT AS rank,
       first(property_id ORDER BY score DESC, property_id) AS best_property_id, max(score) AS best_score
FROM flagged WHERE market_name IS NOT NULL GROUP BY market_name
"""

SHORTLISTS = f"""
WITH {_FLAGGED_CTE}
SELECT scope, property_id,
       row_number() OVER (PARTITION BY scope, if(scope = 'market', market_name, '') ORDER BY score DESC,
           property_id)::INT
           AS rank,
       property_address, market_name, actual, predicted, upside_pct, score
FROM flagged, (SELECT unnest(['overall', 'market']) AS scope)
WHERE score > 20 AND is_distressed AND is_value_add AND (scope = 'overall' OR market_name IS NOT NULL)
QUALIFY rank <= 20
"""

_TIMING_CLASS_INDEX = "1 + (d > 7)::INT + (d > 30)::INT + (d > 90)::INT"
_TIMING_CLASS_EXPR = (
    f"['Quick Sale', 'Normal', 'Slow', 'Extended'][{_TIMING_CLASS_INDEX}] AS timing"
)
MARKET_TIMING = f"""
WITH {REQUESTS_CTE}, forecast AS (
    SELECT *, vacancy_pct AS v, 2025 - year_built AS age, round(greatest(0, 3
        + CASE WHEN v >= 30 THEN 0.8 * (v - 30) + 10 WHEN v >= 15 THEN 0.5 * (v - 15) + 3 WHEN v >= 5 THEN 0.2 * (v - 5)
               WHEN v < 5 THEN -2 ELSE 0 END
        + CASE star_rating WHEN 1 THEN 8 WHEN 2 THEN 4 WHEN 4 THEN -1 WHEN 5 THEN -3 ELSE 0 END
        + CASE WHEN age > 50 THEN 10 WHEN age > 30 THEN 5 WHEN age > 15 THEN 2 WHEN age <= 5 THEN -2 ELSE 0 END
        + CASE WHEN rba >= 500000 THEN 15 WHEN rba >= 200000 THEN 8 WHEN rba >= 100000 THEN 4 WHEN rba >= 50000 THEN 2
            ELSE 0 END
        + CASE WHEN secondary_type IN {SPECIAL_TYPES} THEN 7
               WHEN secondary_type IN ('Warehouse', 'Distribution', 'Flex') THEN -2 ELSE 0 END
        + CASE WHEN asking_rent > 20 THEN 5 WHEN asking_rent > 15 THEN 2 WHEN asking_rent < 8 THEN -2 ELSE 0 END), 1)
            AS d
    FROM requests
)
SELECT request_id, d::DOUBLE AS predicted_days, {_TIMING_CLASS_EXPR},
       if(v > 15, 1, 0) + if(age > 40, 1, 0) + if(star_rating <= 2, 1, 0) + if(rba > 200000, 1, 0) AS slowing_factors,
       if(v < 5, 1, 0) + if(age < 10, 1, 0) + if(star_rating >= 4, 1, 0) AS speeding_factors
FROM forecast
"""

BIDDING_STRATEGY = f"""
WITH latest AS (
    SELECT *, greatest(predicted, 0) AS d FROM dom_predictions WHERE isfinite(predicted)
    QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY scored_at DESC, prediction_id DESC) = 1
)
SELECT property_id, prediction_id, round_even(d, 1) AS predicted_days, {_TIMING_CLASS_EXPR},
       ['High', 'Medium', 'Low', 'Very Low'][{_TIMING_CLASS_INDEX}] AS urgency,
       ['+2-5%', '0%', '-5-10%', '-10-20%'][{_TIMING_CLASS_INDEX}] AS bid_premium,
       ['Low', 'Medium', 'High', 'Very High'][{_TIMING_CLASS_INDEX}] AS negotiation_power
FROM latest
"""

TIMING_FACTORS = """
WITH factors (request_id, factor, effect) AS (
    SELECT request_id, 'high_vacancy', 'slowing' FROM valuation_requests WHERE vacancy_pct > 15
    UNION ALL SELECT request_id, 'old_building', 'slowing' FROM valuation_requests WHERE year_built < 1985
    UNION ALL SELECT request_id, 'low_rating', 'slowing' FROM valuation_requests WHERE star_rating <= 2
    UNION ALL SELECT request_id, 'very_large', 'slowing' FROM valuation_requests WHERE rba > 200000
    UNION ALL SELECT request_id, 'low_vacancy', 'speeding' FROM valuation_requests WHERE vacancy_pct < 5
    UNION ALL SELECT request_id, 'new_building', 'speeding' FROM valuation_requests WHERE year_built > 2015
    UNION ALL SELECT request_id, 'high_rating', 'speeding' FROM valuation_requests WHERE star_rating >= 4
)
SELECT request_id, coalesce(factor, 'none') AS factor, coalesce(effect, 'neutral') AS effect
FROM valuation_requests LEFT JOIN factors USING (request_id)
"""
