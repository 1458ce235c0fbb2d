"""DuckDB SQL equivalents of the queries in ``accuracy``."""

from rentlens.plans.common_sql import (
    PREDICTION_ERRORS_CTE,
    UNPIVOTED_MEASURES_CTE,
    R2_EXPR,
    RECORDS_CTE,
    SPECIAL_TYPES,
    render_per_column,
)

_RUNS_CTE = """
runs AS (
    SELECT *, CASE WHEN json_valid(metadata_json) AND starts_with(trim(metadata_json), '{')
           THEN metadata_json::JSON END AS j
    FROM model_runs
), entries AS (
    SELECT run_id, place, entry ->> 'feature' AS feature, (entry ->> 'importance')::DOUBLE AS importance
    FROM (SELECT run_id, unnest(items) AS entry, generate_subscripts(items, 1) AS place
          FROM (SELECT run_id, json_extract(j, '$.top_features[*]') AS items FROM runs))
)"""
_METADATA_METRICS_TEMPLATE = """
coalesce(@ ->> 'mae', @ ->> 'MAE')::DOUBLE AS @_mae, coalesce(@ ->> 'r2', @ ->> 'R2', @ ->> 'R²')::DOUBLE AS @_r2"""
MODEL_REGISTRY = f"""
WITH {_RUNS_CTE}, sections AS (
    SELECT *, coalesce(json_extract(j, 'validation_metrics'), json_extract(j, 'val_metrics')) AS val,
           json_extract(j, 'test_metrics') AS test FROM runs
)
SELECT run_id, target_name, model_kind, j IS NOT NULL AS is_readable,
       {render_per_column("(j ->> '@')::BIGINT AS @", ["feature_count", "training_samples"])}, {render_per_column(_METADATA_METRICS_TEMPLATE, ["val", "test"])},
       (SELECT first(feature ORDER BY importance DESC, place) FROM entries WHERE run_id = sections.run_id)
           AS top_feature,
       row_number() OVER (PARTITION BY target_name, model_kind ORDER BY artifact_name DESC, run_id DESC) = 1
           AS is_latest
FROM sections
"""

WEIGHTED_ATTRIBUTION = f"""
WITH {_RUNS_CTE}, {RECORDS_CTE}, {UNPIVOTED_MEASURES_CTE}, weights AS (
    SELECT run_id, feature, arg_min(importance, place) AS weight, sum(weight) OVER (PARTITION BY run_id) AS total
    FROM entries GROUP BY run_id, feature
), impacts AS (
    SELECT prediction_id, feature, (predicted - 12.43) * weight / total AS plain,
           if(x < 0, -abs(plain), plain) AS impact
    FROM (SELECT DISTINCT * FROM rent_predictions WHERE isfinite(predicted)) p JOIN weights USING (run_id)
    LEFT JOIN cells ON cells.property_id = p.property_id AND column_name = feature WHERE total > 0
)
SELECT prediction_id, row_number() OVER (PARTITION BY prediction_id ORDER BY abs(impact) DESC, feature)::INT AS rank,
       feature, impact
FROM impacts WHERE abs(impact) > 0.005 QUALIFY rank <= 10
"""

_ACCURACY_METRICS = f"""
count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, {R2_EXPR} AS r2,
avg(100 * abs(e) / greatest(abs(actual), pow(2, -52))) AS mape"""
RENT_ACCURACY = f"""
WITH {PREDICTION_ERRORS_CTE}
SELECT run_id, coalesce(split, 'unknown') AS split, {_ACCURACY_METRICS},
       avg((actual <> 0 AND abs(e / actual) < 0.05)::INT) AS within_5pct,
       avg((actual <> 0 AND abs(e / actual) < 0.1)::INT) AS within_10pct, avg((abs(e) < 1)::INT) AS within_1_dollar
FROM compared GROUP BY 1, 2
"""

DAYS_ACCURACY = f"""
WITH compared AS (
    SELECT DISTINCT *, greatest(predicted, 0) - actual AS e
    FROM dom_predictions WHERE isfinite(actual) AND isfinite(predicted)
), figures AS (
    SELECT run_id, coalesce(split, 'unknown') AS split, count(*) AS n, avg(abs(e)) AS mae, median(abs(e)) AS median_ae,
           sqrt(avg(e * e)) AS rmse, {R2_EXPR} AS r2, {render_per_column("avg((abs(e) <= @)::INT) AS within_@_days", ["7", "30", "90"])}
    FROM compared GROUP BY 1, 2
)
SELECT *, split = 'val' AND row_number() OVER (PARTITION BY split ORDER BY median_ae, run_id) = 1 AS is_best
FROM figures
"""

_SPLIT_METRICS_CTE = f"""
{PREDICTION_ERRORS_CTE}, figures AS (SELECT run_id, split, avg(abs(e)) AS mae, {R2_EXPR} AS r2, avg(actual) AS rent
    FROM compared GROUP BY 1, 2)"""
OVERFITTING = f"""
WITH {_SPLIT_METRICS_CTE}
SELECT run_id, t.mae AS train_mae, v.mae AS val_mae, t.r2 AS train_r2, v.r2 AS val_r2,
       v.mae / nullif(t.mae, 0) AS mae_ratio, t.r2 - v.r2 AS r2_gap,
       CASE WHEN mae_ratio IS NULL OR mae_ratio > 1.3 THEN 'error' WHEN mae_ratio > 1.105 THEN 'warning' ELSE 'ok' END
           AS mae_level,
       CASE WHEN r2_gap > 0.15 THEN 'error' WHEN r2_gap > 0.1125 THEN 'warning' ELSE 'ok' END AS r2_level,
       t.r2 > 0.99 AS too_perfect, v.r2 < 0 AS worse_than_mean, 'error' NOT IN (mae_level, r2_level)
           AND v.r2 >= 0 AS passed
FROM figures t JOIN figures v USING (run_id) WHERE t.split = 'train' AND v.split = 'val'
"""

LEADERBOARD = f"""
WITH {_SPLIT_METRICS_CTE}
SELECT v.run_id, model_kind, v.mae AS val_mae, v.r2 AS val_r2, t.mae AS test_mae, t.r2 AS test_r2,
       row_number() OVER (ORDER BY v.r2 DESC, v.run_id)::INT AS rank,
       t.r2 < v.r2 - 0.05 OR t.mae > 1.1 * v.mae AS overfit_warning,
       CASE WHEN t.mae IS NULL THEN NULL
            WHEN abs(t.r2 - v.r2) < 0.05 AND abs(t.mae - v.mae) < 0.1 * v.mae THEN 'excellent'
            WHEN abs(t.r2 - v.r2) < 0.1 AND abs(t.mae - v.mae) < 0.2 * v.mae THEN 'good'
                ELSE 'check' END AS generalization,
       CASE WHEN t.mae IS NULL THEN NULL WHEN t.mae < 0.1 * t.rent THEN 'excellent' WHEN t.mae < 0.15 * t.rent
           THEN 'good'
            WHEN t.mae < 0.2 * t.rent THEN 'moderate' ELSE 'poor' END AS usefulness
FROM figures v LEFT JOIN figures t ON t.run_id = v.run_id AND t.split = 'test'
LEFT JOIN model_runs m ON m.run_id = v.run_id
WHERE v.split = 'val'
"""

PREDICTION_SANITY = f"""
WITH {PREDICTION_ERRORS_CTE}, outputs AS (
    SELECT run_id, count(*) AS n, count(*) FILTER (predicted IS NULL OR isnan(predicted)) AS not_a_number,
           count(*) FILTER (isinf(predicted)) AS infinite,
           count(*) FILTER (isfinite(predicted) AND (predicted < 0.5 OR predicted > 200)) AS out_of_range,
           count(*) FILTER (isfinite(predicted) AND predicted < 0) AS negative,
           count(DISTINCT predicted) FILTER (isfinite(predicted)) AS distinct_values
    FROM (SELECT DISTINCT * FROM rent_predictions) GROUP BY run_id
), shapes AS (
    SELECT run_id, 100 * abs(avg(predicted) - avg(actual)) / nullif(avg(actual), 0) AS mean_diff_pct,
           CASE WHEN min(predicted) = max(predicted) OR min(actual) = max(actual) THEN 0
                ELSE stddev_pop(predicted) / stddev_pop(actual) END AS std_ratio
    FROM compared GROUP BY run_id
)
SELECT *, (not_a_number > 0)::INT + (infinite > 0)::INT + (negative > 0)::INT + (distinct_values = 1)::INT AS errors,
       (out_of_range > 0)::INT + if(mean_diff_pct > 20, 1, 0) + if(std_ratio < 0.5 OR std_ratio > 2, 1, 0)
           + (distinct_values BETWEEN 2 AND 9)::INT AS warnings,
       errors = 0 AS passed
FROM outputs LEFT JOIN shapes USING (run_id)
"""

BIAS_SUMMARY = f"""
WITH {PREDICTION_ERRORS_CTE}
SELECT run_id, count(*) AS n, avg(-e) AS mean_error, median(-e) AS median_error,
       count(*) FILTER (e > 0) AS overestimated,
       count(*) FILTER (e < 0) AS underestimated, {render_per_column("quantile_cont(abs(e), 0.@) AS p@", ["25", "50", "75", "95"])},
       max(abs(e)) AS max_abs_error, count(*) FILTER (abs(e) > 3) AS over_3, count(*) FILTER (abs(e) > 5) AS over_5,
       abs(mean_error) > 0.1 AS is_biased, abs(overestimated - underestimated) / n > 0.1 AS is_lopsided
FROM compared GROUP BY run_id
"""

_PREDICTIONS_WITH_PROPERTIES_CTE = f"""
{PREDICTION_ERRORS_CTE}, placed AS (
    SELECT c.*, market_name, secondary_type, year_built FROM compared c LEFT JOIN property_records USING (property_id)
)"""
EXTREME_PREDICTIONS = f"""
WITH {_PREDICTIONS_WITH_PROPERTIES_CTE}, listed AS (
    SELECT *, avg(actual) OVER (PARTITION BY run_id, side) AS run_rent,
           row_number() OVER (PARTITION BY run_id, side ORDER BY if(side = 'best', abs(e), -abs(e)), prediction_id)::INT
               AS rank
    FROM placed, (SELECT unnest(['worst', 'best']) AS side) QUALIFY rank <= 10
)
SELECT run_id, side, rank, prediction_id, property_id, market_name, secondary_type, actual, predicted,
       abs(e) AS abs_error,
       count(market_name) OVER (PARTITION BY run_id, side, market_name)::INT AS same_market,
       count(secondary_type) OVER (PARTITION BY run_id, side, secondary_type)::INT AS same_type,
       CASE WHEN avg(actual) OVER (PARTITION BY run_id, side) > 1.2 * run_rent THEN 'high'
            WHEN avg(actual) OVER (PARTITION BY run_id, side) < 0.8 * run_rent THEN 'low' ELSE 'none' END AS price_tilt
FROM listed
"""

CONFIDENCE_SUMMARY = f"""
WITH graded AS (
    SELECT p.*, CASE WHEN predicted > 20 THEN 'LOW'
                     WHEN predicted > 15 OR secondary_type IN {SPECIAL_TYPES} OR year_built IS NULL OR year_built > 2015
                          OR r.market_name IS NULL OR is_small THEN 'MEDIUM' ELSE 'HIGH' END AS confidence
    FROM (SELECT DISTINCT * FROM rent_predictions WHERE isfinite(predicted)) p
    JOIN property_records r USING (property_id) LEFT JOIN markets m ON m.market_name = r.market_name
)
SELECT run_id, confidence, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share,
       {render_per_column("@(predicted) AS @_predicted", ["mean", "median", "min", "max"])},
       avg(abs(predicted - actual)) FILTER (isfinite(actual)) AS mae
FROM graded GROUP BY run_id, confidence
"""

ERROR_AND_BIAS = f"""
WITH {_PREDICTIONS_WITH_PROPERTIES_CTE}, segments AS (
    SELECT *, 'market' AS dimension, market_name AS segment FROM placed
    UNION ALL SELECT *, 'type', secondary_type FROM placed
    UNION ALL SELECT *, 'price_band', CASE WHEN actual <= 0 THEN NULL WHEN actual <= 8 THEN '<$8'
        WHEN actual <= 10 THEN '$8-10' WHEN actual <= 12 THEN '$10-12' WHEN actual <= 15 THEN '$12-15'
        WHEN actual <= 20 THEN '$15-20' WHEN actual <= 200 THEN '>$20' END FROM placed
)
SELECT run_id, dimension, segment, count(*) AS n, avg(abs(e)) AS mae, median(abs(e)) AS median_ae,
       stddev_samp(abs(e)) AS std_ae, avg(100 * abs(e / nullif(actual, 0))) AS mape, avg(-e) AS bias,
       CASE WHEN abs(bias) <= if(dimension = 'price_band', 0.3, 0.5) THEN 'none' WHEN bias > 0 THEN 'under'
           ELSE 'over' END
           AS direction
FROM segments WHERE segment IS NOT NULL GROUP BY run_id, dimension, segment
"""

SEGMENT_ACCURACY = f"""
WITH {_PREDICTIONS_WITH_PROPERTIES_CTE}, priced AS (
    SELECT *, min(actual) OVER (PARTITION BY run_id) AS low, (max(actual) OVER (PARTITION BY run_id) - low) / 5 AS step
    FROM placed
), segments AS (
    SELECT *, 'market' AS dimension, market_name AS segment FROM priced
    UNION ALL SELECT *, 'type', secondary_type FROM priced
    UNION ALL SELECT *, 'price', ['Very Low', 'Low', 'Medium', 'High', 'Very High'][
        if(step = 0, 1, least(5, greatest(1, ceil((actual - low - 1e-9) / step))))::INT] FROM priced
    UNION ALL SELECT *, 'age', CASE WHEN year_built >= 2015 THEN '0-10 yrs' WHEN year_built >= 2005 THEN '10-20 yrs'
        WHEN year_built >= 1975 THEN '20-50 yrs' WHEN year_built >= 1875 THEN '50+ yrs' END FROM priced
)
SELECT run_id, dimension, segment, {_ACCURACY_METRICS}, 100 * avg((actual <> 0 AND abs(e / actual) < 0.1)::INT) AS within_10pct
FROM segments WHERE segment IS NOT NULL GROUP BY run_id, dimension, segment HAVING count(*) >= 5
"""

ERROR_CORRELATIONS = f"""
WITH {PREDICTION_ERRORS_CTE}, {RECORDS_CTE}, {UNPIVOTED_MEASURES_CTE}, measures AS (
    SELECT run_id, column_name, count(x) AS n, corr(x, abs(e)) AS correlation, corr(actual, abs(e)) AS with_price
    FROM compared JOIN cells USING (property_id) WHERE column_name <> 'rent' GROUP BY ALL
)
SELECT run_id, column_name, n, correlation,
       row_number() OVER (PARTITION BY run_id ORDER BY abs(correlation) DESC, column_name)::INT AS rank,
       abs(correlation) > 0.3 AS is_strong, CASE WHEN isfinite(with_price) THEN with_price END AS price_correlation
FROM measures WHERE n > 100 AND isfinite(correlation) QUALIFY rank <= 15
"""

MARKET_TYPE_ERRORS = f"""
WITH {_PREDICTIONS_WITH_PROPERTIES_CTE}
SELECT run_id, scope, if(scope IN ('cell', 'market'), market_name, '(all)') AS market_name,
       if(scope IN ('cell', 'type'), secondary_type, '(all)') AS secondary_type, count(*) AS n, avg(abs(e)) AS mae
FROM placed p, (SELECT unnest(['cell', 'market', 'type', 'total']) AS scope)
WHERE p.market_name IS NOT NULL AND p.secondary_type IS NOT NULL GROUP BY 1, 2, 3, 4
"""

WEAK_MARKETS = f"""
WITH {_PREDICTIONS_WITH_PROPERTIES_CTE}, figures AS (
    SELECT run_id, market_name, count(*) AS n, avg(abs(e)) AS mae FROM placed WHERE market_name IS NOT NULL
    GROUP BY run_id, market_name HAVING count(*) >= 5
)
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY mae DESC, market_name)::INT AS rank,
       rank = count(*) OVER (PARTITION BY run_id) AS is_best, median(mae) OVER (PARTITION BY run_id) AS median_mae,
       mae > median_mae AS needs_attention
FROM figures
"""

SEGMENT_EXTREMES = f"""
SELECT run_id, dimension, count(*) AS segments,
       first(segment ORDER BY mae, segment) AS best_segment, min(mae) AS best_mae,
       first(segment ORDER BY mae DESC, segment) AS worst_segment, max(mae) AS worst_mae
FROM ({SEGMENT_ACCURACY}) GROUP BY 1, 2
"""

BASELINE_COMPARISON = f"""
WITH validated AS (
    SELECT * FROM ({RENT_ACCURACY}) LEFT JOIN model_runs USING (run_id) WHERE split = 'val'
), figures AS (
    {render_per_column("SELECT run_id, model_kind, '@' AS metric, @ AS value FROM validated",
          ["mae", "rmse", "r2", "mape", "within_10pct"], " UNION ALL ")}
)
SELECT own.*, baseline.run_id AS baseline_run_id, baseline.value AS baseline_value,
       if(metric IN ('r2', 'within_10pct'), own.value > baseline.value, own.value < baseline.value) AS beats_baseline
FROM figures own JOIN figures baseline USING (metric)
WHERE own.run_id <> baseline.run_id
  AND baseline.run_id = (SELECT first(run_id ORDER BY mae, run_id) FROM validated WHERE model_kind = 'forest')
"""
