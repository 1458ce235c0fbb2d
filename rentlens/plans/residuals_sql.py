"""DuckDB SQL equivalents of the ``residuals`` queries."""

from rentlens.plans.common_sql import PREDICTION_ERRORS_CTE

_RUN_STATS_CTE = f"""
{PREDICTION_ERRORS_CTE}, runs AS (
    SELECT run_id, count(*) AS run_rows, avg(e) AS center, min(e) AS low, max(e) AS high,
           if(low = high, 0, stddev_pop(e)) AS deviation
    FROM compared GROUP BY run_id
)"""

RESIDUAL_MOMENTS = f"""
WITH {_RUN_STATS_CTE}, moments AS (
    SELECT run_id, run_rows AS n, center AS mean_residual, median(e) AS median_residual, low AS min_residual,
           high AS max_residual, deviation AS std_residual, avg(pow((e - center) / nullif(deviation, 0), 3)) AS skew,
           avg(pow((e - center) / nullif(deviation, 0), 4)) - 3 AS excess_kurtosis,
           count(*) FILTER (abs(e) > 3 * deviation) AS beyond_3_std
    FROM compared JOIN runs USING (run_id) GROUP BY ALL
)
SELECT *, concat_ws(',', if(abs(mean_residual) > 0.1, 'off_center', NULL), if(abs(skew) > 1, 'skewed', NULL),
                    if(abs(excess_kurtosis) > 3, 'heavy_tails', NULL),
                    if(beyond_3_std > 0.05 * n, 'many_outliers', NULL))
          AS warnings
FROM moments
"""

VARIANCE_BY_QUARTILE = f"""
WITH {PREDICTION_ERRORS_CTE}, runs AS (
    SELECT run_id, list_distinct(quantile_cont(predicted, [0, 0.25, 0.5, 0.75, 1])) AS edges FROM compared
    GROUP BY run_id HAVING count(*) > 30
), bins AS (
    SELECT run_id, greatest(1, len([edge FOR edge IN edges IF edge < predicted]))::INT AS bin_no, count(*) AS n,
           var_pop(e) AS variance
    FROM compared JOIN runs USING (run_id) GROUP BY 1, 2
), ratios AS (
    SELECT run_id, max(variance) / nullif(min(variance), 0) AS variance_ratio, true AS judged FROM bins WHERE n >= 2
    GROUP BY run_id HAVING count(*) >= 2
)
SELECT bins.*, variance_ratio, judged IS NOT NULL AND (variance_ratio IS NULL OR variance_ratio > 5) AS is_uneven
FROM bins LEFT JOIN ratios USING (run_id)
"""

RESIDUAL_OUTLIERS = f"""
WITH {_RUN_STATS_CTE}
SELECT prediction_id, run_id, property_id, actual, predicted, e AS residual, (e - center) / deviation AS z,
       100 * count(*) OVER (PARTITION BY run_id) / run_rows AS outlier_pct
FROM compared JOIN runs USING (run_id) WHERE deviation > 0 AND abs((e - center) / deviation) > 3
"""

RESIDUAL_HISTOGRAM = f"""
WITH {_RUN_STATS_CTE}, bins AS (SELECT *, (high - low) / 50 AS w, unnest(range(1, 51))::INT AS bin_no
    FROM runs WHERE low < high),
counted AS (
    SELECT bins.*, count(*) FILTER (bin_no = least(50, 1 + floor((e - low) / w + 1e-9))) AS n
    FROM bins JOIN compared USING (run_id) GROUP BY ALL
), curved AS (
    SELECT *, low + (bin_no - 0.5) * w AS bin_center,
           exp(-pow((bin_center - center) / deviation, 2) / 2) / (deviation * sqrt(2 * pi())) AS bell
    FROM counted
)
SELECT run_id, bin_no, bin_center, n, n / (w * run_rows) AS density, if(bell < 1e-12, 0, bell) AS normal_density
FROM curved
"""

SCATTER_GRID = f"""
WITH {PREDICTION_ERRORS_CTE}
SELECT run_id, floor(actual) AS actual_from, floor(predicted) AS predicted_from, count(*) AS n, avg(e) AS mean_residual
FROM compared GROUP BY 1, 2, 3
"""
