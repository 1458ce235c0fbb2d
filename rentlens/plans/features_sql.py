"""DuckDB SQL equivalents of the ``features`` queries. Each helper builds one transformation of a source table."""

from collections.abc import Sequence

from rentlens.columns import CATEGORY_COLUMNS, PREDICTOR_COLUMNS
from rentlens.features.imputation import MEDIAN_IMPUTED_COLUMNS, ZERO_IMPUTED_COLUMNS
from rentlens.features.outliers import WINSORIZED_COLUMNS
from rentlens.features.ratios import RATIO_FEATURES
from rentlens.features.temporal import TEMPORAL_FEATURES
from rentlens.plans.common_sql import (
    MARKET_CENTERS_CTE,
    RECORDS_CTE,
    render_per_column,
    miles,
)

_TRAIN_WINDOW = "FILTER (split = 'train') OVER ()"
_AGE_COLUMNS = ("building_age", "years_since_sale")


def _temporal_features_sql(source: str) -> str:
    return f"""
    SELECT *, CASE WHEN year_built >= 1875 THEN 2025 - least(year_built, 2025) END::DOUBLE AS building_age,
           CASE WHEN last_sale_date <= DATE '2025-12-01' THEN (DATE '2025-12-01' - last_sale_date) / 365.25 END
               AS years_since_sale,
           (last_sale_date IS NOT NULL)::INT AS has_sale_data,
           coalesce(round(sin(2 * pi() * month(last_sale_date) / 12), 9), 0) AS sale_month_sin,
           coalesce(round(cos(2 * pi() * month(last_sale_date) / 12), 9), 0) AS sale_month_cos,
           CASE WHEN year_built IS NULL THEN 'Unknown' WHEN year_built <= 1980 THEN 'Pre-1980'
                WHEN year_built <= 2000 THEN '1980-2000' WHEN year_built <= 2010 THEN '2000-2010'
                ELSE 'Post-2010' END AS construction_era
    FROM {source}"""


def _center_distance_sql(source: str) -> str:
    distance = miles("latitude", "longitude", "center_latitude", "center_longitude")
    return f"""
    WITH {MARKET_CENTERS_CTE}
    SELECT s.*, CASE WHEN {distance} < 1e-6 THEN 0 ELSE {distance} END AS dist_to_market_center
    FROM {source} s LEFT JOIN centers c ON s.market_name = c.market_name"""


def _neighbor_counts_sql(source: str) -> str:
    return f"""
    WITH placed AS (SELECT property_id, latitude, longitude
        FROM records WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
    pairs AS (
        SELECT a.property_id, {miles("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS d
        FROM placed a JOIN placed b ON b.latitude BETWEEN a.latitude - 0.08 AND a.latitude + 0.08
        WHERE a.property_id <> b.property_id
    ), near AS (SELECT property_id, count(*) FILTER (d < 1) AS one, count(*) FILTER (d < 5) AS five
        FROM pairs GROUP BY 1)
    SELECT s.*, coalesce(one, 0) AS properties_within_1mi, coalesce(five, 0) AS properties_within_5mi
    FROM {source} s LEFT JOIN near ON s.property_id = near.property_id"""


def _ratio_features_sql(source: str) -> str:
    log_features = {
        "log_building_size": "rba",
        "log_land_area": "land_sf",
        "log_rent": "rent",
        "log_taxes_total": "taxes_total",
    }
    log_exprs = ", ".join(
        f"CASE WHEN coalesce({col}, 0) > -1 THEN ln(1 + coalesce({col}, 0)) END AS {alias}"
        for alias, col in log_features.items()
    )
    return f"""
    SELECT *, {log_exprs},
           CASE WHEN land_sf > 0 THEN rba / land_sf ELSE 0 END AS floor_area_ratio,
           CASE WHEN stories > 0 THEN rba / stories ELSE rba END AS avg_floor_size,
           CASE WHEN rba > 1000 THEN parking_spaces / (rba / 1000) ELSE parking_spaces END AS parking_per_1000sf,
           CASE WHEN rba > 0 THEN taxes_total / rba ELSE 0 END AS tax_burden,
           rent * coalesce(parking_ratio, 0) AS rent_per_parking,
           (building_age / 50) * (rba / 100000) AS age_size_interaction,
           (dist_to_market_center / 10) * (building_age / 50) AS distance_age_interaction,
           (properties_within_1mi / 50) * (rba / 100000) AS density_size_interaction
    FROM {source}"""


def _impute_sql(source: str, median_columns: Sequence[str]) -> str:
    null_rate = f"avg((s.@ IS NULL)::INT) {_TRAIN_WINDOW}"
    return f"""
    SELECT * REPLACE ({render_per_column("coalesce(s.@, 0) AS @", ZERO_IMPUTED_COLUMNS)},
                      {render_per_column(f"coalesce(s.@, median(s.@::DOUBLE) {_TRAIN_WINDOW}) AS @", median_columns)}),
           {render_per_column(f"CASE WHEN {null_rate} > 0 THEN (s.@ IS NULL)::INT END AS @_was_missing", ZERO_IMPUTED_COLUMNS)},
           {render_per_column(f"CASE WHEN {null_rate} > 0.05 AND {null_rate} < 1 THEN (s.@ IS NULL)::INT END AS @_was_missing",
                 median_columns)}
    FROM {source} s"""


def _winsorize_sql(source: str, columns: Sequence[str]) -> str:
    return f"""
    WITH bounds AS (
        SELECT {render_per_column("quantile_cont(@, 0.01::DOUBLE) AS @_from, quantile_cont(@, 0.99::DOUBLE) AS @_to", columns)}
        FROM {source} WHERE split = 'train'
    )
    SELECT s.* REPLACE (
               {render_per_column("CASE WHEN s.@ < @_from THEN @_from WHEN s.@ > @_to THEN @_to ELSE s.@ END AS @", columns)}),
           {render_per_column("coalesce(s.@ < @_from - 1e-12, false)::INT AS @_is_outlier_low", columns)},
           {render_per_column("coalesce(s.@ > @_to + 1e-12, false)::INT AS @_is_outlier_high", columns)}
    FROM {source} s, bounds"""


def _target_encoding_sql(source: str, columns: Sequence[str]) -> str:
    unpivot_sql = render_per_column(
        f"SELECT property_id, split, rent, '@' AS column_name, @ AS label FROM {source}",
        columns,
        " UNION ALL ",
    )
    return f"""
    WITH labeled AS ({unpivot_sql}), sums AS (
        SELECT column_name, label, sum(rent) AS s, count(rent) AS n, count(*) AS seen FROM labeled
        WHERE split = 'train' AND label IS NOT NULL GROUP BY ALL
    )
    SELECT property_id, column_name, label,
           (coalesce(s, 0) + 10 * (SELECT avg(rent) FROM {source} WHERE split = 'train')) / (coalesce(n, 0) + 10)
               AS target_encoded,
           coalesce(seen, 0) AS frequency
    FROM labeled LEFT JOIN sums USING (column_name, label)
    WHERE column_name IN (SELECT column_name FROM sums GROUP BY 1 HAVING count(*) > 10)"""


TEMPORAL = f"WITH {RECORDS_CTE} SELECT property_id, {render_per_column('@', TEMPORAL_FEATURES)} FROM ({_temporal_features_sql('records')})"
CENTER_DISTANCES = f"""
WITH {RECORDS_CTE} SELECT property_id, market_name, dist_to_market_center FROM ({_center_distance_sql("records")})
"""
NEIGHBOR_COUNTS = f"""
WITH {RECORDS_CTE} SELECT property_id, properties_within_1mi, properties_within_5mi FROM ({_neighbor_counts_sql("records")})
"""


def _derived_feature_ctes(source: str) -> str:
    return f"""
    dated AS ({_temporal_features_sql(source)}), centered AS ({_center_distance_sql("dated")}), counted AS ({_neighbor_counts_sql("centered")}),
    derived AS ({_ratio_features_sql("counted")})"""


RATIOS = f"WITH {RECORDS_CTE}, {_derived_feature_ctes('records')} SELECT property_id, {render_per_column('@', RATIO_FEATURES)} FROM derived"
ZERO_AND_MEDIAN_FILLS = f"""
WITH {RECORDS_CTE}
SELECT property_id, {render_per_column("@, @_was_missing", ZERO_IMPUTED_COLUMNS + MEDIAN_IMPUTED_COLUMNS)} FROM ({_impute_sql("records", MEDIAN_IMPUTED_COLUMNS)})
"""
WINSORIZED_MEASURES = f"""
WITH {RECORDS_CTE}
SELECT property_id, {render_per_column("@, @_is_outlier_low, @_is_outlier_high", WINSORIZED_COLUMNS)} FROM ({_winsorize_sql("records", WINSORIZED_COLUMNS)})
"""
TARGET_ENCODINGS = f"""
WITH {RECORDS_CTE} SELECT * FROM ({_target_encoding_sql("records", (*CATEGORY_COLUMNS, "flood_map_date", "origination_date"))})
"""

_CLIP_RANGES = {
    "rent": (0, 200),
    "percent_leased": (0, 100),
    "stories": (1, 200),
    "parking_ratio": (0, 20),
    "building_age": (0, 150),
}
_CLIP_EXPRS = ", ".join(
    f"CASE WHEN a.{name} IS NOT NULL THEN least(greatest(a.{name}, {low}), {high}) END::DOUBLE AS {name}"
    for name, (low, high) in _CLIP_RANGES.items()
)
CLIPPED_MEASURES = f"""
WITH {RECORDS_CTE}, aged AS (SELECT *, 2025 - year_built AS building_age FROM records),
clipped AS (SELECT property_id, {_CLIP_EXPRS} FROM aged a)
SELECT c.*, ({render_per_column("(c.@ IS DISTINCT FROM a.@)::INT", _CLIP_RANGES, " + ")}) AS clipped_values
FROM clipped c JOIN aged a ON a.property_id = c.property_id
"""

INDICATORS = f"""
WITH labeled AS (
    {render_per_column("SELECT property_id, split, '@' AS column_name, @ AS level FROM property_records",
          CATEGORY_COLUMNS, " UNION ALL ")}
), others AS (
    SELECT column_name, level FROM labeled WHERE split = 'train' AND level IS NOT NULL GROUP BY column_name, level
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY level) > 1
), numbered AS (SELECT *, (row_number() OVER (ORDER BY column_name, level) - 1)::INT AS feature_index FROM others)
SELECT property_id, column_name, level, feature_index FROM labeled JOIN numbered USING (column_name, level)
"""

_SCALING_TEMPLATE = f"""
(coalesce(@, 0) - avg(coalesce(@, 0)) {_TRAIN_WINDOW}) / coalesce(nullif(stddev_pop(coalesce(@, 0)) {_TRAIN_WINDOW}, 0), 1)
    AS @"""
SCALED_MEASURES = f"WITH {RECORDS_CTE} SELECT property_id, {render_per_column(_SCALING_TEMPLATE, PREDICTOR_COLUMNS)} FROM records"

_ALL_WINSORIZED_COLUMNS = (*WINSORIZED_COLUMNS, *_AGE_COLUMNS, "dist_to_market_center")
# Excludes parking_ratio because its missing values are imputed randomly.
ENGINEERED_FEATURES = f"""
WITH {RECORDS_CTE}, {_derived_feature_ctes("records")}, filled AS ({_impute_sql("derived", MEDIAN_IMPUTED_COLUMNS + _AGE_COLUMNS)}),
capped AS ({_winsorize_sql("filled", _ALL_WINSORIZED_COLUMNS)}),
zoned AS ({_target_encoding_sql("capped", ["zoning"])}), mapped AS ({_target_encoding_sql("capped", ["flood_map_date"])})
SELECT property_id, split, rent, building_age, building_age_was_missing, years_since_sale, construction_era,
       dist_to_market_center, properties_within_1mi, properties_within_5mi, log_land_area, floor_area_ratio,
       distance_age_interaction, density_size_interaction, loading_docks, ceiling_ht, ceiling_ht_was_missing,
       ceiling_ht_is_outlier_high, zoned.target_encoded AS zoning_target_encoded, zoned.frequency AS zoning_frequency,
       mapped.target_encoded AS flood_map_date_target_encoded,
       CASE WHEN avg((for_sale_price IS NULL)::INT) {_TRAIN_WINDOW} <= 0.9 THEN for_sale_price END AS for_sale_price
FROM capped LEFT JOIN zoned USING (property_id) LEFT JOIN mapped USING (property_id)
"""

_DOM_FEATURES = (
    "building_age",
    "years_since_sale",
    "dist_to_market_center",
    "properties_within_5mi",
    "land_sf",
    "land_sf_is_outlier_high",
    "floor_area_ratio",
    "parking_per_1000sf",
    "tax_burden",
    "age_size_interaction",
)
DAYS_ON_MARKET_MATRIX = f"""
WITH {RECORDS_CTE}, filled AS ({_impute_sql("records", MEDIAN_IMPUTED_COLUMNS)}), {_derived_feature_ctes("filled")},
capped AS ({_winsorize_sql("derived", _ALL_WINSORIZED_COLUMNS)}), zoned AS ({_target_encoding_sql("records", ["zoning"])})
SELECT property_id, split, ln(1 + days_on_market) AS label, {render_per_column("coalesce(@, 0)::DOUBLE AS @", _DOM_FEATURES)},
       zoned.target_encoded AS zoning_target_encoded
FROM capped LEFT JOIN zoned USING (property_id) WHERE days_on_market >= 0 AND split IN ('train', 'val', 'test')
"""
