"""DuckDB SQL equivalents of the queries in ``audits``."""

from rentlens.columns import (
    CATEGORY_COLUMNS,
    DATE_COLUMNS,
    IGNORED_COLUMNS,
    LISTING_COLUMNS,
    TEXT_NUMBER_COLUMNS,
)
from rentlens.plans.common_sql import (
    EXPORTS_CTE,
    UNPIVOTED_MEASURES_CTE,
    PARSED_NUMBER_EXPRS,
    RECORDS_CTE,
    render_per_column,
)

_VIOLATION_PREDICATES = {
    "rent_range": "rent < 0.5 OR rent > 200",
    "year_range": "year_built < 1800 OR year_built > 2030",
    "leased_range": "percent_leased < 0 OR percent_leased > 100",
    "coordinates_range": "latitude < 20 OR latitude > 55 OR longitude < -130 OR longitude > -60",
    "rba_positive": "rba <= 0",
    "stories_minimum": "stories < 1",
    "type_domain": (
        "property_type NOT IN ('Office', 'Industrial', 'Retail', 'Flex', 'Land', 'Specialty', 'Multifamily')"
    ),
    "market_present": "market_name IS NULL",
    "class_domain": "building_class NOT IN ('A', 'B', 'C', 'unknown')",
    "available_within_rba": "available_sf > rba",
}
RULE_VIOLATIONS = f"WITH {RECORDS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, '{"error" if rule in ("leased_range", "rba_positive") else "warning"}' AS level,
               count(*) AS violations, min(property_id) AS first_property_id FROM records WHERE {condition}"""
    for rule, condition in _VIOLATION_PREDICATES.items()
)

IQR_OUTLIERS = f"""
WITH {RECORDS_CTE}, {UNPIVOTED_MEASURES_CTE}, fences AS (
    SELECT column_name, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
           q1 - 3 * (q3 - q1) AS lower_bound, q3 + 3 * (q3 - q1) AS upper_bound
    FROM cells GROUP BY column_name HAVING count(x) >= 10
), counted AS (
    SELECT fences.*, count(*) FILTER (q3 > q1 AND (lower_bound - x > 1e-9 OR x - upper_bound > 1e-9)) AS outliers
    FROM fences JOIN cells USING (column_name) GROUP BY ALL
)
SELECT *, outliers / n AS outlier_share, outliers / n > 0.1 AS is_flagged FROM counted
"""

_COLUMN_COUNTS_TEMPLATE = """
SELECT '@' AS subject, typeof(min(@)) AS stored, count(*) AS n, count(*) - count(@) AS missing,
       count(DISTINCT @) AS kinds
FROM records"""
DATA_FINDINGS = f"""
WITH {RECORDS_CTE}, {UNPIVOTED_MEASURES_CTE}, counts AS ({render_per_column(_COLUMN_COUNTS_TEMPLATE, LISTING_COLUMNS, " UNION ALL ")})
SELECT 'all_null' AS check_name, subject, 'error' AS level, n::DOUBLE AS observed FROM counts WHERE missing = n
UNION ALL SELECT 'high_missing', subject, 'warning', missing / n FROM counts WHERE missing / n > 0.95
UNION ALL SELECT 'overall_missing', 'table', 'warning', sum(missing) / sum(n)
    FROM counts HAVING sum(missing) / sum(n) > 0.5
UNION ALL SELECT 'zero_variance', subject, 'warning', 1 FROM counts WHERE kinds = 1
UNION ALL SELECT 'identifier_like', subject, 'warning', kinds / n
    FROM counts WHERE stored = 'VARCHAR' AND kinds / n > 0.95
UNION ALL SELECT 'duplicate_rows', 'table', 'warning',
count(*) - count(DISTINCT row({render_per_column("@", LISTING_COLUMNS)})) AS copies
    FROM records HAVING copies > 0
UNION ALL SELECT 'many_outliers', column_name, 'warning', outlier_share FROM ({IQR_OUTLIERS}) WHERE is_flagged
UNION ALL SELECT 'negative_values', column_name, 'warning', count(*) FROM cells WHERE x < 0
    AND column_name IN ('rba', 'land_acres', 'land_sf', 'rent', 'for_sale_price', 'last_sale_price', 'stories')
    GROUP BY column_name
UNION ALL SELECT 'business_rule', rule, level, violations FROM ({RULE_VIOLATIONS}) WHERE violations > 0
"""

_LABELED_CTE = f"""
{RECORDS_CTE}, labeled AS (
    SELECT * FROM (
        SELECT 'split' AS labeling, * FROM records
        UNION ALL SELECT 'legacy_split', * REPLACE (legacy_split AS split) FROM records
    ) WHERE split IN ('train', 'val', 'test')
), splits AS (SELECT unnest(['train', 'val', 'test']) AS split)"""

MARKET_SHARES = f"""
WITH {_LABELED_CTE}, counts AS (
    SELECT labeling, market_name, s.split, count(*) FILTER (l.split = s.split) AS n
    FROM labeled l, splits s WHERE market_name IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, coalesce(n / nullif(sum(n) OVER (PARTITION BY labeling, split), 0), 0) AS split_share,
           sum(n) OVER (PARTITION BY labeling, market_name) / sum(n) OVER (PARTITION BY labeling) AS overall_share
    FROM counts
)
SELECT *, abs(split_share - overall_share) > 0.05 AS is_uneven FROM shares
"""

SPLIT_FINDINGS = f"""
WITH {_LABELED_CTE}, addresses AS (
    SELECT labeling, list(DISTINCT split) AS held FROM labeled WHERE property_address IS NOT NULL
    GROUP BY labeling, property_address
), sizes AS (SELECT labeling, split, count(*) AS n, count(rent) AS rents, avg(rent) AS mean FROM labeled GROUP BY ALL),
overall AS (SELECT labeling, count(*) AS all_rows, avg(rent) AS all_mean FROM labeled GROUP BY ALL),
measured AS (
    SELECT labeling, 'address_overlap' AS check_name, subject,
           (count(*) FILTER (list_has_all(held, string_split(subject, '_'))))::DOUBLE AS observed
    FROM addresses, (SELECT unnest(['train_val', 'train_test', 'val_test', 'train_val_test']) AS subject) GROUP BY ALL
    UNION ALL SELECT labeling, 'proportion', split, n / all_rows FROM sizes JOIN overall USING (labeling)
    UNION ALL SELECT labeling, 'target_mean', split, abs(mean - all_mean) / all_mean
        FROM sizes JOIN overall USING (labeling)
    UNION ALL SELECT labeling, 'missing_target', split, n - rents FROM sizes
    UNION ALL SELECT labeling, 'stratification', split, max(abs(split_share - overall_share))
        FROM ({MARKET_SHARES}) GROUP BY ALL
)
SELECT labeling, check_name, subject, observed, CASE check_name
    WHEN 'proportion' THEN if(abs(observed - if(subject = 'train', 0.6, 0.2)) > 0.02, 'error', 'ok')
    WHEN 'stratification' THEN if(observed > 0.05, 'error', 'ok')
    WHEN 'target_mean' THEN if(observed > 0.1, 'warning', 'ok')
    ELSE if(observed > 0, 'error', 'ok') END AS level
FROM measured
"""

SPLIT_PROFILE = f"""
WITH {_LABELED_CTE}, figures AS (
    SELECT labeling, split, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY labeling) AS row_share,
           count(DISTINCT property_address) AS addresses, avg(rent) AS mean_rent, median(rent) AS median_rent,
           stddev_samp(rent) AS std_rent, min(last_sale_date) AS first_sale, max(last_sale_date) AS last_sale,
           {render_per_column("min(@) AS min_@, max(@) AS max_@", ["latitude", "longitude"])}
    FROM labeled GROUP BY labeling, split
), late AS (SELECT labeling, quantile_cont(epoch(last_sale_date), 0.75) AS moment
    FROM labeled WHERE split = 'val' GROUP BY 1)
SELECT figures.*, CASE WHEN split = 'train' THEN coalesce(epoch(last_sale) > moment, false) END AS sold_after_val
FROM figures LEFT JOIN late USING (labeling)
"""

TARGET_LEAKAGE = f"""
WITH {RECORDS_CTE}, {UNPIVOTED_MEASURES_CTE}, figures AS (
    SELECT column_name, count(x + rent) FILTER (split = 'train') AS n, corr(x, rent) FILTER (split = 'train') AS r,
           {render_per_column("stddev_samp(x) FILTER (split = '@') AS @_std", ["train", "val", "test"])}
    FROM cells WHERE column_name <> 'rent' GROUP BY column_name
)
SELECT column_name, n, CASE WHEN n > 10 AND isfinite(r) THEN r END AS correlation,
       CASE WHEN abs(correlation) > 0.99 THEN 'error'
            WHEN abs(correlation) > 0.7 AND column_name IN ('avg_weighted_rent', 'avg_direct_rent') THEN 'warning'
            ELSE 'ok' END AS level,
       train_std, val_std, test_std,
       coalesce(train_std > 0 AND train_std <> 1 AND abs(val_std / train_std - 1) < 0.01
                AND abs(test_std / train_std - 1) < 0.01, false) AS same_spread
FROM figures
"""

UNKNOWN_LABELS = f"""
WITH labels AS (
    SELECT 'property_type' AS column_name, property_type AS label FROM property_records
    WHERE {_VIOLATION_PREDICATES["type_domain"]}
    UNION ALL SELECT 'building_class', building_class FROM property_records WHERE {_VIOLATION_PREDICATES["class_domain"]}
)
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, label)::INT AS rank
FROM (SELECT column_name, label, count(*) AS n FROM labels GROUP BY 1, 2) QUALIFY rank <= 5
"""

_STAGE_ROW_COUNT_TEMPLATE = f"""
SELECT '@' AS stage, 'row_count' AS check_name, 'table' AS subject, count(*)::DOUBLE AS observed FROM @
UNION ALL SELECT '@', 'column_count', 'table', count(*) FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM @) ON COLUMNS(*))
UNION ALL SELECT '@', 'missing_share', 'table', avg({render_per_column("(@ IS NULL)::INT", LISTING_COLUMNS, " + ")}) / 59 FROM @"""
_RENT_RANGE_TEMPLATE = "SELECT '@', unnest(['lowest', 'highest']), 'rent', unnest([min(rent), max(rent)]) FROM @"
_INVALID_DATES_TEMPLATE = r"""
SELECT '{0}', 'date_as_text', '@', count(@) - count(try_cast(@ AS DATE)) FILTER (@ ~ '\d\d\d\d-\d\d-\d\d') FROM {0}"""
_INVALID_NUMBERS_TEMPLATE = """
SELECT 'raw', 'number_as_text', '@', count(raw.@) FROM raw JOIN clean USING (row_id) WHERE clean.@ IS NULL"""
STAGE_SCHEMAS = f"""
WITH {EXPORTS_CTE}, {RECORDS_CTE}, raw AS (FROM exports),
clean AS (
    SELECT * EXCLUDE ({render_per_column("@", IGNORED_COLUMNS)})
        REPLACE ({PARSED_NUMBER_EXPRS}, {render_per_column("coalesce(@, 'unknown') AS @", CATEGORY_COLUMNS)})
    FROM raw
)
SELECT stage, check_name, subject, 'info' AS level, observed FROM (
    {render_per_column(_STAGE_ROW_COUNT_TEMPLATE, ["raw", "clean", "records"], " UNION ALL ")}
    UNION ALL {render_per_column(_RENT_RANGE_TEMPLATE, ["clean", "records"], " UNION ALL ")}
    UNION ALL {render_per_column(_INVALID_DATES_TEMPLATE.format("raw"), DATE_COLUMNS, " UNION ALL ")}
    UNION ALL {render_per_column(_INVALID_DATES_TEMPLATE.format("clean"), DATE_COLUMNS, " UNION ALL ")}
    UNION ALL {render_per_column(_INVALID_DATES_TEMPLATE.format("records"), DATE_COLUMNS[1:], " UNION ALL ")}
    UNION ALL {render_per_column(_INVALID_NUMBERS_TEMPLATE, TEXT_NUMBER_COLUMNS, " UNION ALL ")}
) WHERE observed IS NOT NULL
"""
