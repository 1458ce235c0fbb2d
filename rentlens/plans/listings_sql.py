"""DuckDB SQL equivalents of the ``listings`` queries."""

from rentlens.columns import CATEGORY_COLUMNS, IGNORED_COLUMNS, LISTING_COLUMNS
from rentlens.plans.common_sql import (
    EXPORTS_CTE,
    PARSED_EXPORTS_CTE,
    PARSED_NUMBER_EXPRS,
    RECORDS_CTE,
    SALE_DATE_EXPR,
    render_per_column,
)

PARSED_LISTING_NUMBERS = f"""
WITH {PARSED_EXPORTS_CTE}
SELECT row_id, rent, ceiling_ht, cranes, drive_ins, operating_expenses, tax_expenses, last_sale_date FROM parsed
"""

_RARE_LABEL_TEMPLATE = """
CASE WHEN count(*) OVER (PARTITION BY coalesce(@, 'unknown')) < 50 THEN 'other' ELSE coalesce(@, 'unknown') END AS @"""
CLEAN_LISTINGS = f"""
SELECT row_id, property_address, market_name, {PARSED_NUMBER_EXPRS}, {render_per_column(_RARE_LABEL_TEMPLATE, CATEGORY_COLUMNS)}, last_sale_date
FROM listing_exports
"""

_COLUMN_COUNTS_TEMPLATE = """
SELECT '@' AS column_name, typeof(min(@)) AS stored, count(*) AS n, count(*) - count(@) AS null_count,
       count(DISTINCT @) AS distinct_values FROM exports"""
COLUMN_PRUNE_PROFILE = f"""
WITH {EXPORTS_CTE}, counts AS ({render_per_column(_COLUMN_COUNTS_TEMPLATE, LISTING_COLUMNS + IGNORED_COLUMNS, " UNION ALL ")})
SELECT column_name,
       CASE stored WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(stored) END AS data_type,
       null_count, null_count / n AS null_share, distinct_values, distinct_values = 1 AS is_constant,
       null_share > 0.95 AS is_sparse, data_type = 'string' AND distinct_values / n > 0.8 AS is_identifier,
       is_constant OR is_sparse OR (is_identifier AND column_name <> 'property_address') AS is_dropped
FROM counts WHERE n > 0
"""

DUPLICATE_ADDRESSES = f"""
WITH {EXPORTS_CTE}, repeated AS (
    SELECT first(row_id ORDER BY {SALE_DATE_EXPR} DESC NULLS LAST, row_id) AS kept_row_id, property_address,
           count(*) AS listings, count(DISTINCT export_file) AS export_files,
           count(DISTINCT market_name) AS market_count,
           count(*) - count(DISTINCT row({render_per_column("@", LISTING_COLUMNS)})) AS exact_copies
    FROM exports GROUP BY property_address HAVING count(*) > 1
)
SELECT *, property_address IS NOT NULL
          AND row_number() OVER (ORDER BY property_address IS NULL, listings DESC, property_address) <= 5 AS in_top_five
FROM repeated
"""

CURRENT_LISTINGS = f"""
WITH {RECORDS_CTE}, {PARSED_EXPORTS_CTE}, loaded AS (
    SELECT property_address, property_id, NULL::BIGINT AS row_id, market_name, rent, last_sale_date FROM records
    WHERE property_address IS NOT NULL AND rent IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY property_address ORDER BY last_sale_date DESC NULLS LAST, property_id) = 1
), delivered AS (
    SELECT property_address, property_id, row_id, market_name, rent, last_sale_date FROM parsed
    WHERE property_address IS NOT NULL AND rent IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY property_address ORDER BY last_sale_date DESC NULLS LAST, row_id) = 1
), changed AS (
    SELECT d.*, CASE WHEN l.property_address IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM delivered d LEFT JOIN loaded l ON d.property_address = l.property_address
    WHERE l.property_address IS NULL OR d.last_sale_date > coalesce(l.last_sale_date, '-infinity'::DATE)
)
SELECT * FROM changed UNION ALL SELECT *, 'kept' FROM loaded ANTI JOIN changed USING (property_address)
"""
