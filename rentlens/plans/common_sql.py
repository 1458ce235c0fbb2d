"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each table is exposed as a view with the same name."""

from collections.abc import Iterable

from rentlens.columns import DOUBLE_COLUMNS, MEASURE_COLUMNS, TEXT_NUMBER_COLUMNS


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``@`` with the column name, and join the results."""
    return separator.join(template.replace("@", name) for name in columns)


_FINITE_OR_NULL_TEMPLATE = "CASE WHEN isfinite(@) THEN @ END AS @"
RECORDS_CTE = f"records AS (SELECT * REPLACE ({render_per_column(_FINITE_OR_NULL_TEMPLATE, DOUBLE_COLUMNS + TEXT_NUMBER_COLUMNS)}) FROM property_records)"
EXPORTS_CTE = f"exports AS (SELECT * REPLACE ({render_per_column(_FINITE_OR_NULL_TEMPLATE, (*DOUBLE_COLUMNS, 'unit_count'))}) FROM listing_exports)"
REQUESTS_CTE = f"""
requests AS (SELECT * REPLACE ({render_per_column(_FINITE_OR_NULL_TEMPLATE, ["latitude", "longitude", "asking_rent"])}) FROM valuation_requests)"""
UNPIVOTED_MEASURES_CTE = "cells AS ({})".format(
    render_per_column(
        "SELECT property_id, split, rent, '@' AS column_name, @::DOUBLE AS x FROM records",
        MEASURE_COLUMNS,
        " UNION ALL ",
    )
)
MARKET_CENTERS_CTE = """
centers AS (
    SELECT market_name, avg(latitude) AS center_latitude, avg(longitude) AS center_longitude FROM records
    WHERE split = 'train' AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY market_name
)"""

PARSED_NUMBER_EXPRS = r"""
CASE WHEN regexp_full_match(replace(replace(rent, '(Est.)', ''), '$', ''),
    '\s*(\d+\.?\d*|\.\d+)\s*(-\s*(\d+\.?\d*|\.\d+)\s*)?')
     THEN list_avg(regexp_extract_all(replace(replace(rent, '(Est.)', ''), '$', ''), '[0-9.]+')::DOUBLE[]) END AS rent,
try_cast(regexp_extract(ceiling_ht, '^\s*(\d+)''(\d+)"', 1) AS DOUBLE)
    + try_cast(regexp_extract(ceiling_ht, '^\s*(\d+)''(\d+)"', 2) AS DOUBLE) / 12 AS ceiling_ht,
coalesce(try_cast(regexp_extract(cranes, '^\s*([+-]?\d+)\s*$', 1) AS DOUBLE), 0) AS cranes,
try_cast(regexp_extract(drive_ins, '^\s*(\d+)', 1) AS DOUBLE) AS drive_ins,
try_cast(regexp_extract(operating_expenses, '\$([0-9.]+)/sf', 1) AS DOUBLE) AS operating_expenses,
try_cast(regexp_extract(tax_expenses, '\$([0-9.]+)/sf', 1) AS DOUBLE) AS tax_expenses"""
SALE_DATE_EXPR = r"""
CASE WHEN regexp_full_match(last_sale_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(last_sale_date AS DATE) END"""
PARSED_EXPORTS_CTE = f"{EXPORTS_CTE}, parsed AS (SELECT * REPLACE ({PARSED_NUMBER_EXPRS}, {SALE_DATE_EXPR} AS last_sale_date) FROM exports)"

PREDICTION_ERRORS_CTE = """
compared AS (
    SELECT DISTINCT *, predicted - actual AS e FROM rent_predictions WHERE isfinite(actual) AND isfinite(predicted)
)"""
R2_EXPR = "CASE WHEN min(actual) = max(actual) THEN (max(abs(e)) = 0)::DOUBLE ELSE 1 - avg(e * e) / var_pop(actual) END"
SPECIAL_TYPES = "('Food Processing', 'Manufacturing', 'Refrigeration/Cold Storage')"


def miles(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> str:
    """Return a SQL expression for the haversine distance in miles between two points."""
    return (
        f"(2 * 3959 * asin(sqrt(pow(sin(radians({other_latitude} - {latitude}) / 2), 2) + cos(radians({latitude}))"
        f" * cos(radians({other_latitude})) * pow(sin(radians({other_longitude} - {longitude}) / 2), 2))))"
    )
