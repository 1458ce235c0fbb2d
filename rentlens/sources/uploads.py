"""Parse and validate CSV files uploaded for scoring. Each ``csv_text`` value holds a full file, including its header."""

from pyspark.sql import DataFrame

from rentlens.functions.parsing import parse_number
from rentlens.functions.sql import count_true, concat_matching_codes, literal
from rentlens.operators.frames import aggregate, derive_columns, project

# Map each field name to its CSV header; other headers are ignored.
TEXT_HEADERS = {
    "market_name": "Market Name",
    "secondary_type": "Secondary Type",
    "property_address": "Property Address",
}
NUMBER_HEADERS = {
    "rba": "RBA",
    "year_built": "Year Built",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "stories": "Stories",
}
HEADERS = TEXT_HEADERS | NUMBER_HEADERS
REQUIRED_FIELDS = ("market_name", "secondary_type", "rba", "year_built")
UPLOAD_TEMPLATE = ",".join(HEADERS.values()) + "\n"
LARGE_FILE_LINES = 500

_QUOTED_PATTERN = '"(?:[^"]++|"")*+"'
_FIELD_PATTERN = literal(f"({_QUOTED_PATTERN}|[^,]*+),")
_FULLY_QUOTED_PATTERN = literal(rf"^{_QUOTED_PATTERN}\z")
_BOM_PATTERN = literal(r"^\x{FEFF}")
_LINES_EXPR = (
    rf"array_remove(split(regexp_replace(csv_text, {_BOM_PATTERN}, ''), '\r?\n'), '')"
)


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Return one typed row per data line; ``is_ragged`` flags lines whose field count differs from the header's."""
    numeric_exprs = {name: parse_number(name) for name in NUMBER_HEADERS}
    lines_df = _extract_text_fields(uploads, "posexplode")
    return project(
        lines_df,
        "upload_id",
        "line_no",
        *TEXT_HEADERS,
        **numeric_exprs,
        is_ragged="is_ragged",
    )


def audit_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per file with validation failure counts, error and warning codes, and an ``accepted`` flag."""
    non_numeric = (
        f"{c} IS NOT NULL AND {parse_number(c)} IS NULL"
        for c in REQUIRED_FIELDS
        if c in NUMBER_HEADERS
    )
    file_stats_df = aggregate(
        _extract_text_fields(uploads, "posexplode_outer"),
        ["upload_id"],
        data_lines="count(line_no)",
        missing_columns=f"max({count_true(f'{name}_at < 0' for name in REQUIRED_FIELDS)})",
        non_numeric=f"sum({count_true(non_numeric)})",
        missing_values=f"sum({count_true(f'line_no > 0 AND {c}_at >= 0 AND {c} IS NULL' for c in REQUIRED_FIELDS)})",
    )
    return derive_columns(
        file_stats_df,
        errors=concat_matching_codes(
            {
                "missing_columns": "missing_columns > 0",
                "empty": "data_lines = 0",
                "non_numeric": "non_numeric > 0",
            }
        ),
        warnings=concat_matching_codes(
            {
                "large": f"data_lines > {LARGE_FILE_LINES}",
                "missing_values": "missing_values > 0 AND missing_columns = 0",
            }
        ),
        accepted="errors = ''",
    )


def _extract_text_fields(uploads: DataFrame, explode_fn: str) -> DataFrame:
    """Extract each line's fields as strings, along with their header indices (``<field>_at``, -1 if absent)."""
    files_df = project(
        uploads,
        "upload_id",
        lines=_LINES_EXPR,
        header=f"transform({_split_fields('get(lines, 0)')}, field -> {_unquote('field')})",
    )
    indices = {
        f"{c}_at": f"int(coalesce(array_position(header, {literal(h)}), 0)) - 1"
        for c, h in HEADERS.items()
    }
    lines_df = project(
        files_df, "upload_id", "lines", width="size(header)", **indices
    ).selectExpr(
        "upload_id",
        "width",
        *indices,
        f"{explode_fn}(slice(lines, 2, size(lines))) AS (slot, line)",
    )
    return project(
        derive_columns(lines_df, fields=_split_fields("line")),
        "upload_id",
        *indices,
        line_no="slot + 1",
        is_ragged="size(fields) != width",
        **{
            name: f"nullif({_unquote(f'get(fields, {name}_at)')}, '')"
            for name in HEADERS
        },
    )


def _split_fields(line: str) -> str:
    return f"regexp_extract_all(concat({line}, ','), {_FIELD_PATTERN}, 1)"


def _unquote(field: str) -> str:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"IF({field} RLIKE {_FULLY_QUOTED_PATTERN}, {unquoted}, {field})"
