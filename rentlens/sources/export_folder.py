"""Reader for a folder of CSV exports whose headers vary between files."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from rentlens.functions.sql import quoted
from rentlens.operators.frames import aggregate, project, totals
from rentlens.sources.tables import EXPORT_TYPES, to_ddl_schema
from rentlens.storage import qualify_path

# Vendor headers whose column names don't follow the default rule in ``column_name``.
IRREGULAR_HEADERS = {
    "Average Weighted Rent": "avg_weighted_rent",
    "Avg Rent-Direct (Industrial)": "avg_direct_rent",
    "Building Operating Expenses": "operating_expenses",
    "Building Tax Expenses": "tax_expenses",
    "Fema Flood Zone": "flood_zone",
    "FEMA Map Date": "flood_map_date",
    "In SFHA": "in_flood_area",
    "Land Area (AC)": "land_acres",
    "Land Area (SF)": "land_sf",
    "Office Space": "office_sf",
    "PropertyID": "property_id",
    "Rent/SF/Yr": "rent",
    "State": "state_code",
    "Total Available Space (SF)": "available_sf",
    "Vacancy %": "vacancy_pct",
}
# Default expressions for the ingestion metadata columns, used when a file doesn't provide them.
_LOAD_DEFAULTS = {
    "row_id": "string(monotonically_increasing_id())",
    "export_file": "_metadata.file_name",
    "exported_at": "string(_metadata.file_modification_time)",
}


def column_name(header: str) -> str:
    """Normalize a header to its column name: 'Number Of Loading Docks' becomes ``loading_docks``. Idempotent."""
    return IRREGULAR_HEADERS.get(header) or header.removeprefix(
        "Number Of "
    ).lower().replace(" ", "_")


def read_export_folder(
    spark: SparkSession, folder: str, types: Mapping[str, str] = EXPORT_TYPES
) -> DataFrame:
    """Read the top-level ``.csv`` files in ``folder`` into one DataFrame with the declared ``types``.

    Columns are matched by header name: missing columns are null and any extra columns are ignored. An empty
    field is null and a quoted empty field is an empty string. A value that can't be cast to its type fails the
    read instead of being silently lost. Files without ingestion metadata columns default to their file name,
    modification time, and row ids that are unique within one read.

    Spark's CSV reader matches columns by position, so fields are read positionally and realigned per Arrow batch.
    This takes two scans, one for the widest header and one for the rows, regardless of the number of files and layouts.
    """
    # Only recursive file lookup disables partition discovery; files in subfolders are then pruned by path depth.
    listing_options = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
    depth = len(re.split("/+", qualify_path(spark, folder).rstrip("/"))) + 1
    is_top_level = f"size(split(_metadata.file_path, '/+')) = {depth}"
    width = max(
        len(types),
        _get_max_header_width(
            spark.read.text(folder, **listing_options).filter(is_top_level)
        ),
    )
    positional_types = {f"field_{i}": "string" for i in range(width + 1)}
    # Spark reads ``nullValue`` as null even when quoted, so use a sentinel that can't occur in the data.
    reader = spark.read.schema(to_ddl_schema(positional_types)).options(
        multiLine=True, escape='"', nullValue=uuid.uuid4().hex
    )
    raw_df = reader.csv(folder, **listing_options).filter(is_top_level)
    aligned_df = project(
        raw_df, *positional_types, file="_metadata.file_path", **_LOAD_DEFAULTS
    ).mapInArrow(
        partial(_align_columns_by_header, list(types), len(positional_types)),
        to_ddl_schema(dict.fromkeys(types, "string")),
    )
    return project(
        aligned_df,
        **{
            name: (
                quoted(name)
                if dtype == "string"
                else f"CAST(nullif({quoted(name)}, '') AS {dtype})"
            )
            for name, dtype in types.items()
        },
    )


def _get_max_header_width(lines: DataFrame) -> int:
    """Return the maximum header field count; quoted commas inflate it. Reads only the first split of each file."""
    field_counts = project(
        lines.filter("_metadata.file_block_start = 0 AND trim(value) != ''"),
        file="_metadata.file_path",
        place="monotonically_increasing_id()",
        fields="octet_length(value) - octet_length(replace(value, ',')) + 1",
    )
    return (
        totals(
            aggregate(field_counts, ["file"], fields="min_by(fields, place)"),
            most="max(fields)",
        )["most"]
        or 0
    )


def _align_columns_by_header(
    names: Sequence[str], width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map positional fields to the columns in ``names`` using each file's header row.

    Multi-line CSV files are not splittable, so a task reads each file in full, starting with its header.
    """
    current_file, header = None, []
    for batch in batches:
        file_runs = pc.run_end_encode(batch["file"])
        run_ends = file_runs.run_ends.to_pylist()
        for file, start, end in zip(
            file_runs.values.to_pylist(), [0, *run_ends[:-1]], run_ends, strict=True
        ):
            rows = batch[start:end]
            if file != current_file:
                current_file, header = file, [
                    column_name(field[0].as_py() or "")
                    for field in rows.columns[:width]
                ]
                if header[-1]:
                    raise ValueError(
                        f"The header of {file} is too wide to have line breaks in it"
                    )
                rows = rows[1:]
            null_column = pa.nulls(len(rows), rows.schema.field(0).type)
            columns = {name: rows[name] for name in _LOAD_DEFAULTS}
            columns |= {
                name: rows[header.index(name)] for name in names if name in header
            }
            yield pa.record_batch(
                {name: columns.get(name, null_column) for name in names}
            )
