"""Incremental upserts into a versioned table that holds the latest listing per address."""

from pyspark.sql import DataFrame

from rentlens.functions.sql import literal
from rentlens.operators.frames import aggregate, derive_columns, project
from rentlens.operators.joins import materialize_for_reuse
from rentlens.operators.ranking import first_per_group, over, with_rank
from rentlens.preparation.cleaning import parse_listings
from rentlens.preparation.duplicates import LATEST_FIRST, latest_listings
from rentlens.sources.stored_table import StoredTable

ADDRESS_KEY = ("property_address",)
_VALID_ROW_FILTER = "property_address IS NOT NULL AND rent IS NOT NULL"
_COLUMNS = (
    "property_address",
    "property_id",
    "row_id",
    "market_name",
    "rent",
    "last_sale_date",
)


def initialize_table(table: StoredTable, records: DataFrame) -> None:
    """Seed the table from existing records. Their ``outcome`` is 'kept' until an export replaces them."""
    valid_df = project(
        derive_columns(records.filter(_VALID_ROW_FILTER), row_id="bigint(NULL)"),
        *_COLUMNS,
        outcome="'kept'",
    )
    table.replace(
        first_per_group(valid_df, ADDRESS_KEY, ["last_sale_date DESC", "property_id"])
    )


def split_into_batches(exports: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the exports into at most ``num_batches`` batches of whole files.

    Each batch filters on a range of file names, so the predicate can be pushed down to the scan.
    """
    ranked_files = with_rank(
        project(exports, "export_file").distinct(), [], ["export_file"]
    )
    file_ranges = aggregate(
        derive_columns(
            ranked_files, delivery=f"(rank - 1) * {num_batches} DIV group_rows"
        ),
        ["delivery"],
        first="min(export_file)",
        last="max(export_file)",
    )
    return [
        exports.filter(
            f"export_file BETWEEN {literal(first_file)} AND {literal(last_file)}"
        )
        for _, first_file, last_file in sorted(file_ranges.collect())
    ]


def upsert_batch(table: StoredTable, exports: DataFrame) -> None:
    """Insert new addresses and update those with a later sale, writing only the changed rows.

    Rows for an address are totally ordered (latest sale, then seeded records, then the lowest ``row_id``),
    so the upsert is idempotent and independent of batch order.
    """
    incoming = materialize_for_reuse(
        latest_listings(
            project(parse_listings(exports), *_COLUMNS).filter(_VALID_ROW_FILTER)
        )
    )
    candidates = table.rows_for(incoming).unionByName(
        incoming, allowMissingColumns=True
    )
    ranked = derive_columns(
        candidates,
        place=f"row_number() {over(ADDRESS_KEY, [*LATEST_FIRST, 'outcome DESC'])}",
        stored_outcome=f"max(outcome) {over(ADDRESS_KEY)}",
    )
    upserts = ranked.filter("place = 1 AND outcome IS NULL")
    table.add(
        project(
            upserts,
            *_COLUMNS,
            outcome="IF(stored_outcome IN ('kept', 'updated'), 'updated', 'inserted')",
        )
    )
