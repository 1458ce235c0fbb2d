"""Jobs and queries that ingest, clean, split and upsert the vendor's listing exports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rentlens.audits.splits import by_labeling, market_shares, profile_splits
from rentlens.columns import (
    CATEGORY_COLUMNS,
    DOUBLE_COLUMNS,
    SEED,
    SPLIT_SHARES,
    TEXT_NUMBER_COLUMNS,
    YEAR_COLUMNS,
)
from rentlens.operators.frames import (
    collect_as_dicts,
    conform_to_schema,
    derive_columns,
    project,
)
from rentlens.operators.profile import approximate_profile
from rentlens.preparation.cleaning import (
    clean_listings,
    parse_listings,
    parse_text_numbers,
    prune_profile,
    table_summary,
)
from rentlens.preparation.duplicates import repeated_addresses
from rentlens.preparation.splits import (
    ESSENTIAL_COLUMNS,
    require_disjoint,
    split_listings,
    useless_columns,
)
from rentlens.preparation.upsert import (
    ADDRESS_KEY,
    split_into_batches,
    initialize_table,
    upsert_batch,
)
from rentlens.session import run_concurrently
from rentlens.sources.export_folder import read_export_folder
from rentlens.sources.reports import JobOutput
from rentlens.sources.tables import EXPORT_TYPES, RECORD_TYPES, Tables


def ingest_exports_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the top-level CSV exports in ``data_dir`` into the ``raw_exports`` table, preserving every value."""
    return (
        JobOutput(spark, output_dir)
        .table("raw_exports")
        .replace(read_export_folder(spark, data_dir))
    )


def parse_listing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each exported row's free-text rent, height, counts, expenses and sale date into typed columns."""
    listings = parse_listings(Tables(spark, data_dir)["listing_exports"])
    return project(listings, "row_id", *TEXT_NUMBER_COLUMNS, "last_sale_date")


def column_prune_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the exported columns and flag constant, sparse and identifier columns for dropping."""
    return prune_profile(Tables(spark, data_dir)["listing_exports"])


def approx_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the numeric columns' distinct counts and percentiles in one scan, without shuffling raw values."""
    return approximate_profile(
        Tables(spark, data_dir)["listing_exports"], DOUBLE_COLUMNS + YEAR_COLUMNS
    )


def repeated_address_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duplicate address with its exact duplicate count and the row that deduplication keeps."""
    return repeated_addresses(Tables(spark, data_dir)["listing_exports"])


def clean_listings_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the exports, write them to the ``clean_listings`` table and summarize its columns.

    Returns the columns that cleaning changes, read back from the table.
    """
    output = JobOutput(spark, output_dir)
    exports = Tables(spark, data_dir).as_stored("listing_exports")
    stored_df = output.table("clean_listings").replace(clean_listings(exports))
    output.write_json("clean_listings_summary", **table_summary(stored_df))
    cleaned_columns = (*TEXT_NUMBER_COLUMNS, *CATEGORY_COLUMNS)
    return project(
        stored_df,
        "row_id",
        "property_address",
        "market_name",
        *cleaned_columns,
        "last_sale_date"
    )


def create_splits_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "rent",
    shares: Mapping[str, float] = SPLIT_SHARES,
    seed: int = SEED,
) -> DataFrame:
    """Create leakage-free train, val and test splits, deduplicated by address and stratified by market.

    The ``splits`` table is partitioned by split. Nothing is written if two splits share an address.
    """
    output = JobOutput(spark, output_dir)
    cleaned_df = clean_listings(Tables(spark, data_dir).as_stored("listing_exports"))
    dropped_columns, listings = run_concurrently(
        spark,
        lambda: useless_columns(cleaned_df, target),
        lambda: split_listings(cleaned_df, target, shares, seed),
    )
    require_disjoint(listings)
    stored_df = output.table("splits").replace(
        listings.drop(*dropped_columns), partition_by=["split"]
    )
    labeled_df = by_labeling(stored_df, ["split"])
    run_concurrently(
        spark,
        lambda: output.write_json(
            "split_summary",
            dropped_columns=dropped_columns,
            splits=collect_as_dicts(profile_splits(labeled_df)),
        ),
        lambda: output.write_csv("split_market_shares", market_shares(labeled_df)),
    )
    return project(stored_df, "row_id", *ESSENTIAL_COLUMNS, "split")


def records_from_exports(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Build a ``property_records`` training table from the exports: typed, deduplicated by address and split.

    A record's ``property_id`` is the ``row_id`` of its listing. Categorical values and market names are left as
    exported to match the input seen at scoring time.
    """
    exports = conform_to_schema(
        Tables(spark, data_dir).as_stored("listing_exports"), EXPORT_TYPES
    )
    listings = split_listings(
        derive_columns(parse_text_numbers(exports), _market="market_name"), seed=seed
    )
    return conform_to_schema(
        derive_columns(listings, property_id="row_id", market_name="_market"),
        RECORD_TYPES,
    )


def upsert_exports_into_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Upsert all exports into the ``current_listings`` table, in batches of whole files.

    The table is initialized from ``property_records`` if it doesn't exist yet. Returns the updated table.
    """
    tables = Tables(spark, data_dir)
    target_table = JobOutput(spark, output_dir).table("current_listings", ADDRESS_KEY)
    if not target_table.exists():
        initialize_table(target_table, tables["property_records"])
    for batch in split_into_batches(tables["listing_exports"], deliveries):
        upsert_batch(target_table, batch)
    return target_table.read()
