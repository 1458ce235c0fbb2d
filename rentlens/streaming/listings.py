"""Streaming jobs that process incoming listing exports."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rentlens.audits.rules import business_rules
from rentlens.columns import IGNORED_COLUMNS
from rentlens.functions.sql import concat_matching_codes
from rentlens.operators.frames import aggregate, derive_columns, project
from rentlens.preparation.cleaning import parse_listings, parse_text_numbers
from rentlens.preparation.duplicates import staleness
from rentlens.session import as_of, run_concurrently
from rentlens.sources.reports import JobOutput
from rentlens.sources.stored_table import StoredTable
from rentlens.streaming.files import for_each_batch

ACCEPTED_TABLE = "accepted_listings"
QUARANTINE_TABLE = "quarantined_listings"


def validate_exports(exports: DataFrame, output: JobOutput) -> DataStreamWriter:
    """Parse and append valid rows to the accepted table; quarantine raw rows that violate an error-level rule."""
    rules = business_rules(as_of(output.spark))
    violations_expr = concat_matching_codes(
        {rule.name: rule.violation for rule in rules if rule.level == "error"}
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = derive_columns(batch_df, broken_rules=violations_expr)
        accepted_df = parse_text_numbers(
            validated_df.filter("broken_rules = ''").drop(
                "broken_rules", *IGNORED_COLUMNS
            )
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: output.table(ACCEPTED_TABLE).add(accepted_df, batch_id),
            lambda: output.table(QUARANTINE_TABLE).add(
                validated_df.filter("broken_rules != ''"), batch_id
            ),
        )

    return for_each_batch(exports, output, "export_checks", write_batch)


def build_export_file_report(output: JobOutput) -> DataFrame:
    """Summarize ``validate_exports`` output per file: row counts, and nulls and out-of-range rents in accepted rows."""
    violations = {
        rule.name: rule.violation for rule in business_rules(as_of(output.spark))
    }
    accepted_df = project(
        output.table(ACCEPTED_TABLE).read(),
        "export_file",
        "exported_at",
        "rent",
        "market_name",
        passed="true",
    )
    rejected_df = project(
        output.table(QUARANTINE_TABLE).read(),
        "export_file",
        "exported_at",
        passed="false",
    )
    return aggregate(
        accepted_df.unionByName(rejected_df, allowMissingColumns=True),
        ["export_file"],
        first_exported_at="min(exported_at)",
        received="count(*)",
        accepted="count_if(passed)",
        rejected="count_if(NOT passed)",
        without_rent="count_if(passed AND rent IS NULL)",
        odd_rent=f"count_if({violations['rent_range']})",
        without_market="count_if(passed AND market_name IS NULL)",
        mean_rent="avg(rent)",
    )


def get_latest_listing_table(output: JobOutput) -> StoredTable:
    """Return the table maintained by ``track_latest_listings``."""
    return output.table("latest_listings", ["property_address"])


def track_latest_listings(exports: DataFrame, output: JobOutput) -> DataStreamWriter:
    """Upsert the most recently sold listing with a rent per address. Each batch writes only the updated addresses."""
    by_address_df = aggregate(
        parse_listings(exports).filter("rent IS NOT NULL"),
        ["property_address"],
        latest=f"min(struct({staleness('last_sale_date')} AS staleness, row_id, market_name, rent, last_sale_date))",
        times_seen="count(*)",
        last_exported_at="max(exported_at)",
    )
    latest_df = by_address_df.selectExpr(
        "latest.row_id",
        "property_address",
        "latest.market_name",
        "latest.rent",
        "latest.last_sale_date",
        "times_seen",
        "last_exported_at",
    )
    return for_each_batch(
        latest_df,
        output,
        "latest_listings",
        get_latest_listing_table(output).add,
        "update",
    )
