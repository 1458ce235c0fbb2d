"""Business rule validation for property records."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from rentlens.functions.sql import array, literal, is_in
from rentlens.operators.frames import aggregate, create_local_df, melt, project
from rentlens.operators.ranking import top_per_group
from rentlens.session import as_of

# Allowed values for property type and building class.
PROPERTY_TYPES = (
    "Office",
    "Industrial",
    "Retail",
    "Flex",
    "Land",
    "Specialty",
    "Multifamily",
)
BUILDING_CLASSES = ("A", "B", "C", "unknown")
LABEL_DOMAINS = {"property_type": PROPERTY_TYPES, "building_class": BUILDING_CLASSES}
MAX_YEARS_AHEAD = 5


class Rule(NamedTuple):
    """A validation rule on ``columns``. A row violates it when the SQL predicate ``violation`` is true."""

    name: str
    level: str
    columns: Sequence[str]
    violation: str


def business_rules(as_of_date: date) -> list[Rule]:
    """Return the ten standard rules. ``year_built`` may be up to ``MAX_YEARS_AHEAD`` years in the future."""
    return [
        Rule("rent_range", "warning", ["rent"], "rent NOT BETWEEN 0.5 AND 200"),
        Rule(
            "year_range",
            "warning",
            ["year_built"],
            f"year_built NOT BETWEEN 1800 AND {as_of_date.year + MAX_YEARS_AHEAD}",
        ),
        Rule(
            "leased_range",
            "error",
            ["percent_leased"],
            "percent_leased NOT BETWEEN 0 AND 100",
        ),
        Rule(
            "coordinates_range",
            "warning",
            ["latitude", "longitude"],
            "latitude NOT BETWEEN 20 AND 55 OR longitude NOT BETWEEN -130 AND -60",
        ),
        Rule("rba_positive", "error", ["rba"], "rba <= 0"),
        Rule("stories_minimum", "warning", ["stories"], "stories < 1"),
        Rule(
            "type_domain",
            "warning",
            ["property_type"],
            f"NOT {is_in('property_type', PROPERTY_TYPES)}",
        ),
        Rule("market_present", "warning", ["market_name"], "market_name IS NULL"),
        Rule(
            "class_domain",
            "warning",
            ["building_class"],
            f"NOT {is_in('building_class', BUILDING_CLASSES)}",
        ),
        Rule(
            "available_within_rba",
            "warning",
            ["available_sf", "rba"],
            "available_sf > rba",
        ),
    ]


def count_violations(
    df: DataFrame, rules: Sequence[Rule] | None = None, key: str = "property_id"
) -> DataFrame:
    """Count the rows violating each rule and find their minimum ``key``, in a single scan.

    ``rules`` defaults to ``business_rules``. Rules that reference missing columns are skipped.
    """
    if rules is None:
        rules = business_rules(as_of(df.sparkSession))
    columns = set(df.columns)
    key_expr = key if key in columns else "NULL"
    agg_exprs = [
        f"struct({literal(rule.name)} AS rule, {literal(rule.level)} AS level,"
        f" count_if({rule.violation}) AS violations,"
        f" bigint(min(IF({rule.violation}, {key_expr}, NULL))) AS first_{key})"
        for rule in rules
        if columns.issuperset(rule.columns)
    ]
    if not agg_exprs:
        return create_local_df(
            df.sparkSession,
            [],
            f"rule string, level string, violations bigint, first_{key} bigint",
        )
    return project(df, tallies=array(agg_exprs)).selectExpr("inline(tallies)")


def find_invalid_labels(
    df: DataFrame, domains: Mapping[str, Sequence[str]] = LABEL_DOMAINS, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` most frequent invalid labels for each column in ``domains``."""
    invalid_label_exprs = {
        name: f"IF({is_in(name, allowed)}, NULL, {name})"
        for name, allowed in domains.items()
    }
    invalid_df = melt(df, [], invalid_label_exprs, "column_name", "label").filter(
        "label IS NOT NULL"
    )
    label_counts_df = aggregate(invalid_df, ["column_name", "label"], n="count(*)")
    return top_per_group(label_counts_df, ["column_name"], ["n DESC", "label"], top_n)
