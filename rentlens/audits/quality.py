"""Schema and data quality checks for listings."""

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from rentlens.audits.findings import Finding, check_required_columns
from rentlens.audits.rules import Rule, business_rules, count_violations
from rentlens.columns import DATE_COLUMNS, LISTING_COLUMNS, MEASURE_COLUMNS
from rentlens.functions.parsing import parse_date
from rentlens.functions.sql import array
from rentlens.operators.frames import (
    aggregate,
    double_cast_exprs,
    derive_columns,
    melt,
    numeric_columns,
    existing_columns,
    project,
    totals,
)
from rentlens.operators.joins import lookup_join
from rentlens.operators.profile import column_profile, row_digest
from rentlens.operators.quantiles import Quantile, summarize
from rentlens.preparation.cleaning import PARSERS
from rentlens.session import as_of, run_concurrently
from rentlens.storage import materialize

# Required columns for each preparation stage, and the severity level reported when one is missing.
EXPECTED_COLUMNS = {
    "raw": (LISTING_COLUMNS, "warning"),
    "clean": (
        ("property_address", "market_name", "latitude", "longitude", "rent"),
        "error",
    ),
    "split": (("rent",), "error"),
}
NON_NEGATIVE_COLUMNS = (
    "rba",
    "land_acres",
    "land_sf",
    "rent",
    "for_sale_price",
    "last_sale_price",
    "stories",
)
OUTLIER_IQR_MULTIPLIER = 3
MIN_VALUES_FOR_OUTLIERS = 10
# Every export has some unparseable values such as "Not Disclosed"; a much higher share suggests a format change.
MAX_UNPARSED_SHARE = 0.25


def iqr_outliers(
    frame: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS, rows: int | None = None
) -> DataFrame:
    """Count values more than 3 * IQR outside the quartiles, for each measure with at least ten non-null values."""
    unpivoted_df = melt(
        frame, [], double_cast_exprs(columns), "column_name", "value"
    ).filter("value IS NOT NULL")
    quartiles_df = summarize(
        unpivoted_df,
        ["column_name"],
        {"n": "count(*)", "q1": Quantile("value", 0.25), "q3": Quantile("value", 0.75)},
        largest_group=frame.count() if rows is None else rows,
    )
    bounds_df = materialize(
        derive_columns(
            quartiles_df.filter(f"n >= {MIN_VALUES_FOR_OUTLIERS}"),
            lower_bound=f"q1 - {OUTLIER_IQR_MULTIPLIER} * (q3 - q1)",
            upper_bound=f"q3 + {OUTLIER_IQR_MULTIPLIER} * (q3 - q1)",
        )
    )
    outlier_counts_df = aggregate(
        lookup_join(unpivoted_df, bounds_df, ["column_name"], "inner"),
        bounds_df.columns,
        outliers="count_if(q3 > q1 AND (value < lower_bound - 1e-9 OR value > upper_bound + 1e-9))",
    )
    return derive_columns(
        outlier_counts_df,
        outlier_share="outliers / n",
        is_flagged="outlier_share > 0.1D",
    )


def schema_findings(columns: Sequence[str], stage: str = "clean") -> list[Finding]:
    """Validate a table's column names for the given stage: 'raw', 'clean' or 'split'."""
    findings = check_required_columns(columns, *EXPECTED_COLUMNS[stage])
    findings += [
        Finding("repeated_column", name, "error", float(n))
        for name, n in Counter(columns).items()
        if n > 1
    ]
    if stage == "split" and "property_address" in columns:
        # The address lets a model memorize individual buildings instead of generalizing.
        findings.append(Finding("key_present", "property_address", "warning"))
    return findings


def audit_listings(
    frame: DataFrame, columns: Sequence[str] = LISTING_COLUMNS, stage: str = "clean"
) -> list[Finding]:
    """Run all schema, data quality and business rule checks for the ``columns`` present in the DataFrame."""
    row_count = frame.count()
    if not row_count:
        return [Finding("empty_table", "table", "error", 0.0)]
    findings = schema_findings(frame.columns, stage)

    frame = frame.drop(
        *(
            finding.subject
            for finding in findings
            if finding.check_name == "repeated_column"
        )
    )
    columns = existing_columns(frame, columns)
    measures = [name for name in numeric_columns(frame) if name in columns]
    non_numeric_measures = [
        name for name in columns if name in MEASURE_COLUMNS and name not in measures
    ]
    findings += [
        Finding("not_numeric", name, "warning") for name in non_numeric_measures
    ]

    checks = [partial(_rule_findings, frame.drop(*non_numeric_measures))]
    if columns:
        checks += [
            partial(_column_findings, frame, columns, row_count),
            partial(_duplicate_findings, frame, columns),
        ]
    if measures:
        checks.append(partial(_outlier_findings, frame, measures, row_count))
    return findings + [
        finding
        for check_findings in run_concurrently(frame.sparkSession, *checks)
        for finding in check_findings
    ]


def audit_exports(exports: DataFrame) -> list[Finding]:
    """Parse numeric strings in raw exports, run ``audit_listings``, and report each column's parse failure rate."""
    string_columns = _text_columns(exports, PARSERS)
    findings, unparsed_shares = run_concurrently(
        exports.sparkSession,
        lambda: audit_listings(
            derive_columns(
                exports, **{name: PARSERS[name](name) for name in string_columns}
            ),
            stage="raw",
        ),
        lambda: totals(
            exports,
            **{
                name: f"try_divide({_count_unparsed(name)}, count({name}))"
                for name in string_columns
            },
        ),
    )
    return findings + [
        Finding(
            "unparsed_text",
            name,
            "warning" if share > MAX_UNPARSED_SHARE else "info",
            share,
        )
        for name, share in unparsed_shares.items()
        if share
    ]


def describe_listings(frame: DataFrame) -> list[Finding]:
    """Compute info-level findings in one scan: table size, null rate, rent range, and dates or numbers stored as strings."""
    listing_columns = existing_columns(frame, LISTING_COLUMNS)
    non_null_count = " + ".join(["0", *(f"count({name})" for name in listing_columns)])
    metrics = {
        ("row_count", "table"): "count(*)",
        ("column_count", "table"): str(len(frame.columns)),
        (
            "missing_share",
            "table",
        ): f"1 - try_divide({non_null_count}, {len(LISTING_COLUMNS)} * count(*))",
        **{
            ("date_as_text", name): _count_unparsed(name)
            for name in _text_columns(frame, DATE_COLUMNS)
        },
        **{
            ("number_as_text", name): _count_unparsed(name)
            for name in _text_columns(frame, PARSERS)
        },
    }
    if "rent" in numeric_columns(frame):
        metrics |= {("lowest", "rent"): "min(rent)", ("highest", "rent"): "max(rent)"}
    observed = totals(
        frame, figures=array(f"double({expr})" for expr in metrics.values())
    )["figures"]
    findings = [
        Finding(*key, "info", value)
        for key, value in zip(metrics, observed, strict=True)
        if value is not None
    ]
    return findings if observed[0] else findings[:1]


def _column_findings(
    frame: DataFrame, columns: Sequence[str], rows: int
) -> list[Finding]:
    profile = sorted(column_profile(frame, columns, count_numbers=False).collect())
    findings = []
    for column in profile:
        name = column.column_name
        null_share = column.null_count / rows
        if column.null_count == rows:
            findings.append(Finding("all_null", name, "error", float(rows)))
        if null_share > 0.95:
            findings.append(Finding("high_missing", name, "warning", null_share))
        if column.is_constant:
            findings.append(Finding("zero_variance", name, "warning", 1.0))
        if column.data_type == "string" and column.distinct_values / rows > 0.95:
            findings.append(
                Finding(
                    "identifier_like", name, "warning", column.distinct_values / rows
                )
            )
    overall_null_share = sum(column.null_count for column in profile) / (
        rows * len(profile)
    )
    if overall_null_share > 0.5:
        findings.append(
            Finding("overall_missing", "table", "warning", overall_null_share)
        )
    return findings


def _duplicate_findings(frame: DataFrame, columns: Sequence[str]) -> list[Finding]:
    digests_df = project(frame, digest=row_digest(frame, columns))
    duplicate_count = totals(digests_df, copies="count(*) - count(DISTINCT digest)")[
        "copies"
    ]
    return (
        [Finding("duplicate_rows", "table", "warning", float(duplicate_count))]
        if duplicate_count
        else []
    )


def _outlier_findings(
    frame: DataFrame, measures: Sequence[str], rows: int
) -> list[Finding]:
    flagged_rows = sorted(
        iqr_outliers(frame, measures, rows).filter("is_flagged").collect()
    )
    return [
        Finding("many_outliers", row.column_name, "warning", row.outlier_share)
        for row in flagged_rows
    ]


def _rule_findings(frame: DataFrame) -> list[Finding]:
    """Return findings for business rule violations and negative values, counted in a single scan."""
    non_negative_rules = [
        Rule(name, "warning", [name], f"{name} < 0") for name in NON_NEGATIVE_COLUMNS
    ]
    counts_df = count_violations(
        frame, [*business_rules(as_of(frame.sparkSession)), *non_negative_rules]
    )
    return [
        Finding(
            "negative_values" if rule in NON_NEGATIVE_COLUMNS else "business_rule",
            rule,
            level,
            float(violations),
        )
        for rule, level, violations, _ in counts_df.filter("violations > 0").collect()
    ]


def _text_columns(frame: DataFrame, columns: Iterable[str]) -> list[str]:
    return [
        name
        for name in columns
        if (name, "string") in frame.dtypes and frame.columns.count(name) == 1
    ]


def _count_unparsed(name: str) -> str:
    """Return a SQL expression counting the non-null strings in a column that fail to parse as a number or date."""
    return f"count_if({name} IS NOT NULL AND {PARSERS.get(name, parse_date)(name)} IS NULL)"
