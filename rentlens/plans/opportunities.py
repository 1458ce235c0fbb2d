"""Jobs and queries for investment opportunity scoring, market timing and bidding strategy."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.analysis.opportunities import (
    ScreeningCriteria,
    top_opportunities,
    category_summary,
    latest_scores,
    market_summary,
    score_histogram,
    build_shortlists,
    join_opportunity_flags,
)
from rentlens.analysis.predictions import latest_per_property
from rentlens.features.matrix import rent_matrix
from rentlens.functions.numeric import is_finite
from rentlens.functions.opportunity import (
    investor_notes,
    distress_signals,
    opportunity_category,
    opportunity_score,
    recommendation,
    value_add_signals,
)
from rentlens.functions.sql import count_true, translate
from rentlens.functions.timing import (
    STANCE_FIELDS,
    STANCES,
    forecast_advice,
    scorecard_days,
    slowing_factors,
    speeding_factors,
    timing_class,
    timing_factors,
)
from rentlens.models.forest import fit_forest
from rentlens.models.isolation import flag_anomalies
from rentlens.models.presets import OPPORTUNITY_FOREST
from rentlens.operators.frames import collect_as_dicts, derive_columns, project, totals
from rentlens.serving.quotes import with_confidence
from rentlens.session import as_of, run_concurrently
from rentlens.sources.reports import JobOutput
from rentlens.sources.tables import Tables
from rentlens.storage import materialize

TURNAROUND_SCREEN = ScreeningCriteria(
    category="Strong Buy", distressed=True, value_add=True
)
_REPORT_NAME = "opportunity_report"


def opportunity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how underpriced each building is from its latest prediction, and add the recommended action."""
    return derive_columns(
        latest_scores(Tables(spark, data_dir).raw("rent_predictions")),
        **recommendation(),
    )


def confidence_weighted_opportunities(
    spark: SparkSession,
    data_dir: str,
    high: float = 1.0,
    medium: float = 0.7,
    low: float = 0.4,
) -> DataFrame:
    """Weight each opportunity score by its prediction's confidence, and flag any resulting category change."""
    if not 1 >= high > medium > low > 0:
        raise ValueError("The weights must fall from high to low, within 1 and 0.")
    tables = Tables(spark, data_dir)
    buildings = project(
        tables["property_records"],
        "property_id",
        "market_name",
        "secondary_type",
        "year_built",
    )
    scores = latest_scores(tables.raw("rent_predictions")).join(
        buildings, "property_id", "left"
    )
    return project(
        with_confidence(scores, tables["markets"]),
        "property_id",
        "prediction_id",
        "score",
        "category",
        "confidence",
        weight=translate(
            "confidence", {"HIGH": float(high), "MEDIUM": medium, "LOW": low}
        ),
        weighted_score="score * weight",
        weighted_category=opportunity_category("weighted_score"),
        is_changed="weighted_category != category",
    )


def distress_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distress flags for each building."""
    return project(
        Tables(spark, data_dir)["property_records"],
        "property_id",
        **distress_signals(as_of(spark)),
    )


def value_add_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag buildings whose rent could be raised through renovation or lease-up."""
    flagged_df = _get_flagged_scores(Tables(spark, data_dir), "right")
    return project(
        flagged_df, "property_id", "upside_pct", *value_add_signals(as_of(spark))
    )


def investment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored building's recommended action, strategy description, and distress and value-add notes."""
    return project(
        _get_flagged_scores(Tables(spark, data_dir), "left"),
        "property_id",
        "property_address",
        "market_name",
        "upside_pct",
        "score",
        "category",
        **recommendation(),
        **investor_notes(),
    )


def opportunity_portfolio_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the portfolio by opportunity category, and write a score histogram as a JSON report."""
    columns = ("category", "score", "upside_pct", "is_distressed", "is_value_add")
    flagged_df = materialize(
        project(_get_flagged_scores(Tables(spark, data_dir), "left"), *columns)
    )
    bins = sorted(
        collect_as_dicts(score_histogram(flagged_df)), key=lambda row: row["bin_no"]
    )
    JobOutput(spark, output_dir).write_json("score_histogram", bins=bins)
    return category_summary(flagged_df)


def opportunity_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank markets by mean opportunity score, including each market's top-scoring building."""
    tables = Tables(spark, data_dir)
    return market_summary(
        latest_scores(tables.raw("rent_predictions")), tables["property_records"]
    )


def opportunity_shortlist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    screen: ScreeningCriteria = TURNAROUND_SCREEN,
    length: int = 20,
    sort_by: str = "score",
    ascending: bool = False,
) -> DataFrame:
    """Return the top-scoring buildings that match the ``screen`` criteria, overall and per market.

    All matching buildings are written to the ``screened_buildings`` CSV report, sorted by ``sort_by``.
    """
    candidates = materialize(
        _get_flagged_scores(Tables(spark, data_dir), "inner").filter(screen.condition())
    )
    sorted_df = candidates.orderBy(
        [sort_by, "property_id"], ascending=[ascending, True]
    )
    JobOutput(spark, output_dir).write_csv("screened_buildings", sorted_df)
    return build_shortlists(candidates, length)


def opportunity_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, top: int = 20
) -> DataFrame:
    """Train a new random forest and report underpriced, distressed, value-add and anomalous validation buildings."""
    records = Tables(spark, data_dir)["property_records"]
    output = JobOutput(spark, output_dir)
    matrix = rent_matrix(records)
    predictions, anomalies = run_concurrently(
        spark,
        lambda: fit_forest(matrix.train, OPPORTUNITY_FOREST).predict(matrix.val),
        lambda: flag_anomalies(
            project(matrix.val, "property_id", "features"), "property_id"
        ),
    )
    scores = materialize(
        project(
            predictions, "property_id", "actual", "predicted", **opportunity_score()
        )
    )
    top_ranks = project(top_opportunities(scores, top), "property_id", top_rank="rank")
    report = materialize(
        project(
            join_opportunity_flags(scores, records)
            .join(anomalies, "property_id")
            .join(top_ranks, "property_id", "left"),
            "property_id",
            "property_address",
            "market_name",
            "city",
            "actual",
            "predicted",
            "upside_pct",
            "score",
            "category",
            "distress_count",
            "is_distressed",
            "value_add_score",
            "is_value_add",
            "anomaly_score",
            "is_anomaly",
            "top_rank",
        )
    )
    flag_count_exprs = {
        name: f"count_if(is_{name})" for name in ("distressed", "value_add", "anomaly")
    }
    _, categories, counts = run_concurrently(
        spark,
        lambda: output.write_csv(_REPORT_NAME, report),
        lambda: collect_as_dicts(category_summary(report)),
        lambda: totals(report, buildings="count(*)", **flag_count_exprs),
    )
    output.write_json("opportunity_summary", categories=categories, counts=counts)
    return report


def newest_opportunity_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest report that ``opportunity_report_job`` wrote to ``output_dir``."""
    return JobOutput(spark, output_dir).read_csv(_REPORT_NAME)


def market_timing_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each request's days on market with the rule-based scorecard.

    The result includes the timing class and the counts of slowing and speeding factors. The bidding strategy for
    each timing class is written as a JSON report.
    """
    stances = {
        timing: dict(zip(STANCE_FIELDS, stance, strict=True))
        for timing, stance in STANCES.items()
    }
    JobOutput(spark, output_dir).write_json("bidding_stances", stances=stances)
    as_of_date = as_of(spark)
    return project(
        Tables(spark, data_dir)["valuation_requests"],
        "request_id",
        predicted_days=scorecard_days(as_of_date),
        timing=timing_class("predicted_days"),
        slowing_factors=count_true(slowing_factors(as_of_date).values()),
        speeding_factors=count_true(speeding_factors(as_of_date).values()),
    )


def market_timing_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factors that increase or decrease each request's days on market, one row per factor."""
    requests = Tables(spark, data_dir)["valuation_requests"]
    return requests.selectExpr("request_id", f"inline({timing_factors(as_of(spark))})")


def dom_bidding_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the timing class and bidding strategy from each building's latest days-on-market prediction."""
    latest_df = latest_per_property(
        Tables(spark, data_dir).raw("dom_predictions").filter(is_finite("predicted"))
    )
    return project(
        latest_df, "property_id", "prediction_id", **forecast_advice("predicted")
    )


def _get_flagged_scores(tables: Tables, how: str) -> DataFrame:
    return join_opportunity_flags(
        latest_scores(tables.raw("rent_predictions")), tables["property_records"], how
    )
