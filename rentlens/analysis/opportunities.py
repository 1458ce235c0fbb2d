"""Identify potentially underpriced buildings and summarize them for investors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rentlens.analysis.predictions import latest_per_property
from rentlens.functions.numeric import equal_width_bin, is_finite
from rentlens.functions.opportunity import (
    distress_signals,
    opportunity_score,
    value_add_signals,
)
from rentlens.functions.sql import literal
from rentlens.operators.frames import (
    aggregate,
    conform_to_schema,
    derive_columns,
    create_local_df,
    project,
    totals,
)
from rentlens.operators.ranking import over, top_per_group, with_rank
from rentlens.session import as_of

RANKING_ORDER = ("score DESC", "property_id")
# Schema of the record columns used in reports and flags. Missing columns are filled with null and trigger no flags.
BUILDING_TYPES = {
    "property_id": "bigint",
    "property_address": "string",
    "market_name": "string",
    "city": "string",
    "vacancy_pct": "double",
    "days_on_market": "double",
    "percent_leased": "double",
    "year_built": "int",
    "year_renovated": "int",
}


@dataclass(frozen=True)
class ScreeningCriteria:
    """Investor screening filters. All criteria that are set are combined with AND."""

    category: str | None = None
    lowest_score: float | None = None
    highest_score: float | None = None
    market: str | None = None
    distressed: bool | None = None
    value_add: bool | None = None

    def condition(self) -> str:
        """Return the criteria as a SQL predicate for the output of ``join_opportunity_flags``."""
        criteria = {
            "category =": self.category,
            "score >=": self.lowest_score,
            "score <=": self.highest_score,
            "market_name =": self.market,
            "is_distressed =": self.distressed,
            "is_value_add =": self.value_add,
        }
        predicates = [
            f"{comparison} {literal(value)}"
            for comparison, value in criteria.items()
            if value is not None
        ]
        return " AND ".join(predicates) or "true"


def latest_scores(prediction_log: DataFrame) -> DataFrame:
    """Compute each property's upside, score and category from its latest prediction with finite values and nonzero rent."""
    latest_df = latest_per_property(
        prediction_log.filter(
            f"{is_finite('predicted')} AND {is_finite('actual')} AND actual != 0"
        )
    )
    return project(
        latest_df,
        "property_id",
        "prediction_id",
        "actual",
        "predicted",
        rent_diff="predicted - actual",
        **opportunity_score(),
    )


def join_opportunity_flags(
    scores: DataFrame, records: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join scores (one per property) to property records and add the distress and value-add flags."""
    joined_df = scores.join(
        conform_to_schema(records, BUILDING_TYPES), "property_id", how
    )
    as_of_date = as_of(records.sparkSession)
    return derive_columns(
        joined_df, **distress_signals(as_of_date), **value_add_signals(as_of_date)
    )


def category_summary(flagged_df: DataFrame) -> DataFrame:
    """Compute the count, share, mean score, mean upside and flag counts per category, plus an 'All' total row."""
    summary_df = aggregate(
        derive_columns(
            flagged_df.filter("category IS NOT NULL"),
            category="explode(array(category, 'All'))",
        ),
        ["category"],
        n="count(*)",
        mean_score="avg(score)",
        mean_upside_pct="avg(upside_pct)",
        distressed="count_if(is_distressed)",
        value_add="count_if(is_value_add)",
    )
    with_share_df = derive_columns(summary_df, share="n / max(n) OVER ()")
    return project(
        with_share_df,
        "category",
        "n",
        "share",
        "mean_score",
        "mean_upside_pct",
        "distressed",
        "value_add",
    )


def score_histogram(scores: DataFrame, num_bins: int = 50) -> DataFrame:
    """Count scores in ``num_bins`` equal-width bins between the minimum and maximum score."""
    bin_params = totals(
        scores, lowest="min(score)", width=f"(max(score) - min(score)) / {num_bins}"
    )
    min_score = bin_params["lowest"]
    width = bin_params["width"]
    edges = (
        []
        if min_score is None
        else [
            (i + 1, min_score + i * width, min_score + (i + 1) * width)
            for i in range(num_bins)
        ]
    )
    bins_df = create_local_df(
        scores.sparkSession, edges, "bin_no int, lower_edge double, upper_edge double"
    )
    bin_expr = equal_width_bin(
        "score", f"double({literal(min_score)})", f"double({literal(width)})", num_bins
    )
    counts_df = aggregate(
        project(scores.filter("score IS NOT NULL"), bin_no=bin_expr),
        ["bin_no"],
        found="count(*)",
    )
    return project(
        bins_df.join(counts_df, "bin_no", "left"),
        *bins_df.columns,
        n="coalesce(found, 0)",
    )


def market_summary(scores: DataFrame, records: DataFrame) -> DataFrame:
    """Rank markets by mean score and report the top-scoring property in each."""
    with_market_df = scores.join(
        project(
            records.filter("market_name IS NOT NULL"), "property_id", "market_name"
        ),
        "property_id",
    )
    mean_exprs = {
        f"mean_{name}": f"avg({name})"
        for name in ("score", "upside_pct", "actual", "predicted")
    }
    market_stats_df = aggregate(
        with_market_df,
        ["market_name"],
        n="count(*)",
        **mean_exprs,
        best_property_id="min(struct(-score, property_id)).property_id",
        best_score="max(score)",
    )
    ranked_df = derive_columns(
        with_rank(market_stats_df, [], ["mean_score DESC", "market_name"]),
        rank="int(rank)",
    )
    return project(
        ranked_df,
        "market_name",
        "n",
        *mean_exprs,
        "rank",
        "best_property_id",
        "best_score",
    )


def top_opportunities(scores: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` highest-scoring rows with a ``rank`` column."""
    top_df = (
        scores.filter("score IS NOT NULL")
        .orderBy(["score", "property_id"], ascending=[False, True])
        .limit(top_n)
    )
    return derive_columns(top_df, rank=f"row_number() {over([], RANKING_ORDER)}")


def build_shortlists(candidates: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` highest-scoring candidates overall and per market."""
    overall_df = derive_columns(top_opportunities(candidates, top_n), scope="'overall'")
    by_market_df = top_per_group(
        candidates.filter("market_name IS NOT NULL"),
        ["market_name"],
        RANKING_ORDER,
        top_n,
    )
    return project(
        overall_df.unionByName(derive_columns(by_market_df, scope="'market'")),
        "scope",
        "property_id",
        "rank",
        "property_address",
        "market_name",
        "actual",
        "predicted",
        "upside_pct",
        "score",
    )
