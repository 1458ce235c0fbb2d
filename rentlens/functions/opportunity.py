"""Signals that a building is underpriced, distressed or a value-add candidate.

Functions return named expressions for a single projection; later expressions reference earlier ones by alias.
"""

from datetime import date

from rentlens.functions.grading import years_since
from rentlens.functions.numeric import clip
from rentlens.functions.sql import classify, count_true, null_as_false, translate

# The recommendation for each opportunity category.
RECOMMENDATION_FIELDS = ("action", "conviction", "timeline")
RECOMMENDATIONS = {
    "Strong Buy": ("BUY", "High", "Immediate"),
    "Buy": ("BUY", "Medium-High", "30-60 days"),
    "Fair Value": ("HOLD/MONITOR", "Medium", "As needed"),
    "Avoid": ("PASS", "Medium", "N/A"),
    "Strong Avoid": ("PASS", "High", "N/A"),
}
STRATEGIES = {
    "Strong Buy": "The rent is far below the model's; an offer close to the ask is justified.",
    "Buy": "The rent is somewhat below the model's; go ahead after the usual checks.",
    "Fair Value": "The rent matches the model's; buy only if the building suits the portfolio.",
    "Avoid": "The rent is above the model's; it takes a clear discount to be worth it.",
    "Strong Avoid": "The rent is far above the model's; wait for a much lower price.",
}


def opportunity_score() -> dict[str, str]:
    """Return the upside of ``predicted`` over ``actual``, its score (-100 to 100) and category; null if actual is 0."""
    return {
        "upside_pct": "try_divide(predicted - actual, actual) * 100",
        "score": clip("2 * upside_pct", -100, 100),
        "category": opportunity_category("score"),
    }


def opportunity_category(score: str) -> str:
    """Map a score to its opportunity category."""
    return classify(
        {
            "Strong Buy": f"{score} > 20",
            "Buy": f"{score} > 10",
            "Fair Value": f"{score} >= -10",
            "Avoid": f"{score} >= -20",
            "Strong Avoid": f"{score} < -20",
        }
    )


def recommendation() -> dict[str, str]:
    """Look up the action, conviction and timeline for the ``category`` column."""
    return {
        field: translate(
            "category",
            {category: values[index] for category, values in RECOMMENDATIONS.items()},
        )
        for index, field in enumerate(RECOMMENDATION_FIELDS)
    }


def investor_notes() -> dict[str, str]:
    """Build investor-facing notes from a building's score and its distress and value-add flags."""
    turnaround = "IF(is_distressed AND score > 10, 'A turnaround could add to the return.', NULL)"
    return {
        "strategy": f"concat_ws(' ', {translate('category', STRATEGIES, STRATEGIES['Fair Value'])}, {turnaround})",
        "distress_note": "IF(is_distressed, 'Signs of distress strengthen the buyer; find their cause first.', NULL)",
        "value_add_note": "IF(is_value_add, printf('Improvements could lift the rent by %.1f%%.', upside_pct), NULL)",
    }


def distress_signals(as_of: date) -> dict[str, str]:
    """Return four distress signals, their count, and a flag that is set when at least two are true."""
    age = years_since("year_built", as_of)
    renovation_age = years_since("coalesce(year_renovated, year_built)", as_of)
    signals = {
        "high_vacancy": null_as_false("vacancy_pct > 20"),
        "extended_dom": null_as_false("days_on_market > 90"),
        "low_occupancy": null_as_false("percent_leased < 70"),
        "deferred_maintenance": null_as_false(f"{age} > 30 AND {renovation_age} > 20"),
    }
    return {
        **signals,
        "distress_count": count_true(signals),
        "is_distressed": "distress_count >= 2",
    }


def value_add_signals(as_of: date) -> dict[str, str]:
    """Return renovation and lease-up signals, their score, and a flag for a score of 2+. Requires ``upside_pct``."""
    scored_signals = (
        "has_rent_upside",
        "renovation_candidate",
        "renovation_opportunity",
        "lease_up_opportunity",
    )
    return {
        "has_rent_upside": null_as_false("upside_pct > 10"),
        "renovation_candidate": null_as_false(
            f"{years_since('year_built', as_of)} > 25"
        ),
        "never_renovated": "year_renovated IS NULL",
        "renovation_opportunity": null_as_false(
            "renovation_candidate AND never_renovated AND upside_pct > 5"
        ),
        "lease_up_opportunity": null_as_false("percent_leased < 80 AND upside_pct > 5"),
        "value_add_score": count_true(scored_signals),
        "is_value_add": "value_add_score >= 2",
    }
