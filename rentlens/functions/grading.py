"""Bands and grades for rents, building ages and predictions."""

from datetime import date

from rentlens.functions.sql import classify, is_in

# Inclusive upper bounds of the rent bands (dollars) and age bands (years) used to group errors in reports.
PRICE_BANDS = {
    "<$8": 8,
    "$8-10": 10,
    "$10-12": 12,
    "$12-15": 15,
    "$15-20": 20,
    ">$20": 200,
}
AGE_BANDS = {"0-10 yrs": 10, "10-20 yrs": 20, "20-50 yrs": 50, "50+ yrs": 150}
PRICE_RANGES = ("Very Low", "Low", "Medium", "High", "Very High")

# Special-purpose building types, which are hard to price and slow to lease.
SPECIAL_PURPOSE_TYPES = (
    "Food Processing",
    "Manufacturing",
    "Refrigeration/Cold Storage",
)
# Building types grouped by broad use.
TYPE_GROUPS = {
    "industrial": ("Warehouse", "Distribution", "Manufacturing", "Truck Terminal"),
    "service": ("Service",),
    "retail": ("Showroom",),
    "specialty": ("Food Processing", "Refrigeration/Cold Storage"),
}
NEW_BUILDING_YEARS = 10


def price_band(rent: str) -> str:
    """Return the fixed price band for a rent, or null outside (0, 200]."""
    return classify(
        {
            band: f"{rent} > 0 AND {rent} <= {upper}"
            for band, upper in PRICE_BANDS.items()
        }
    )


def price_range(rent: str, min_rent: str, max_rent: str) -> str:
    """Assign a rent to one of five equal-width, right-closed bins between ``min_rent`` and ``max_rent``."""
    width = f"({max_rent} - {min_rent}) / {len(PRICE_RANGES)}"
    bins = {
        name: f"{rent} <= {min_rent} + {i} * ({width}) + 1e-9"
        for i, name in enumerate(PRICE_RANGES[:-1], 1)
    }
    return classify(bins, PRICE_RANGES[-1])


def years_since(year: str, as_of: date) -> str:
    """Return the calendar years from ``year`` to the as-of date; negative for a future year."""
    return f"({as_of.year}D - {year})"


def age_band(year_built: str, as_of: date) -> str:
    """Return a building's age band. Unfinished buildings count as new; those over 150 years old get null."""
    return classify(
        {
            band: f"{years_since(year_built, as_of)} <= {upper}"
            for band, upper in AGE_BANDS.items()
        }
    )


def price_category(rent: str) -> str:
    """Return the market tier for a rent."""
    return classify(
        {
            "Budget": f"{rent} < 5",
            "Standard": f"{rent} < 10",
            "Premium": f"{rent} < 20",
        },
        "Luxury",
    )


def type_group(building_type: str) -> str:
    """Map a building type to its broad use group."""
    return classify(
        {group: is_in(building_type, types) for group, types in TYPE_GROUPS.items()},
        "other",
    )


def is_hard_to_price(as_of: date) -> str:
    """Flag buildings that are special-purpose, new, of unknown age, or in a small (``is_small``) or unknown market."""
    return (
        f"({is_in('secondary_type', SPECIAL_PURPOSE_TYPES)} OR year_built IS NULL"
        f" OR year_built > {as_of.year - NEW_BUILDING_YEARS} OR market_name IS NULL OR is_small)"
    )


def confidence(predicted: str, hard_to_price: str) -> str:
    """Grade the confidence in a predicted rent. Model error is highest for expensive and hard-to-price buildings."""
    return classify(
        {"LOW": f"{predicted} > 20", "MEDIUM": f"{predicted} > 15 OR {hard_to_price}"},
        "HIGH",
    )


def generalization_grades(
    val_mae: str, val_r2: str, test_mae: str, test_r2: str, mean_rent: str
) -> dict[str, str]:
    """Grade how well validation accuracy generalizes to the test set. All three are null without test metrics."""
    r2_gap = f"abs({test_r2} - {val_r2})"
    mae_gap = f"abs({test_mae} - {val_mae})"
    has_test_metrics = f"{test_mae} IS NOT NULL"
    return {
        "overfit_warning": f"{test_r2} < {val_r2} - 0.05D OR {test_mae} > 1.1D * {val_mae}",
        "generalization": classify(
            {
                "excellent": f"{r2_gap} < 0.05D AND {mae_gap} < 0.1D * {val_mae}",
                "good": f"{r2_gap} < 0.1D AND {mae_gap} < 0.2D * {val_mae}",
                "check": has_test_metrics,
            }
        ),
        "usefulness": classify(
            {
                "excellent": f"{test_mae} < 0.1D * {mean_rent}",
                "good": f"{test_mae} < 0.15D * {mean_rent}",
                "moderate": f"{test_mae} < 0.2D * {mean_rent}",
                "poor": has_test_metrics,
            }
        ),
    }
