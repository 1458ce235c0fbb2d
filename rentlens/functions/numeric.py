"""Null-aware arithmetic, and aggregates that handle constant or empty groups."""

from rentlens.functions.sql import literal


def is_finite(value: str) -> str:
    """Check that ``value`` is finite. Spark sorts NaN above infinity, so two pushdown-friendly bounds suffice."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def clip(value: str, low: float, high: float) -> str:
    """Clip ``value`` to a closed range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    lower = literal(float(low))
    upper = literal(float(high))
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"


def equal_width_bin(value: str, low: str, width: str, num_bins: int) -> str:
    """Return the 1-based, left-closed bin number of ``value``. The last bin includes the upper bound."""
    return f"int(least({num_bins}, 1 + floor(coalesce(try_divide({value} - {low}, {width}), 0) + 1e-9)))"


def has_multiple_values(value: str) -> str:
    """Aggregate: check whether the group has at least two distinct values."""
    return f"(min({value}) < max({value}))"


def dispersion(value: str, function: str = "stddev_pop") -> str:
    """Aggregate: standard deviation or variance, forced to exactly 0 for a constant group to avoid rounding error."""
    return f"({function}({value}) * IF({has_multiple_values(value)}, 1, 0))"


def correlation(left: str, right: str) -> str:
    """Aggregate: Pearson correlation, or null if either input is constant. Both must be null in the same rows."""
    ratio = f"try_divide(covar_pop({left}, {right}), stddev_pop({left}) * stddev_pop({right}))"
    return f"IF({has_multiple_values(left)} AND {has_multiple_values(right)}, {ratio}, NULL)"
