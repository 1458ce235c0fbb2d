"""Number formatting for reports."""

from rentlens.functions.sql import literal


def format_dollars(amount: str, decimals: int = 2) -> str:
    """Format an amount with a dollar sign and thousands separators, e.g. ``-$1,250.00``."""
    return f"concat(IF({amount} < 0, '-', ''), {literal('$')}, format_number(abs({amount}), {decimals}))"


def format_signed_percent(percentage: str) -> str:
    """Format a percentage with an explicit sign and one decimal place, e.g. ``+4.2%``."""
    return f"concat(IF({percentage} < 0, '-', '+'), format_number(abs({percentage}), 1), '%')"
