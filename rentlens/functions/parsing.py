"""Parse typed values from the vendor's free-text fields. Malformed input yields null instead of an error."""

from rentlens.functions.sql import literal

NUMBER_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"


def _extract_number(text: str, pattern: str, group: int = 1) -> str:
    """Extract a regex capture group as a double; null if there is no match or the value overflows to infinity."""
    digits = f"nullif(regexp_extract({text}, {literal('(?U)' + pattern)}, {group}), '')"
    return f"nullif(double({digits}), double('inf'))"


def parse_rent(text: str) -> str:
    """Parse a single price or the midpoint of a range: ``$8.10 - 9.90 (Est.)`` gives 9."""
    cleaned = f"replace(replace({text}, '(Est.)'), {literal('$')})"
    pattern = rf"^\s*({NUMBER_PATTERN})\s*(?:-\s*({NUMBER_PATTERN})\s*)?\z"
    low = _extract_number(cleaned, pattern, 1)
    high = _extract_number(cleaned, pattern, 2)
    return f"coalesce(({low} + {high}) / 2, {low})"


def parse_feet(text: str) -> str:
    """Parse leading feet and inches into decimal feet: ``18'6"`` gives 18.5."""
    pattern = r"""^\s*([0-9]+)'([0-9]+)["]"""
    return f"({_extract_number(text, pattern, 1)} + {_extract_number(text, pattern, 2)} / 12)"


def parse_count(text: str) -> str:
    """Parse a string that contains only an integer. Anything else, including null, gives 0."""
    return "coalesce(" + _extract_number(text, r"^\s*([+-]?[0-9]+)\s*\z") + ", 0D)"


def parse_leading_count(text: str) -> str:
    """Parse the leading integer: ``2/10'0"w x 12'0"h`` gives 2."""
    return _extract_number(text, r"^\s*([0-9]+)")


def parse_expense(text: str) -> str:
    """Parse the first amount per square foot: ``2024 Tax @ $1.25/sf`` gives 1.25."""
    amount_pattern = literal(r"\$([0-9.]+)/sf")
    return _extract_number(
        f"regexp_extract({text}, {amount_pattern}, 1)", rf"^({NUMBER_PATTERN})\z"
    )


def parse_number(text: str) -> str:
    """Parse a plain decimal number with an optional minus sign and no surrounding characters."""
    number = _extract_number(text, rf"^(-?{NUMBER_PATTERN})\z")
    return f"nullif({number}, double('-inf'))"


def parse_date(text: str) -> str:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    pattern = literal(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return f"IF({text} RLIKE {pattern}, try_cast({text} AS date), NULL)"
