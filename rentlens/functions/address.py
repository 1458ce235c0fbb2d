"""Street address normalization."""

from rentlens.functions.sql import literal

# Postal abbreviations of street suffixes and directions, applied in this order.
ABBREVIATIONS = {
    "street": "st",
    "avenue": "ave",
    "boulevard": "blvd",
    "drive": "dr",
    "road": "rd",
    "lane": "ln",
    "court": "ct",
    "place": "pl",
    "circle": "cir",
    "highway": "hwy",
    "parkway": "pkwy",
    "north": "n",
    "south": "s",
    "east": "e",
    "west": "w",
}
_OUTER_WHITESPACE_PATTERN = literal(r"(?U)^\s++|(?<!\s)\s++\z")
_WHITESPACE_PATTERN = literal(r"(?U)\s+")


def normalize_address(text: str) -> str:
    """Lowercase, trim, abbreviate terms that follow a space and collapse whitespace. Null becomes an empty string."""
    address = (
        f"regexp_replace(lower(coalesce({text}, '')), {_OUTER_WHITESPACE_PATTERN}, '')"
    )
    for word, abbreviation in ABBREVIATIONS.items():
        address = f"replace({address}, ' {word}', ' {abbreviation}')"
    return f"regexp_replace({address}, {_WHITESPACE_PATTERN}, ' ')"
