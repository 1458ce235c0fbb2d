"""Helpers for building Spark SQL expression strings."""

import math
from collections.abc import Iterable, Mapping
from datetime import date

# The dollar sign is escaped because Spark substitutes ``${...}`` variables before parsing.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: object) -> str:
    """Render a Python value as a SQL literal. Floats become doubles, and lists and tuples become arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, bool | int):
        return str(value)
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, list | tuple):
        return array(map(literal, value))
    raise TypeError(f"No SQL literal for {type(value).__name__}")


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def array(items: Iterable[str]) -> str:
    """Build a SQL array from expressions."""
    return f"array({', '.join(items)})"


def is_in(value: str, options: Iterable[object]) -> str:
    """Check whether ``value`` equals one of the literal ``options``."""
    in_list = ", ".join(map(literal, options))
    return f"({value} IN ({in_list}))" if in_list else "false"


def case_when(branches: Mapping[str, object], otherwise: object = "NULL") -> str:
    """Build a CASE expression that returns the result for the first true condition."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches.items()
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def classify(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Return the first label whose condition is true."""
    return case_when(
        {condition: literal(label) for label, condition in conditions.items()},
        literal(otherwise),
    )


def translate(
    value: str, mapping: Mapping[object, object], otherwise: object = None
) -> str:
    """Look up ``value`` in a small mapping of literals."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {literal(result)}" for key, result in mapping.items()
    )
    return f"CASE {value} {when_clauses} ELSE {literal(otherwise)} END"


def null_as_false(condition: str) -> str:
    """Evaluate ``condition``, treating null as false."""
    return f"coalesce({condition}, false)"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true."""
    return (
        "("
        + (" + ".join(f"IF({condition}, 1, 0)" for condition in conditions) or "0")
        + ")"
    )


def concat_matching_codes(conditions: Mapping[str, str]) -> str:
    """Concatenate the codes whose conditions are true, in order and separated by commas."""
    codes = ", ".join(
        f"IF({condition}, {literal(code)}, NULL)"
        for code, condition in conditions.items()
    )
    return f"concat_ws(',', {codes})"
