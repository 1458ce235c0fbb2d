"""Shared schema and helpers for audit findings."""

from collections.abc import Sequence
from typing import NamedTuple

FINDING_SCHEMA = "check_name string, subject string, level string, observed double"


class Finding(NamedTuple):
    """The result of a check on one subject. Level 'error' fails the audit; 'warning' and 'info' do not."""

    check_name: str
    subject: str
    level: str
    observed: float | None = None


def build_audit_report(findings: Sequence[Finding]) -> dict:
    """Build a report of the findings with error and warning counts. ``passed`` is true if there are no errors."""
    levels = [finding.level for finding in findings]
    return {
        "passed": "error" not in levels,
        "errors": levels.count("error"),
        "warnings": levels.count("warning"),
        "findings": [finding._asdict() for finding in findings],
    }


def check_required_columns(
    columns: Sequence[str], required: Sequence[str], level: str = "error"
) -> list[Finding]:
    """Return a finding for each missing required column."""
    return [
        Finding("missing_column", name, level)
        for name in required
        if name not in columns
    ]
