"""Data-quality rules as boolean columns.

A rule's ``bad`` column is true when a row breaks the rule, false when it
passes and NULL when a compared value is NULL, so it cannot be decided.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named 'row is bad' predicate with the reason written to quarantine."""

    name: str
    reason: str
    bad: Column


def check_not_null(column: str) -> Column:
    """Completeness: bad when the value is NULL."""
    return F.col(column).isNull()


def check_positive(column: str) -> Column:
    """Bad when the value is zero or below; NULL stays undecided."""
    return F.col(column) <= 0


def check_non_negative(column: str) -> Column:
    """Bad when the value is below zero; zero passes, NULL stays undecided."""
    return F.col(column) < 0


def check_date_order(start: str, end: str) -> Column:
    """Bad when the end date is before the start date; equal dates pass."""
    return F.col(end) < F.col(start)


def any_bad(rules: list[Rule] | tuple[Rule, ...]) -> Column:
    """Three-valued OR of the rules: true, false, or NULL when undecided."""
    expr = rules[0].bad
    for rule in rules[1:]:
        expr = expr | rule.bad
    return expr


def first_reason(rules: list[Rule] | tuple[Rule, ...]) -> Column:
    """Reason of the first rule that is true, in priority order."""
    expr = F.when(rules[0].bad, F.lit(rules[0].reason))
    for rule in rules[1:]:
        expr = expr.when(rule.bad, F.lit(rule.reason))
    return expr
