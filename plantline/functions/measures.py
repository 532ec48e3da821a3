"""Ratios used by the KPI tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def scrap_rate_sql(scrap: str, actual: str) -> str:
    """Scrap divided by actual output as SQL; 0.0 when actual is 0, unrounded."""
    return f"if({actual} = 0, 0D, try_divide(double({scrap}), double({actual})))"


def scrap_rate(scrap: str, actual: str) -> Column:
    """The rate of ``scrap_rate_sql`` over two named columns."""
    return F.expr(scrap_rate_sql(scrap, actual))


def ratio_or_null(numerator: Column | str, denominator: Column | str) -> Column:
    """Numerator divided by denominator as a double; NULL for a 0 or NULL denominator."""
    numerator, denominator = _c(numerator), _c(denominator)
    return F.when(denominator != 0, F.try_divide(numerator.cast("double"), denominator.cast("double")))
