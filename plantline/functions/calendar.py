"""Calendar parts and timestamp parameters."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday_num(column: Column | str) -> Column:
    """Day of the week, 1 = Sunday up to 7 = Saturday."""
    return F.dayofweek(column)


def month_start(column: Column | str) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(F.col(column) if isinstance(column, str) else column, "month")


def timestamp_lit(value: str | datetime) -> Column:
    """A timestamp parameter as a literal column.

    Strings and naive datetimes are read in the session time zone (UTC in
    every job session); aware datetimes are converted to UTC first.
    """
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp")


def date_lit(value: str | date) -> Column:
    if isinstance(value, date):
        value = value.isoformat()
    return F.lit(value).cast("date")
