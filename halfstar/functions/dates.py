"""Date expressions for Unix timestamps in seconds, always evaluated in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_epoch_day(col_name: str) -> Column:
    """Return whole days since 1970-01-01, or null if the timestamp is outside Spark's date range."""
    return F.floor(F.col(col_name) / SECONDS_PER_DAY).try_cast("int")


def utc_date(col_name: str) -> Column:
    """Return the UTC date. Uses epoch days so the result is independent of the session time zone."""
    return F.date_from_unix_date(utc_epoch_day(col_name))


def utc_year(col_name: str) -> Column:
    """Return the UTC calendar year."""
    return F.year(utc_date(col_name))
