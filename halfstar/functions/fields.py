"""Strict parsing of numeric fields in text records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing spaces are ignored. Up to 18 digits always fit in a 64-bit integer.
INTEGER_PATTERN = r"\A *-?[0-9]{1,18} *\z"
DECIMAL_PATTERN = r"\A *-?[0-9]{1,18}(\.[0-9]+)? *\z"


def parse_integer(field: Column) -> Column:
    """Parse the field as a bigint, returning null unless it is a plain integer."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def parse_decimal(field: Column) -> Column:
    """Parse the field as a double. Unlike a cast, returns null for 'NaN', 'Infinity' and scientific notation."""
    return F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))
