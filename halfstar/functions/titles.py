"""Feature extraction from the catalogue's free-text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match a title's year as either the first four consecutive digits or four digits in trailing parentheses.
FIRST_YEAR_PATTERN = "([0-9]{4})"
BRACKET_YEAR_PATTERN = r"\(([0-9]{4})\) *\z"


def title_year(col_name: str = "title", pattern: str = FIRST_YEAR_PATTERN) -> Column:
    """Extract the year captured by ``pattern``, or null if there is no match. The year is not range-checked."""
    return F.nullif(F.regexp_extract(col_name, pattern, 1), F.lit("")).try_cast("int")


def parse_genres(col_name: str = "genres") -> Column:
    """Split a pipe-delimited genre list into an array of distinct, trimmed, lowercase names."""
    genres = F.transform(F.split(F.lower(col_name), r"\|"), lambda genre: F.trim(genre))
    return F.array_remove(F.array_distinct(genres), "")
