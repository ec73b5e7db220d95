"""Year-based features for movies and ratings.

Titles are parsed and overrides applied once per movie, before the catalogue is joined to the much larger ratings table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year
from halfstar.functions.titles import FIRST_YEAR_PATTERN, title_year
from halfstar.operators.blocks import Blocks
from halfstar.operators.lookup import Lookup
from halfstar.operators.profile import count_out_of_range, group_counts
from halfstar.operators.relational import filter_out_of_range, project_columns

# Ages are computed from a fixed reference year so that results do not depend on the run date.
AS_OF_YEAR = 2020
# Inclusive range of release years that pass the audit.
PLAUSIBLE_YEARS = (1900, 2018)
# Exclusive age bounds for fitting the trend of rating on age and for computing their correlation.
TREND_AGES = (25, 75)
CORRELATION_AGES = (25, 70)

PREPARED_COLUMNS = (
    "user_id",
    "item_id",
    "rating",
    "title",
    "genres",
    "year_rated",
    "release_year",
    "item_age",
    "rating_lag",
)


def add_rating_year(df: DataFrame, column: str = "ts") -> DataFrame:
    """Add ``year_rated``, the UTC year of a Unix timestamp column in seconds."""
    return df.withColumn("year_rated", utc_year(column))


def add_release_year(
    df: DataFrame, column: str = "title", pattern: str = FIRST_YEAR_PATTERN
) -> DataFrame:
    """Add ``release_year``, extracted from the title."""
    return df.withColumn("release_year", title_year(column, pattern))


def add_item_age(df: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Add ``item_age``, the years from release to ``as_of_year``."""
    return df.withColumn("item_age", F.try_subtract(F.lit(as_of_year), "release_year"))


def add_rating_lag(df: DataFrame) -> DataFrame:
    """Add ``rating_lag``, the years from release to rating. It is negative if the rating predates the release."""
    return df.withColumn("rating_lag", F.try_subtract("year_rated", "release_year"))


def get_latest_overrides(
    overrides: DataFrame,
    key: str = "item_id",
    column: str = "release_year",
    order_by: str = "override_id",
) -> DataFrame:
    """Return the latest override for each key, as (key, column)."""
    return overrides.groupBy(key).agg(F.max_by(column, order_by).alias(column))


def apply_overrides(
    df: DataFrame,
    overrides: DataFrame,
    key: str = "item_id",
    column: str = "release_year",
    order_by: str = "override_id",
) -> DataFrame:
    """Upsert manual overrides into ``column`` by ``key``, and flag the affected rows as ``overridden``.

    An override whose key is missing from ``df`` inserts a new row.
    """
    latest_overrides = get_latest_overrides(
        overrides, key, column, order_by
    ).withColumnRenamed(column, "_override")
    return (
        df.join(latest_overrides, key, "full")
        .withColumns(
            {
                column: F.coalesce("_override", column),
                "overridden": F.isnotnull("_override"),
            }
        )
        .drop("_override")
    )


def build_catalogue(
    movies: DataFrame, overrides: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Return one row per item that is in ``movies`` (``listed``) or has an override (``overridden``).

    ``title_year`` is the year parsed from the title; ``release_year`` and ``item_age`` reflect the overrides.
    """
    with_year = add_release_year(movies).withColumns(
        {"title_year": F.col("release_year"), "listed": F.lit(True)}
    )
    return add_item_age(apply_overrides(with_year, overrides), as_of_year).fillna(
        {"listed": False}
    )


def audit_release_years(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count the ratings of each movie whose release year is out of range 'before' or 'after' applying overrides."""
    stages = catalogue.selectExpr(
        "item_id",
        "title",
        "stack(2, 'before', title_year, 'after', release_year) AS (stage, release_year)",
    )
    invalid_items = Lookup.of(
        filter_out_of_range(stages, "release_year", *PLAUSIBLE_YEARS), "item_id"
    )
    # If the lookup is too large to broadcast, pre-aggregate the ratings so that only their counts are shuffled.
    counts = (
        ratings.selectExpr("item_id", "1L AS n")
        if invalid_items.is_small
        else group_counts(ratings, ["item_id"])
    )
    joined = invalid_items.join(counts, "inner")
    return count_out_of_range(
        joined,
        "release_year",
        *PLAUSIBLE_YEARS,
        by=["stage", "item_id", "title"],
        weight="n",
    )


def enrich_ratings(
    ratings: DataFrame,
    items: Lookup,
    as_of_year: int = AS_OF_YEAR,
    in_blocks: bool = False,
) -> DataFrame:
    """Join (title, genres, release_year) to ratings and derive the year features, preserving the row count.

    The result has the ratings' passthrough columns, such as their id, followed by :data:`PREPARED_COLUMNS`.

    Prefer ``in_blocks``, within ``blocks.joining_in_place``, when writing a full history. If the catalogue is too large
    to broadcast, the output is then clustered by movie, so each title is stored only about once.
    """
    passthrough = [
        column for column in ratings.columns if column not in (*PREPARED_COLUMNS, "ts")
    ]
    with_year = project_columns(add_rating_year(ratings), drop=["ts"])
    if in_blocks:
        joined = Blocks(with_year, "item_id", *with_year.drop("item_id").columns).join(
            items, by_merging=True
        )
    else:
        joined = items.join(with_year)
    return project_columns(
        add_rating_lag(add_item_age(joined, as_of_year)),
        keep=[*passthrough, *PREPARED_COLUMNS],
    )
