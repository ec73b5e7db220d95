"""Jobs that derive, audit and backfill the year features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.titles import BRACKET_YEAR_PATTERN, title_year
from halfstar.operators.features import (
    PLAUSIBLE_YEARS,
    add_item_age,
    add_rating_lag,
    add_release_year,
    audit_release_years,
    enrich_ratings,
    get_latest_overrides,
)
from halfstar.operators.lookup import Lookup
from halfstar.operators.profile import group_counts
from halfstar.operators.ranking import with_global_rank
from halfstar.operators.relational import check_unique, preview
from halfstar.plans.inputs import Inputs
from halfstar.runtime import materialize, stash
from halfstar.sources.published import OutputFolder


def prepare_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the history to the catalogue, derive the year features and publish the ``prepared`` table.

    Fails on duplicate movie ids, which would duplicate ratings in the join. A rerun overwrites the table.
    """
    inputs = Inputs(spark, data_dir)
    check_unique(inputs.movies, "item_id", "The catalogue")
    return OutputFolder(spark, output_dir).table("prepared").replace(inputs.prepared)


def preview_prepared_ratings(
    spark: SparkSession, data_dir: str, n: int = 6
) -> DataFrame:
    """Return the first ``n`` prepared rows to spot-check the derived columns. Only those rows are joined."""
    inputs = Inputs(spark, data_dir)
    preview_df = materialize(preview(inputs.ratings, ["rating_id"], n))
    enriched_df = enrich_ratings(preview_df, inputs.descriptions)
    return enriched_df.select(
        "rating_id", "user_id", "item_id", "rating", "title", "year_rated", "item_age"
    )


def release_year_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rated movies with an implausible release year, 'before' and 'after' applying the manual overrides."""
    inputs = Inputs(spark, data_dir)
    return audit_release_years(inputs.ratings, inputs.catalogue)


def title_year_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies whose current release year differs from the bracketed year at the end of their title.

    A title such as '2001: Delta (1968)' parses to a wrong but plausible year, so the range audit misses it.
    """
    inputs = Inputs(spark, data_dir)
    conflicts_df = materialize(
        inputs.catalogue.select(
            "item_id",
            "title",
            "release_year",
            title_year(pattern=BRACKET_YEAR_PATTERN).alias("bracket_year"),
            "overridden",
            F.col("release_year").between(*PLAUSIBLE_YEARS).alias("passes_audit"),
        ).filter("bracket_year != release_year")
    )
    affected_ratings_df = Lookup(conflicts_df.select("item_id"), "item_id").join(
        inputs.ratings, "left_semi"
    )
    return conflicts_df.join(
        group_counts(affected_ratings_df, ["item_id"]), "item_id", "left"
    ).fillna({"n": 0})


def suggest_year_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate rows to append to ``year_overrides`` that would otherwise have to be entered manually.

    Suggests the bracketed year at the end of a title if it is plausible and differs from the current release year,
    unless the current year is itself a plausible manual override. New ids continue from the highest existing
    ``override_id``, so the suggestions take precedence.
    """
    inputs = Inputs(spark, data_dir)
    release_year = F.col("release_year")
    bracket_year = title_year(pattern=BRACKET_YEAR_PATTERN)
    has_valid_override = F.col("overridden") & release_year.between(*PLAUSIBLE_YEARS)
    mismatched_df = inputs.catalogue.filter(
        bracket_year.between(*PLAUSIBLE_YEARS)
        & (bracket_year != release_year)
        & ~has_valid_override
    )
    suggestions_df, _ = with_global_rank(
        mismatched_df.select("item_id", bracket_year.alias("release_year")), ["item_id"]
    )
    next_id = (
        inputs.table("year_overrides")
        .selectExpr("coalesce(max(override_id), 0) + 1")
        .first()[0]
    )
    return suggestions_df.select(
        (F.col("rank") + next_id).alias("override_id"), "item_id", "release_year"
    )


def backfill_year_overrides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the manual year overrides to the ``prepared`` table and return the changed rows.

    If the table does not exist, it is first built without overrides. The changes are published as
    ``year_changes``; if there are none, as on a rerun, neither table is modified.
    """
    inputs = Inputs(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    table = output.table("prepared")
    existing_df = table.initialise(
        lambda: enrich_ratings(
            inputs.ratings, Lookup(add_release_year(inputs.movies), "item_id")
        )
    )

    override_lookup = Lookup.of(
        get_latest_overrides(inputs.table("year_overrides")), "item_id"
    )
    joined_df = override_lookup.join(
        existing_df.withColumnRenamed("release_year", "old_release_year")
    )
    changed_df = joined_df.filter(
        "release_year IS NOT NULL AND release_year IS DISTINCT FROM old_release_year"
    )
    year_changes_df = stash(
        _add_age_features(changed_df).select(
            "rating_id",
            "item_id",
            "old_release_year",
            "release_year",
            "item_age",
            "rating_lag",
        )
    )
    if not year_changes_df.isEmpty():
        output.table("year_changes").replace(year_changes_df)
        corrected_df = joined_df.withColumn(
            "release_year", F.coalesce("release_year", "old_release_year")
        )
        table.replace(_add_age_features(corrected_df).select(*existing_df.columns))
    return year_changes_df


def _add_age_features(df: DataFrame) -> DataFrame:
    return add_rating_lag(add_item_age(df))
