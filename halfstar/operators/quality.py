"""Data quality checks that validate ratings against the models' assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year
from halfstar.functions.values import any_missing, is_valid_rating
from halfstar.operators.features import PREPARED_COLUMNS
from halfstar.operators.lookup import Lookup
from halfstar.operators.profile import count_distinct_with_null
from halfstar.operators.relational import union_with_label
from halfstar.operators.splits import Split

INTEGRITY_CHECKS = (
    "missing_value",
    "zero_rating",
    "off_scale",
    "unknown_item",
    "repeated_pair",
    "repeated_row",
    "before_release",
)


def build_known_items_lookup(movies: DataFrame) -> Lookup:
    """Build a lookup of the catalogue's item ids for :func:`flag_unknown_items`."""
    return Lookup(movies.selectExpr("item_id", "true AS listed"), "item_id")


def flag_unknown_items(
    df: DataFrame, items: Lookup, keys_of: DataFrame | None = None
) -> DataFrame:
    """Add an ``unknown_item`` flag, true where ``item_id`` is non-null and not ``listed`` in ``items``."""
    is_unknown = F.expr("item_id IS NOT NULL AND listed IS NOT TRUE")
    return (
        items.join(df, keys_of=keys_of)
        .withColumn("unknown_item", is_unknown)
        .drop("listed")
    )


def profile_splits(split: Split, *incomplete_dfs: DataFrame) -> DataFrame:
    """Return the shape and counts of zero ratings, items, users and incomplete rows for each ``dataset``.

    The incomplete rows of the development and validation sets are passed in, in that order, because they are the
    only metric that depends on the catalogue.
    """
    datasets = {"development": split.development, "validation": split.validation}
    metrics = {
        name: df.agg(
            F.count("*").alias("n_rows"),
            F.lit(len(PREPARED_COLUMNS)).alias("n_columns"),
            F.count_if(F.col("rating") == 0).alias("n_zero_ratings"),
            count_distinct_with_null("item_id").alias("n_items"),
            count_distinct_with_null("user_id").alias("n_users"),
            F.lit(incomplete_df.count()).cast("bigint").alias("n_incomplete"),
        )
        for (name, df), incomplete_df in zip(
            datasets.items(), incomplete_dfs, strict=True
        )
    }
    return union_with_label("dataset", metrics)


def count_integrity_violations(ratings: DataFrame, items: Lookup) -> DataFrame:
    """Count the violating rows (``n_rows``) and distinct users (``n_users``) for each integrity check.

    ``items`` must have ``listed`` and ``release_year`` columns. Duplicates are counted as group size minus one while
    rolling up from rows to pairs to users, so no group is ever sorted or collected.
    """
    columns = ["user_id", "item_id", "rating", "ts"]
    rating = F.col("rating")
    checks = {
        "missing_value": any_missing(ratings, columns),
        "zero_rating": rating == 0,
        "off_scale": ~F.isnan(rating) & ~is_valid_rating(rating),
        "unknown_item": F.col("unknown_item"),
        "before_release": utc_year("ts") < F.col("release_year"),
    }
    per_row = (
        flag_unknown_items(ratings, items)
        .groupBy(*columns)
        .agg(
            F.count("*").alias("n"),
            *(
                F.count_if(predicate).alias(check)
                for check, predicate in checks.items()
            ),
        )
    )
    per_pair = per_row.groupBy("user_id", "item_id").agg(
        *(F.sum(check).alias(check) for check in checks),
        F.expr("sum(n - 1) AS repeated_row"),
        F.expr(
            "IF(user_id IS NULL OR item_id IS NULL, 0, sum(n) - 1) AS repeated_pair"
        ),
    )
    per_user = per_pair.groupBy("user_id").agg(
        *(F.sum(check).alias(check) for check in INTEGRITY_CHECKS)
    )
    totals = (
        f"struct('{check}', coalesce(sum({check}), 0), count(IF({check} > 0, user_id, NULL)))"
        for check in INTEGRITY_CHECKS
    )
    return per_user.selectExpr(f"array({', '.join(totals)}) AS totals").selectExpr(
        "inline(totals) AS (flaw, n_rows, n_users)"
    )
