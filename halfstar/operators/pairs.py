"""Deduplicate ratings to one row per user-item pair, so users who rate an item repeatedly are not overweighted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.relational import filter_finite_rows

PAIR_KEYS = ("user_id", "item_id")


def drop_null_ids(df: DataFrame) -> DataFrame:
    return df.filter("user_id IS NOT NULL AND item_id IS NOT NULL")


def distinct_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs with non-null ids, regardless of rating."""
    return drop_null_ids(ratings).select(*PAIR_KEYS).distinct()


def pair_means(ratings: DataFrame) -> DataFrame:
    """Return the mean finite ``rating`` for each user-item pair with non-null ids."""
    return (
        filter_finite_rows(drop_null_ids(ratings))
        .groupBy(*PAIR_KEYS)
        .agg(F.avg("rating").alias("rating"))
    )
