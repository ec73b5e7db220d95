"""Cluster users by their latent factors and describe each segment by its favourite genres."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.titles import parse_genres
from halfstar.models.factors import FactorModel
from halfstar.operators.blocks import Blocks, joining_in_place
from halfstar.operators.lookup import Lookup
from halfstar.operators.ranking import RANKING_DECIMALS, top_per_group
from halfstar.operators.relational import filter_finite_rows
from halfstar.runtime import materialize

USERS_PER_TASK = 100_000
# Shrinks the lift towards zero for genres with few ratings in a segment.
LIFT_PENALTY = 25


def cluster_users(model: FactorModel, n_segments: int = 8, seed: int = 1) -> DataFrame:
    """Assign each fitted user a ``segment`` by running k-means on the user factors."""
    users = model.users.filter("user_id IS NOT NULL").select("user_id", "user_factors")
    n_users, has_distinct_factors = users.selectExpr(
        "count(*)", "min(user_factors) < max(user_factors)"
    ).first()
    if not has_distinct_factors:
        return users.select("user_id", F.lit(0).alias("segment"))
    # K-means samples its initial centroids, so fix the partitioning and row order to make the segments reproducible.
    partitioned = users.repartition(
        math.ceil(n_users / USERS_PER_TASK), "user_id"
    ).sortWithinPartitions("user_id")
    points = materialize(
        partitioned.select(
            "user_id", array_to_vector(F.col("user_factors")).alias("features")
        )
    )
    return (
        KMeans(k=n_segments, seed=seed, predictionCol="segment")
        .fit(points)
        .transform(points)
        .drop("features")
    )


def compute_genre_lifts(
    model: FactorModel, segments: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the rating count ``n`` and the ``lift`` in stars over the bias baseline, per segment and genre.

    Each user's weight per genre saturates after a few ratings, so a shared account cannot dominate its segment.
    """
    items = model.items.select("item_id", "b_item").join(
        movies.select("item_id", parse_genres().alias("genres")), "item_id"
    )
    users = model.users.select("user_id", "b_user").join(segments, "user_id")
    blocks = Blocks(filter_finite_rows(ratings), "user_id", "item_id", "rating")
    with joining_in_place(ratings.sparkSession):
        joined = blocks.join(Lookup.of(items, "item_id"), Lookup.of(users, "user_id"))
        residuals = joined.withColumn(
            "residual", F.col("rating") - model.bias.prediction()
        )
        return materialize(_aggregate_lifts(residuals, model.bias.penalty))


def _aggregate_lifts(residuals: DataFrame, penalty: float) -> DataFrame:
    return (
        residuals.filter("segment IS NOT NULL")
        .select("segment", "user_id", "residual", F.explode("genres").alias("genre"))
        .groupBy("segment", "genre", "user_id")
        .agg(F.count("*").alias("n"), F.avg("residual").alias("residual"))
        .withColumn("weight", F.col("n") / (F.col("n") + penalty))
        .groupBy("segment", "genre")
        .agg(
            F.sum("n").alias("n"),
            F.expr(f"sum(weight * residual) / (sum(weight) + {LIFT_PENALTY}) AS lift"),
        )
    )


def describe_segments(
    segments: DataFrame, lifts: DataFrame, n_genres: int = 3
) -> DataFrame:
    """Return each segment's ``segment_size`` and ``favourite_genres`` (highest positive lift, '|'-delimited)."""
    order_by = [F.round("lift", RANKING_DECIMALS).desc(), "genre"]
    favourites = (
        top_per_group(lifts.filter("lift > 0"), ["segment"], order_by, n_genres)
        .groupBy("segment")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(place, genre))).genre, '|') AS favourite_genres"
            )
        )
    )
    return (
        segments.groupBy("segment")
        .agg(F.count("*").alias("segment_size"))
        .join(favourites, "segment", "left")
    )
