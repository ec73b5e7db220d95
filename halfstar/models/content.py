"""Content-based predictions for cold-start movies, using movie age, genres and per-user genre affinities."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.titles import parse_genres
from halfstar.functions.values import clip_to_rating_scale
from halfstar.models.bias import DEFAULT_PENALTY, BiasModel, fit_bias_model
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.pairs import PAIR_KEYS, pair_means
from halfstar.runtime import run_concurrently, materialize
from halfstar.sources.published import PublishedTable

# Variance within a decade far exceeds variance between decades, so estimating a decade effect takes many movies.
DECADE_PENALTY = 30


@dataclass(frozen=True)
class ContentModel:
    """``decades`` and ``genres`` estimate an unknown item effect; ``likings`` holds per-user genre affinities."""

    bias: BiasModel
    decades: DataFrame
    genres: DataFrame
    likings: DataFrame

    def predict(self, df: DataFrame, catalogue: DataFrame) -> DataFrame:
        """Add a ``prediction``, clipped to the rating scale, to (user_id, item_id) rows. Item effects are not used."""
        pairs = materialize(df.select(*PAIR_KEYS).distinct())
        lookups = [
            _build_item_features(catalogue),
            self.bias.effects["user_id"],
            Lookup(self.decades, "decade"),
        ]
        pairs_by_genre = join_lookups(pairs, lookups).withColumn(
            "genre", F.explode_outer("genres")
        )
        estimate = self.bias.prediction(["user_id"], unseen_as_zero=True) + F.expr(
            "coalesce(b_decade, 0) + coalesce(b_genre, 0) + coalesce(liking, 0)"
        )
        predictions = (
            join_lookups(
                pairs_by_genre,
                [
                    Lookup(self.genres, "genre"),
                    Lookup(self.likings, "user_id", "genre"),
                ],
            )
            .groupBy(*PAIR_KEYS)
            .agg(clip_to_rating_scale(F.avg(estimate)).alias("prediction"))
        )
        return Lookup.of(predictions, *PAIR_KEYS).join(df)

    def save(self, table: PublishedTable) -> ContentModel:
        """Atomically publish the model and return the stored copy."""
        content_parts = {
            "decades": self.decades,
            "genres": self.genres,
            "likings": self.likings,
        }
        table.replace_parts(self.bias.parts | content_parts, **self.bias.figures)
        return self.load(table)

    @classmethod
    def load(cls, table: PublishedTable) -> ContentModel:
        parts, metadata = table.read_parts()
        return cls(
            BiasModel.from_parts(table.spark, parts, metadata),
            parts["decades"],
            parts["genres"],
            parts["likings"],
        )


def fit_content_model(
    ratings: DataFrame, catalogue: DataFrame, penalty: float = DEFAULT_PENALTY
) -> ContentModel:
    """Fit a content model on the finite ratings and a catalogue of (item_id, genres, item_age).

    Each movie's weight is split equally among its genres. Item effects are regressed on decade and then on genre, and
    each user's residuals from the bias model are regressed on genre.
    """
    spark = ratings.sparkSession
    bias, item_features = run_concurrently(
        spark,
        [
            lambda: fit_bias_model(
                ratings, keys=("item_id", "user_id"), penalty=penalty
            ),
            lambda: _build_item_features(catalogue),
        ],
    )
    # The fraction of a movie's true effect that remains after regularisation.
    shrinkage_factor = F.col("n_item") / (F.col("n_item") + penalty)
    items = materialize(
        bias.effects["item_id"]
        .table.join(item_features.table, "item_id")
        .withColumn("visible", shrinkage_factor)
    )
    (decades, genres), affinities = run_concurrently(
        spark,
        [
            lambda: _fit_decade_and_genre_effects(items, penalty),
            lambda: _fit_genre_affinities(ratings, bias, items, penalty),
        ],
    )
    return ContentModel(bias, decades, genres, affinities)


def _build_item_features(catalogue: DataFrame) -> Lookup:
    features = catalogue.select(
        "item_id",
        parse_genres().alias("genres"),
        F.floor(F.col("item_age") / 10).alias("decade"),
    )
    return Lookup.of(features, "item_id")


def _explode_genres(df: DataFrame) -> DataFrame:
    return df.withColumn("share", F.expr("try_divide(1, size(genres))")).withColumn(
        "genre", F.explode("genres")
    )


def _fit_decade_and_genre_effects(
    items: DataFrame, penalty: float
) -> tuple[DataFrame, DataFrame]:
    decades = materialize(
        items.groupBy("decade").agg(
            (F.sum("b_item") / (F.sum("visible") + DECADE_PENALTY)).alias("b_decade")
        )
    )
    genre_effect = F.expr("sum(share * (b_item - visible * b_decade))") / (
        F.expr("sum(visible * share * share)") + penalty
    )
    genres = (
        _explode_genres(Lookup(decades, "decade").join(items))
        .groupBy("genre")
        .agg(genre_effect.alias("b_genre"))
    )
    return decades, materialize(genres)


def _fit_genre_affinities(
    ratings: DataFrame, bias: BiasModel, items: DataFrame, penalty: float
) -> DataFrame:
    pairs = pair_means(ratings)
    bias_with_genres = bias.with_effects(
        {"item_id": Lookup(items.select("item_id", "b_item", "genres"), "item_id")}
    )
    affinity = F.expr("sum(share * residual)") / (
        F.expr("sum(share * share)") + penalty
    )
    return materialize(
        _explode_genres(bias_with_genres.residuals(pairs))
        .groupBy("user_id", "genre")
        .agg(affinity.alias("liking"))
    )
