"""Data profiling and data quality jobs for the rating history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.titles import parse_genres
from halfstar.functions.values import finite_or_null
from halfstar.models.bias import term_of
from halfstar.operators.features import (
    PREPARED_COLUMNS,
    TREND_AGES,
    add_rating_year,
    enrich_ratings,
)
from halfstar.operators.histograms import activity_histogram, histogram
from halfstar.operators.lookup import Lookup
from halfstar.operators.profile import (
    count_distinct_with_null,
    count_where,
    distinct_counts,
    frequent_keys,
    group_means,
    find_incomplete_rows,
    cumulative_distinct_counts,
    table_shape,
)
from halfstar.operators.quality import count_integrity_violations, profile_splits
from halfstar.operators.relational import (
    union_by_name,
    filter_min_support,
    filter_finite_rows,
    union_with_label,
)
from halfstar.operators.smoothing import smooth_trend
from halfstar.plans.inputs import Inputs
from halfstar.plans.screening import effect_histogram, fit_unpenalised_model
from halfstar.runtime import run_concurrently, materialize
from halfstar.sources.published import OutputFolder
from halfstar.sources.text import RATING_FIELDS, parse_rating_lines

ENTITY_KEYS = {"item": "item_id", "user": "user_id"}
BINS = 30
MIN_USERS = 100


def rating_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the history, the feed and the incoming rating lines: shape, zero ratings and distinct keys."""
    inputs = Inputs(spark, data_dir)
    sources = {
        "history": inputs.ratings,
        "feed": inputs.table("rating_feed"),
        "delivery": parse_rating_lines(inputs.table("rating_lines")).select(
            *RATING_FIELDS
        ),
    }

    def compute_metrics(df: DataFrame) -> DataFrame:
        zero_count_df = count_where(df, F.col("rating") == 0).toDF("n_zero_ratings")
        key_counts_df = distinct_counts(df, list(ENTITY_KEYS.values())).toDF(
            "n_items", "n_users"
        )
        return union_by_name(
            *(
                metrics_df.unpivot([], None, "measure", "value")
                for metrics_df in (table_shape(df), zero_count_df, key_counts_df)
            )
        )

    return union_with_label(
        "source", {name: compute_metrics(df) for name, df in sources.items()}
    )


def data_validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the shape, zero ratings, distinct keys and missing values of the development and validation sets.

    The development set's incomplete rows are published for review as ``incomplete_rows``.
    """
    inputs = Inputs(spark, data_dir, output_dir, may_publish=True)
    split, item_lookup = run_concurrently(
        spark, [lambda: inputs.split("ts"), lambda: inputs.descriptions]
    )
    incomplete_dev_df, incomplete_val_df = (
        find_incomplete_rows(enrich_ratings(df, item_lookup), PREPARED_COLUMNS)
        for df in (split.development, split.validation)
    )
    review_table = OutputFolder(spark, output_dir).table("incomplete_rows")
    return profile_splits(
        split, review_table.replace(incomplete_dev_df), incomplete_val_df
    )


def incomplete_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the prepared rows that have a missing value, with the names of the missing columns."""
    incomplete_df = find_incomplete_rows(
        Inputs(spark, data_dir).prepared, PREPARED_COLUMNS
    )
    return incomplete_df.select("rating_id", "user_id", "item_id", "missing_columns")


def rating_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and users that fail each integrity check.

    The checks cover missing values, zero or off-scale ratings, unknown movies, duplicates and ratings before release.
    """
    inputs = Inputs(spark, data_dir)
    return count_integrity_violations(
        inputs.ratings, inputs.item_lookup("listed", "release_year")
    )


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's title, row count, count and mean of finite ratings, and distinct user count."""
    inputs = Inputs(spark, data_dir)
    stats_df = inputs.ratings.groupBy("item_id").agg(
        F.count("*").alias("n"),
        F.count(finite_or_null("rating")).alias("n_rated"),
        F.avg(finite_or_null("rating")).alias("mean_rating"),
        count_distinct_with_null("user_id").alias("n_users"),
    )
    joined_df = stats_df.join(inputs.movies, "item_id", "left")
    return joined_df.select(
        "item_id", "title", "n", "n_rated", "mean_rating", "n_users"
    )


def active_user_means(
    spark: SparkSession, data_dir: str, min_ratings: int = 100
) -> DataFrame:
    """Return the rating count and mean for each user with at least ``min_ratings`` finite ratings."""
    return filter_min_support(
        group_means(Inputs(spark, data_dir).ratings, ["user_id"]),
        min_ratings,
        scope="group",
    )


def user_mean_histogram(
    spark: SparkSession,
    data_dir: str,
    bins: int = BINS,
    min_users: int = MIN_USERS,
    subset: str = "all",
    store_dir: str | None = None,
) -> DataFrame:
    """Compute a histogram of mean rating per user. The result is empty if there are fewer than ``min_users`` users."""
    return _user_mean_histogram(
        Inputs(spark, data_dir, store_dir).subset(subset), bins, min_users
    )


def _user_mean_histogram(ratings: DataFrame, bins: int, min_users: int) -> DataFrame:
    user_means_df = materialize(group_means(ratings, ["user_id"]))
    return histogram(
        filter_min_support(user_means_df, min_users, scope="table"), "mean_rating", bins
    )


def activity_histograms(
    spark: SparkSession,
    data_dir: str,
    bins: int = BINS,
    subset: str = "all",
    store_dir: str | None = None,
) -> DataFrame:
    """Compute log-scale histograms of the rating count per movie and per user."""
    ratings = Inputs(spark, data_dir, store_dir).subset(subset)
    histograms = run_concurrently(
        spark,
        [
            partial(activity_histogram, ratings, key, bins)
            for key in ENTITY_KEYS.values()
        ],
    )
    return union_with_label("kind", dict(zip(ENTITY_KEYS, histograms)))


def explore_development_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute all exploratory histograms from a single split, excluding held-out rows to avoid data leakage.

    Activity is counted on the development set; user means and effects use only the training set. The histograms
    are published as ``exploration_histograms``, and the smoothed user effects as ``user_effect_curve``.
    """
    inputs = Inputs(spark, data_dir, output_dir, may_publish=True)
    output = OutputFolder(spark, output_dir)
    split = inputs.split("ts")
    effects = fit_unpenalised_model(split.train, inputs.ages).effects
    chart_tasks = {
        f"{kind}_activity": partial(
            activity_histogram, split.development, ENTITY_KEYS[kind], BINS
        )
        for kind in ENTITY_KEYS
    }
    chart_tasks["user_mean"] = partial(
        _user_mean_histogram, split.train, BINS, MIN_USERS
    )
    chart_tasks |= {
        f"{term_of(key)}_effect": partial(effect_histogram, effect)
        for key, effect in effects.items()
    }

    def publish_user_effect_curve() -> None:
        output.table("user_effect_curve").replace(
            smooth_trend(effects["user_id"].table, "user_id", "b_user")
        )

    _, *histograms = run_concurrently(
        spark, [publish_user_effect_curve, *chart_tasks.values()]
    )
    return output.table("exploration_histograms").replace(
        union_with_label("chart", dict(zip(chart_tasks, histograms)))
    )


def dominant_users_and_movies(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the heavy hitters: users and movies that each account for at least ``min_share`` of all rows."""
    ratings = Inputs(spark, data_dir).ratings
    heavy_hitters = run_concurrently(
        spark,
        [
            partial(frequent_keys, ratings, key, min_share)
            for key in ENTITY_KEYS.values()
        ],
    )
    return union_with_label(
        "kind",
        {
            kind: keys_df.toDF("key_value", "n")
            for kind, keys_df in zip(ENTITY_KEYS, heavy_hitters)
        },
    )


def approx_distinct_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active users and movies, per year and cumulatively."""
    ratings_with_year_df = add_rating_year(
        Inputs(spark, data_dir).ratings.filter("ts IS NOT NULL")
    )
    return cumulative_distinct_counts(
        ratings_with_year_df, "year_rated", {"n_users": "user_id", "n_items": "item_id"}
    )


def genre_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's rating, movie and user counts, mean rating, and regression slope of rating on movie age.

    Only the distinct user count needs row-level ratings; the other metrics are derived from per-movie aggregates.
    """
    inputs = Inputs(spark, data_dir)
    ratings = filter_finite_rows(inputs.ratings)
    min_age, max_age = TREND_AGES
    # Centre ages on the midpoint of their range to avoid catastrophic cancellation in the sums of squares.
    centred_age = F.expr(
        f"IF(item_age > {min_age} AND item_age < {max_age}, item_age - {(min_age + max_age) / 2}D, NULL) AS x"
    )
    item_features_df = inputs.catalogue.select(
        "item_id", parse_genres().alias("genres"), centred_age
    )
    item_stats_df = materialize(
        group_means(ratings, ["item_id"]).join(item_features_df, "item_id")
    )

    genre_stats_df = (
        item_stats_df.selectExpr(
            "explode(genres) AS genre",
            "n",
            "mean_rating AS y",
            "x",
            "IF(x IS NULL, NULL, n) AS w",
        )
        .groupBy("genre")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("count(*) AS n_items"),
            F.expr("sum(n * y) / sum(n) AS mean_rating"),
            F.expr("sum(w * x * y) - sum(w * x) * sum(w * y) / sum(w) AS sxy"),
            F.expr(
                "IF(min(x) < max(x), sum(w * x * x) - pow(sum(w * x), 2) / sum(w), NULL) AS sxx"
            ),
        )
    )
    user_counts_df = (
        Lookup(item_stats_df.select("item_id", "genres"), "item_id")
        .join(ratings, "inner")
        .selectExpr("explode(genres) AS genre", "user_id")
        .groupBy("genre")
        .agg(F.count_distinct("user_id").alias("n_users"))
    )
    return genre_stats_df.join(user_counts_df, "genre").selectExpr(
        "genre",
        "n",
        "n_items",
        "n_users",
        "mean_rating",
        "try_divide(sxy, sxx) AS age_slope",
    )
