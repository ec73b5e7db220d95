"""Jobs for model evaluation and error analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.values import (
    MAX_RATING,
    long_array,
    round_to_half_star,
    floor_power_of_ten,
)
from halfstar.models.backtest import backtest
from halfstar.models.bias import DEFAULT_PENALTY, fit_bias_model
from halfstar.models.metrics import (
    compare_predictions,
    compute_effect_gains,
    error_metrics,
    compute_user_ranking_metrics,
    list_variety,
    compute_ranking_metrics,
)
from halfstar.models.personal import top_unseen_by_factors
from halfstar.models.recommend import top_unseen_by_effects, top_unseen_by_popularity
from halfstar.operators.features import add_rating_lag, add_rating_year
from halfstar.operators.lookup import join_lookups
from halfstar.operators.pairs import distinct_pairs
from halfstar.operators.relational import null_safe_anti_join, union_with_label
from halfstar.plans.inputs import Inputs
from halfstar.runtime import run_concurrently, shuffle_cleanup, stash
from halfstar.sources.published import OutputFolder

THIRD_PREDICTORS = ("year_rated", "item_age", "rating_lag", "genres")
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5000


def score_new_ratings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the RMSE of the 'mean' and 'full' models on the feed.

    ``strict_rmse`` is null unless every event was scored.
    """
    inputs = Inputs(spark, data_dir, store_dir)
    model = inputs.model()
    scored_df = model.attach_effects(inputs.events, keys_of=inputs.feed)
    metrics_df = compare_predictions(
        scored_df, {"mean": model.prediction([]), "full": model.prediction()}
    )
    return metrics_df.selectExpr(
        "method",
        "rmse",
        "IF(n_scored = n_total, rmse, NULL) AS strict_rmse",
        "n_scored",
        "n_total",
    )


def error_by_support(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Break down the error on the feed by movie and user rating count, bucketed by powers of ten."""
    inputs = Inputs(spark, data_dir, store_dir)
    support_buckets = (
        floor_power_of_ten(F.col(f"n_{term}")).alias(f"{term}_support")
        for term in ("item", "user")
    )
    return (
        inputs.model()
        .residuals(inputs.events, keys_of=inputs.feed)
        .groupBy(*support_buckets)
        .agg(F.avg("residual").alias("mean_error"), *error_metrics(F.col("prediction")))
        .select(
            "item_support", "user_support", "n_total", "n_scored", "mean_error", "rmse"
        )
    )


def prediction_calibration(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare predicted and actual feed ratings per half-star band to detect over- or underprediction."""
    inputs = Inputs(spark, data_dir, store_dir)
    scored_df = (
        inputs.model()
        .residuals(inputs.events, keys_of=inputs.feed)
        .filter("prediction IS NOT NULL")
    )
    return (
        scored_df.groupBy(round_to_half_star(F.col("prediction")).alias("band"))
        .agg(
            F.avg("prediction").alias("mean_prediction"),
            F.avg("rating").alias("mean_rating"),
            *error_metrics(F.col("prediction")),
        )
        .selectExpr("band", "n_scored AS n", "mean_prediction", "mean_rating", "rmse")
    )


def approx_residual_quantiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute approximate residual percentiles over the full history in one pass, using a bounded-memory sketch."""
    inputs = Inputs(spark, data_dir, store_dir)
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    summary_df = (
        inputs.model()
        .residuals(inputs.ratings)
        .agg(
            F.percentile_approx("residual", probabilities, PERCENTILE_ACCURACY).alias(
                "residuals"
            ),
            F.count("residual").alias("n"),
        )
    )
    quantiles_df = summary_df.select(
        F.posexplode("residuals").alias("index", "residual"), "n"
    )
    return quantiles_df.select(
        F.lit(list(PERCENTILES))[F.col("index")].alias("pct"), "residual", "n"
    )


def yearly_backtest(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Run an expanding-window backtest, scoring each year's ratings with a model fitted on all earlier years."""
    inputs = Inputs(spark, data_dir)
    return backtest(add_rating_year(inputs.ratings), inputs.ages, "year_rated", penalty)


def compare_third_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the RMSE on the feed of each candidate third effect, added on top of the movie and user effects.

    Unseen levels of the third effect contribute zero, so all candidates are scored on the same events.
    """
    inputs = Inputs(spark, data_dir)
    base_keys = ("item_id", "user_id")
    base_model = fit_bias_model(
        inputs.ratings,
        inputs.catalogue.select("item_id", "release_year", "item_age", "genres"),
        base_keys,
    )
    history_df, events_df = (
        add_rating_lag(add_rating_year(base_model.residuals(df)))
        for df in (inputs.ratings, inputs.events)
    )
    candidate_effects = base_model.leftover_effects(history_df, THIRD_PREDICTORS)

    scored_df = join_lookups(
        events_df.filter("prediction IS NOT NULL"), list(candidate_effects.values())
    )
    predictions = {
        key: base_model.prediction([*base_keys, key], unseen_as_zero=True)
        for key in candidate_effects
    }
    metrics_df = compare_predictions(
        scored_df, predictions | {"none": base_model.prediction()}
    )
    n_levels = F.element_at(
        long_array([*(effect.size.n_rows for effect in candidate_effects.values()), 0]),
        F.col("model"),
    )
    return metrics_df.select(
        F.col("method").alias("predictor"),
        n_levels.alias("n_levels"),
        "rmse",
        "n_scored",
    )


def effect_significance(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Test whether the movie, user and age effects each significantly reduce the error on the feed."""
    inputs = Inputs(spark, data_dir, store_dir)
    return compute_effect_gains(inputs.model(), inputs.events, keys_of=inputs.feed)


def recommendation_hit_rates(
    spark: SparkSession,
    data_dir: str,
    top: int = 10,
    liked_from: float = 4.0,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute ranking metrics for the 'additive' and 'popular' recommendations against high ratings in the feed.

    A low rating error does not imply good rankings. Movies a user had already rated are excluded from the ground
    truth. If a ``factor_model`` is stored, its 'personal' recommendations are evaluated too.
    """
    inputs = Inputs(spark, data_dir, store_dir)
    has_factor_model = (
        bool(store_dir)
        and OutputFolder(spark, store_dir).table("factor_model").exists()
    )
    recs_by_method, relevant_df = run_concurrently(
        spark,
        [
            lambda: _build_recommendations_by_method(inputs, top, has_factor_model),
            lambda: _get_relevant_pairs(inputs, liked_from),
        ],
    )
    return union_with_label(
        "method",
        {
            method: compute_ranking_metrics(df, relevant_df, top)
            for method, df in recs_by_method.items()
        },
    )


def personal_list_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: int = 10,
    liked_from: float = 4.0,
) -> DataFrame:
    """Flag each personalised recommendation that the user later rated highly, and attach the user's NDCG.

    Also publishes ``list_quality`` and ``list_variety``, which compare the personal, additive and popular methods.
    """
    inputs = Inputs(spark, data_dir, output_dir, may_publish=True)
    recs_by_method, relevant_df = run_concurrently(
        spark,
        [
            lambda: _build_recommendations_by_method(inputs, top, True),
            lambda: _get_relevant_pairs(inputs, liked_from),
        ],
    )
    metric_fns = {
        "list_quality": lambda df: compute_ranking_metrics(df, relevant_df, top),
        "list_variety": list_variety,
    }
    reports = {
        name: union_with_label(
            "method", dict(zip(recs_by_method, map(metric_fn, recs_by_method.values())))
        )
        for name, metric_fn in metric_fns.items()
    }
    with shuffle_cleanup(spark):
        OutputFolder(spark, output_dir).publish(reports)
    flagged_df = recs_by_method["personal"].join(
        relevant_df.withColumn("hit", F.lit(True)), ["user_id", "item_id"], "left"
    )
    return flagged_df.join(
        compute_user_ranking_metrics(recs_by_method["personal"], relevant_df, top),
        "user_id",
        "left",
    ).selectExpr(
        "user_id",
        "place",
        "item_id",
        "hit IS NOT NULL AS hit",
        "coalesce(n_liked, 0) AS n_liked",
        "ndcg",
    )


def _get_relevant_pairs(inputs: Inputs, liked_from: float) -> DataFrame:
    liked_pairs_df = distinct_pairs(
        inputs.events.filter(F.col("rating").between(liked_from, MAX_RATING))
    )
    with shuffle_cleanup(inputs.spark):
        return stash(null_safe_anti_join(liked_pairs_df, inputs.ratings))


def _build_recommendations_by_method(
    inputs: Inputs, top: int, include_personal: bool
) -> dict[str, DataFrame]:
    """Build the top-N recommendations for each method.

    Each method shuffles the rating history, so they run sequentially and their shuffle files are cleaned up.
    """
    model = inputs.model()
    common_args = (inputs.movies, inputs.ratings, top)
    with shuffle_cleanup(inputs.spark):
        recs_by_method = {
            "additive": stash(top_unseen_by_effects(model, *common_args)),
            "popular": stash(top_unseen_by_popularity(model, *common_args)),
        }
        if include_personal:
            recs_by_method["personal"] = stash(
                top_unseen_by_factors(inputs.factor_model(), *common_args)
            )
    return recs_by_method
