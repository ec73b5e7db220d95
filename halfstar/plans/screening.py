"""Feature screening jobs that analyse rating trends to help select the model's predictors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.models.bias import BiasModel, fit_bias_model, term_of
from halfstar.operators.features import (
    CORRELATION_AGES,
    TREND_AGES,
    add_item_age,
    add_rating_lag,
    add_rating_year,
)
from halfstar.operators.histograms import histogram
from halfstar.operators.lookup import Lookup
from halfstar.operators.profile import group_means, roll_up_means
from halfstar.operators.regression import (
    correlation_matrix,
    linear_trend,
    regression_summary,
    weighted_correlation,
)
from halfstar.operators.relational import (
    attach_group_stats,
    filter_min_support,
    filter_open_range,
    filter_finite_rows,
    union_with_label,
)
from halfstar.operators.smoothing import smooth_trend, spline_trend
from halfstar.operators.splits import Split
from halfstar.plans.inputs import Inputs
from halfstar.runtime import run_concurrently, materialize
from halfstar.sources.published import OutputFolder

# Exclusive bounds on movie age. Ages outside them imply an implausible release year.
CHART_AGE_RANGE = (1, 121)
EFFECT_BINS = 10
# Differences between effects below this threshold are floating-point noise.
MIN_EFFECT_SPREAD = 1e-9


def mean_rating_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating overall and by rating year, movie age and years since release."""
    base_means = _means_by_years(Inputs(spark, data_dir))
    means = {
        name: roll_up_means(base_means, [name])
        for name in ("year_rated", "item_age", "rating_lag")
    }
    means["all"] = roll_up_means(base_means, []).selectExpr("int(NULL)", "*")
    return union_with_label(
        "dimension",
        {name: df.toDF("key_value", "n", "mean_rating") for name, df in means.items()},
    )


def smooth_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the mean rating by rating year ('year') and by movie age ('age', and 'age_band' for ages 26 to 74)."""
    base_means = _means_by_years(Inputs(spark, data_dir))
    series = {
        "year": (roll_up_means(base_means, ["year_rated"]), "year_rated"),
        **_age_series(roll_up_means(base_means, ["item_age"])),
    }
    return _smooth_series(spark, series)


def age_trend_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the per-age mean rating on movie age (26 to 74) and return the summary with significance tests."""
    inputs = Inputs(spark, data_dir)
    item_means = group_means(inputs.ratings, ["item_id"]).join(
        filter_open_range(inputs.ages, "item_age", *TREND_AGES), "item_id"
    )
    return regression_summary(
        materialize(roll_up_means(item_means, ["item_age"])), "item_age", "mean_rating"
    )


def attach_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each movie's row count and mean rating onto its ratings, for movies aged 26 to 69."""
    inputs = Inputs(spark, data_dir)
    ages = filter_open_range(inputs.ages, "item_age", *CORRELATION_AGES)
    enriched = attach_group_stats(inputs.ratings, "item_id", groups=ages)
    return enriched.select(
        "rating_id", "user_id", "item_id", "rating", "item_age", "n", "mean_rating"
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the rating and five candidate predictors over the individual ratings of movies aged 26 to 69."""
    inputs = Inputs(spark, data_dir)
    item_features = filter_open_range(
        inputs.catalogue, "item_age", *CORRELATION_AGES
    ).select("item_id", "item_age", "release_year")
    enriched = attach_group_stats(
        filter_finite_rows(inputs.ratings), "item_id", groups=item_features
    )
    features = add_rating_lag(add_rating_year(enriched)).withColumnsRenamed(
        {"n": "item_n", "mean_rating": "item_mean"}
    )
    return correlation_matrix(
        features,
        ["rating", "item_age", "year_rated", "rating_lag", "item_n", "item_mean"],
    )


def item_rating_drift(
    spark: SparkSession, data_dir: str, min_ratings: int = 100
) -> DataFrame:
    """Fit a linear rating trend, in stars per year, for each movie with at least ``min_ratings`` ratings."""
    ratings = add_rating_year(
        Inputs(spark, data_dir).ratings.filter("item_id IS NOT NULL")
    )
    trends = filter_min_support(
        linear_trend(ratings, "year_rated", "rating", by=["item_id"]), min_ratings
    )
    return trends.selectExpr(
        "item_id", "n", "slope", "slope_se AS std_error", "r_squared"
    )


def unpenalised_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global mean, unpenalised movie and user effects, and year and age effects of their residuals."""
    inputs = Inputs(spark, data_dir)
    return fit_unpenalised_model(inputs.ratings, inputs.ages).terms()


def effect_histograms(
    spark: SparkSession,
    data_dir: str,
    subset: str = "all",
    store_dir: str | None = None,
) -> DataFrame:
    """Compute histograms of the unpenalised movie, user, year and age effects."""
    inputs = Inputs(spark, data_dir, store_dir)
    model = fit_unpenalised_model(inputs.subset(subset, "ts"), inputs.ages)
    histograms = run_concurrently(
        spark, [partial(effect_histogram, effect) for effect in model.effects.values()]
    )
    return union_with_label("term", dict(zip(map(term_of, model.effects), histograms)))


def smooth_user_effect_trend(
    spark: SparkSession,
    data_dir: str,
    subset: str = "all",
    store_dir: str | None = None,
) -> DataFrame:
    """Smooth all user effects against user ID with local regression to detect drift across accounts."""
    return smooth_trend(
        _user_effects(Inputs(spark, data_dir, store_dir).subset(subset)),
        "user_id",
        "b_user",
    )


def spline_user_effect_trend(
    spark: SparkSession,
    data_dir: str,
    subset: str = "all",
    store_dir: str | None = None,
) -> DataFrame:
    """Smooth all user effects against user ID with a spline, selecting the smoothing parameter automatically."""
    return spline_trend(
        _user_effects(Inputs(spark, data_dir, store_dir).subset(subset)),
        "user_id",
        "b_user",
    )


def screen_rating_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return, per rating year, the development set mean and the residual effect after movie and user effects.

    Also publishes the smoothed means as ``year_curve`` and the effect distribution as ``year_effect_histogram``.
    """
    split = Inputs(spark, data_dir, output_dir, may_publish=True).split("ts")
    return screen_years(split, OutputFolder(spark, output_dir))


def screen_years(split: Split, output: OutputFolder) -> DataFrame:
    """Run :func:`screen_rating_year` on any split with a ``ts`` or ``year_rated`` column."""

    def ensure_rating_year(df: DataFrame) -> DataFrame:
        return df if "year_rated" in df.columns else add_rating_year(df)

    def compute_means() -> DataFrame:
        means = materialize(
            group_means(ensure_rating_year(split.development), ["year_rated"])
        )
        output.table("year_curve").replace(
            smooth_trend(means, "year_rated", "mean_rating")
        )
        return means

    def fit_effects() -> Lookup:
        model = fit_bias_model(
            ensure_rating_year(split.train),
            keys=("item_id", "user_id", "year_rated"),
            penalty=0,
        )
        output.table("year_effect_histogram").replace(
            effect_histogram(model.effects["year_rated"])
        )
        return model.effects["year_rated"]

    year_means, year_effects = run_concurrently(
        output.spark, [compute_means, fit_effects]
    )
    return year_effects.join(year_means).selectExpr(
        "year_rated", "n", "mean_rating", "coalesce(n_year, 0) AS n_train", "b_year"
    )


def screen_item_age(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return, per movie age, the development set mean and the residual effect after movie and user effects.

    Each row includes the ``r_squared`` of a linear fit to these means and the ``correlation`` between age and
    mean movie rating. Also publishes ``age_curves``, ``age_regression`` and ``age_effect_histogram``.
    """
    inputs = Inputs(spark, data_dir, output_dir, may_publish=True)
    return screen_ages(inputs.split(), inputs.ages, OutputFolder(spark, output_dir))


def screen_ages(split: Split, ages: DataFrame, output: OutputFolder) -> DataFrame:
    """Run :func:`screen_item_age` on any split. ``ages`` has the columns (item_id, item_age)."""
    spark = output.spark

    def compute_means() -> DataFrame:
        item_means = materialize(
            group_means(split.development, ["item_id"]).join(ages, "item_id", "left")
        )
        means = materialize(roll_up_means(item_means, ["item_age"]))
        age_band = filter_open_range(means, "item_age", *TREND_AGES)
        r_squared, correlation, _, _ = run_concurrently(
            spark,
            [
                lambda: linear_trend(age_band, "item_age", "mean_rating")
                .first()
                .r_squared,
                lambda: weighted_correlation(
                    filter_open_range(item_means, "item_age", *CORRELATION_AGES),
                    "item_age",
                    "mean_rating",
                    weight="n",
                ),
                lambda: output.table("age_regression").replace(
                    regression_summary(age_band, "item_age", "mean_rating")
                ),
                lambda: output.table("age_curves").replace(
                    _smooth_series(spark, _age_series(means))
                ),
            ],
        )
        metrics = {"r_squared": r_squared, "correlation": correlation}
        return means.withColumns(
            {name: F.lit(value).cast("double") for name, value in metrics.items()}
        )

    def fit_effects() -> Lookup:
        age_effects = fit_bias_model(split.train, ages, penalty=0).effects["item_age"]
        output.table("age_effect_histogram").replace(effect_histogram(age_effects))
        return age_effects

    age_means, age_effects = run_concurrently(spark, [compute_means, fit_effects])
    return age_effects.join(age_means).select(
        "item_age", "n", "mean_rating", "b_age", "r_squared", "correlation"
    )


def _means_by_years(inputs: Inputs) -> DataFrame:
    """Compute the mean rating by rating year and release year, the base aggregate for all time rollups."""
    ratings = inputs.item_lookup("release_year").join(add_rating_year(inputs.ratings))
    return add_rating_lag(
        add_item_age(materialize(group_means(ratings, ["year_rated", "release_year"])))
    )


def _age_series(means: DataFrame) -> dict[str, tuple[DataFrame, str]]:
    ranges = {"age": CHART_AGE_RANGE, "age_band": TREND_AGES}
    return {
        name: (filter_open_range(means, "item_age", *bounds), "item_age")
        for name, bounds in ranges.items()
    }


def _smooth_series(
    spark: SparkSession, series: dict[str, tuple[DataFrame, str]]
) -> DataFrame:
    curves = run_concurrently(
        spark,
        [
            partial(smooth_trend, means, x, "mean_rating")
            for means, x in series.values()
        ],
    )
    return union_with_label("series", dict(zip(series, curves)))


def _user_effects(ratings: DataFrame) -> DataFrame:
    return (
        fit_bias_model(ratings, keys=("item_id", "user_id"), penalty=0)
        .effects["user_id"]
        .table
    )


def fit_unpenalised_model(ratings: DataFrame, ages: DataFrame) -> BiasModel:
    """Fit unpenalised movie and user effects, then fit year and age effects on their residuals."""
    keys = ("item_id", "user_id")
    residual_keys = ("year_rated", "item_age")
    return fit_bias_model(
        add_rating_year(ratings), ages, keys, penalty=0, leftovers=residual_keys
    )


def effect_histogram(effect: Lookup) -> DataFrame:
    return histogram(
        effect.table, f"b_{term_of(*effect.keys)}", EFFECT_BINS, MIN_EFFECT_SPREAD
    )
