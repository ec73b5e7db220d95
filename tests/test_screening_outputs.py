"""Check the tables returned and published by the screening and exploration jobs against NumPy reference results."""

from __future__ import annotations

import numpy as np
import pandas as pd

from halfstar.plans import analysis, profiling, screening
from halfstar.plans.inputs_sql import SPLIT
from tests.support import (
    assert_rows_equal,
    run_sql_to_pandas,
    write_tables,
    make_zip_bytes,
)
from tests.test_statistics import reference_local_regression


def load_development_and_train(data_dir):
    """Return the development and training sets, with user effects and residuals added to the training set."""
    development = run_sql_to_pandas(
        f"WITH {SPLIT} FROM labelled WHERE split <> 'validation' AND isfinite(rating)",
        data_dir,
    )
    return development, with_effects(development[development.split == "train"].copy())


def with_effects(train):
    residuals = train.rating - train.groupby("item_id", dropna=False).rating.transform(
        "mean"
    )
    train["b_user"] = residuals.groupby(train.user_id, dropna=False).transform("mean")
    return train.assign(left=residuals - train.b_user)


def compute_histogram(values, n_bins):
    width = np.ptp(values) / (n_bins - 1)
    edges = (
        (np.ceil(values.min() / width - 0.5) - 0.5 + np.arange(n_bins + 1)) * width
    ).tolist()
    return zip(range(n_bins), edges, edges[1:], np.histogram(values, edges)[0].tolist())


def compute_effect_histogram(train, key):
    return compute_histogram(
        train.groupby(key, dropna=False).left.mean().to_numpy(), 10
    )


def make_synthetic_ratings():
    """Generate random ratings with known movie ages and rating years, so tests need not derive them."""
    rng, n_rows = np.random.default_rng(11), 3000
    ratings = pd.DataFrame(
        {
            "user_id": rng.integers(130, size=n_rows),
            "item_id": (80 * rng.random(n_rows) ** 2).astype(int),
        }
    )
    ratings = ratings.assign(
        rating=rng.uniform(0.5, 5, n_rows).round(3),
        year_rated=rng.integers(2000, 2012, n_rows),
    )
    return ratings.assign(
        item_age=10 + ratings.item_id,
        ts=(ratings.year_rated - 1970) * 31_557_600 + 10**7,
    )


def test_exploration_matches_reference_histograms_on_published_split(
    spark, tmp_path, output
):
    ratings = make_synthetic_ratings()
    movies = [(item, f"Film ({2010 - item})", None) for item in range(80)]
    rating_rows = ratings[["user_id", "item_id", "rating", "ts"]].itertuples()
    data_dir = write_tables(
        tmp_path / "data", {"ratings": rating_rows, "movies": movies}
    )
    result_df = profiling.explore_development_set(spark, data_dir, output.path)

    ratings["split"] = (
        output.table("split").read().toPandas().set_index("rating_id").split
    )
    development = ratings[ratings.split != "validation"]
    train = with_effects(ratings[ratings.split == "train"].copy())
    histograms = {
        "user_mean": compute_histogram(
            train.groupby("user_id").rating.mean().to_numpy(), 30
        ),
        "item_effect": compute_histogram(
            train.groupby("item_id").rating.mean().to_numpy() - train.rating.mean(), 10
        ),
        "user_effect": compute_histogram(
            train.groupby("user_id").b_user.first().to_numpy(), 10
        ),
        "year_effect": compute_effect_histogram(train, "year_rated"),
        "age_effect": compute_effect_histogram(train, "item_age"),
    }
    for entity in ("item", "user"):
        log_bins = compute_histogram(
            np.log10(development[f"{entity}_id"].value_counts().to_numpy()), 30
        )
        histograms[f"{entity}_activity"] = [
            (bin_index, 10**low, 10**high, count)
            for bin_index, low, high, count in log_bins
        ]
    assert_rows_equal(
        result_df,
        [(name, *bin_row) for name, bins in histograms.items() for bin_row in bins],
    )


def test_archive_screening_matches_reference_means_and_fits_on_published_split(
    spark, tmp_path, output
):
    ratings = make_synthetic_ratings()
    lines = {
        "export/ratings.dat": [
            f"{row.user_id}::{row.item_id}::{row.rating}::{row.ts}"
            for row in ratings.itertuples()
        ],
        "export/movies.dat": [
            f"{item}::Film ({2010 - item})::Drama" for item in range(80)
        ],
    }
    archive_path = tmp_path / "export.zip"
    overrides_path = tmp_path / "overrides.csv"
    archive_path.write_bytes(
        make_zip_bytes({member: "\n".join(lines[member]).encode() for member in lines})
    )
    overrides_path.write_text("entry,item,year\n1,0,1970\n")
    ratings.loc[ratings.item_id == 0, "item_age"] = 50
    result_df = analysis.screen_archive_folder(
        spark, str(archive_path), str(overrides_path), output.path
    )

    labels_df = (
        output.table("archive_split")
        .read()
        .select("user_id", "item_id", "rating", "year_rated", "split")
    )
    ratings = ratings.merge(labels_df.toPandas(), validate="one_to_one")
    assert len(ratings) == 3000
    development = ratings[ratings.split != "validation"]
    train = with_effects(ratings[ratings.split == "train"].copy())
    age_band_means = development.groupby("item_age").rating.mean().loc[26:74]
    older_movie_ratings = development[development.item_age.between(26, 69)]
    item_means = older_movie_ratings.groupby("item_id").rating.transform("mean")
    age_trend = float(
        np.corrcoef(age_band_means.index, age_band_means)[0, 1] ** 2
    ), float(np.corrcoef(older_movie_ratings.item_age, item_means)[0, 1])
    expected = [
        (
            key,
            int(value),
            len(group),
            float(group.mean()),
            float(train.left[train[key] == value].mean()),
            *trend_stats,
        )
        for key, trend_stats in (("year_rated", (None, None)), ("item_age", age_trend))
        for value, group in development.groupby(key).rating
    ]
    assert_rows_equal(result_df, expected)


def test_year_screening_publishes_curve_and_histogram(spark, sample_dir, output):
    screening.screen_rating_year(spark, sample_dir, output.path)
    development, train = load_development_and_train(sample_dir)
    means = development.groupby("year_rated").rating.mean()
    assert_rows_equal(
        output.table("year_curve").read(),
        reference_local_regression(means.index, means),
        1e-6,
    )
    assert_rows_equal(
        output.table("year_effect_histogram").read(),
        compute_effect_histogram(train, "year_rated"),
    )


def test_age_screening_publishes_curves_regression_and_histogram(
    spark, sample_dir, output
):
    screening.screen_item_age(spark, sample_dir, output.path)
    development, train = load_development_and_train(sample_dir)
    means = development.groupby("item_age").rating.mean()
    series = {"age": means.loc[2:120], "age_band": means.loc[26:74]}
    curves = [
        (name, *row)
        for name, y in series.items()
        for row in reference_local_regression(y.index, y)
    ]
    assert_rows_equal(output.table("age_curves").read(), curves, 1e-6)
    assert_rows_equal(
        output.table("age_effect_histogram").read(),
        compute_effect_histogram(train, "item_age"),
    )

    x = series["age_band"].index.to_numpy(float)
    y = series["age_band"].to_numpy()
    estimates, covariance = np.polyfit(x, y, 1, cov=True)
    fit_stats = len(x), float(np.corrcoef(x, y)[0, 1] ** 2)
    expected = [
        (*term, *fit_stats)
        for term in zip(estimates.tolist(), np.sqrt(covariance.diagonal()).tolist())
    ]
    summary_df = output.table("age_regression").read()
    assert_rows_equal(
        summary_df.select("estimate", "std_error", "n_points", "r_squared"), expected
    )


def test_exploration_publishes_histograms_and_training_user_effect_curve(
    spark, sample_dir, output
):
    histograms_df = profiling.explore_development_set(spark, sample_dir, output.path)
    assert_rows_equal(output.table("exploration_histograms").read(), histograms_df)
    user_effects = (
        load_development_and_train(sample_dir)[1].groupby("user_id").b_user.first()
    )
    assert_rows_equal(
        output.table("user_effect_curve").read(),
        reference_local_regression(user_effects.index, user_effects),
        1e-6,
    )
