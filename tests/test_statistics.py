"""Test histograms, regressions, correlations and smoothers against NumPy reference implementations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from halfstar.operators.histograms import histogram
from halfstar.operators.regression import (
    correlation_matrix,
    linear_trend,
    regression_summary,
)
from halfstar.operators.smoothing import smooth_trend, spline_trend
from halfstar.plans import evaluation, profiling, screening
from halfstar.plans.inputs_sql import HISTORY_MODEL, PREPARED, single_fit_sql, score
from halfstar.runtime import create_small_dataframe
from tests.support import NAN, assert_rows_equal, run_sql_to_pandas


def make_points_df(spark, x, y):
    return create_small_dataframe(
        spark, zip(map(float, x), map(float, y)), "x double, y double"
    )


def load_history(data_dir):
    return run_sql_to_pandas(f"WITH {PREPARED} SELECT * FROM history", data_dir)


def reference_local_regression(x, y):
    """Compute a reference LOESS curve by solving weighted least squares on the raw data at each grid point."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    if len(x) < 6:
        return []
    grid = np.linspace(x.min(), x.max(), 80)
    fits = []
    norms = []
    for centre in grid:
        distance = abs(x - centre)
        bandwidth = np.sort(distance)[math.floor(0.75 * len(x)) - 1]
        sqrt_weights = np.sqrt(np.clip(1 - (distance / bandwidth) ** 3, 0, None) ** 3)
        kernel = (
            np.linalg.pinv(
                np.vander((x - centre) / bandwidth, 3) * sqrt_weights[:, None]
            )[-1]
            * sqrt_weights
        )
        fits.append(kernel @ y if np.count_nonzero(sqrt_weights) >= 3 else np.nan)
        norms.append(np.linalg.norm(kernel))
    rmse = np.sqrt(np.mean((y - np.interp(x, grid, fits)) ** 2)) + 0 * sum(fits)
    margins = 1.96 * rmse * np.array(norms)
    rows = np.column_stack([grid, fits, fits - margins, fits + margins]).tolist()
    return [
        (step, *(None if math.isnan(v) else v for v in row))
        for step, row in enumerate(rows)
    ]


def test_histogram_bins_are_centred_and_right_closed(spark):
    df = create_small_dataframe(
        spark, [[0.0], [0.5], [0.51], [3.0], [None], [NAN]], "v double"
    )
    assert_rows_equal(
        histogram(df, "v", 4),
        [(0, -0.5, 0.5, 2), (1, 0.5, 1.5, 1), (2, 1.5, 2.5, 0), (3, 2.5, 3.5, 1)],
    )
    assert_rows_equal(histogram(df.where("v = 3"), "v", 4), [(0, 3.0, 3.0, 1)])


def test_regression_summary_matches_worked_example(spark):
    summary = regression_summary(
        make_points_df(spark, [30, 40, 50, 60, 70], [3, 3.5, 3.25, 4, 4.25]), "x", "y"
    )
    model_stats = (
        5,
        0.837209,
        0.782946,
        0.241523,
        15.428571,
        -0.35,
        0.0,
        0.05,
        0.1,
        0.2,
    )
    expected = [
        ("intercept", 2.1, 0.396863, 5.291503, 0.013168, *model_stats),
        ("slope", 0.03, 0.007638, 3.927922, 0.029370, *model_stats),
    ]
    assert_rows_equal(summary, expected, tolerance=1e-6)


def test_regression_statistics_are_null_on_division_by_zero(spark):
    def get_trend_stats(x, y):
        return tuple(
            linear_trend(make_points_df(spark, x, y), "x", "y")
            .select("slope", "slope_se", "r_squared")
            .first()
        )

    assert get_trend_stats([0.1] * 7, range(7)) == (None, None, None)
    assert get_trend_stats(range(7), [0.1] * 7) == (0, 0, None)
    perfect_fit = regression_summary(
        make_points_df(spark, range(7), np.arange(7) * 0.1 + 3), "x", "y"
    )
    assert_rows_equal(
        perfect_fit.select("std_error", "t_value", "p_value", "r_squared"),
        [(0.0, None, None, 1.0)] * 2,
    )
    assert regression_summary(make_points_df(spark, [1, 2], [1, 3]), "x", "y").isEmpty()


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.normal(size=(200, 3)) @ rng.normal(size=(3, 3)) + 1e6, columns=list("abc")
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3).assign(flat=0.1)
    expected = [
        (
            x,
            y,
            int((pdf[x] + pdf[y]).count()),
            None if "flat" in (x, y) else float(pdf[x].corr(pdf[y])),
        )
        for x in pdf
        for y in pdf
    ]
    assert_rows_equal(
        correlation_matrix(spark.createDataFrame(pdf), list(pdf)),
        expected,
        tolerance=1e-8,
    )


@pytest.mark.parametrize(
    "x",
    [
        [1, 2, 3, 4, 5],
        [0, 1, 2, 3, 4, 79],
        [0, 10, 30, 50, 70, 79],
        [*range(40), 500, 501],
    ],
)
def test_local_regression_handles_small_samples_and_outliers(spark, x):
    y = np.sin(x)
    assert_rows_equal(
        smooth_trend(make_points_df(spark, x, y), "x", "y"),
        reference_local_regression(x, y),
        tolerance=1e-7,
    )


def test_local_regression_recovers_a_parabola(spark):
    x = np.random.default_rng(2).uniform(1e9, 2e9, 300)
    curve = smooth_trend(
        make_points_df(spark, x, (x / 1e9 - 1.2) ** 2), "x", "y"
    ).toPandas()
    np.testing.assert_allclose(curve.fit, (curve.x / 1e9 - 1.2) ** 2, atol=1e-10)


@pytest.mark.parametrize(
    ("truth", "edf_range"),
    [(lambda x: 0.1 * x, (1.9, 4)), (lambda x: np.sin(2 * x), (10, 23))],
)
def test_spline_adapts_degrees_of_freedom_to_data(spark, truth, edf_range):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 10, 5000)
    curve = spline_trend(
        make_points_df(spark, x, truth(x) + rng.normal(0, 0.3, len(x))), "x", "y"
    ).toPandas()
    assert edf_range[0] < curve.edf[0] < edf_range[1]
    assert abs(curve.fit - truth(curve.x)).mean() < 0.03
    assert truth(curve.x).between(curve.lo, curve.hi).mean() > 0.8


def test_spline_handles_sparse_id_range(spark):
    x = [*range(50), 2**62, 2**62 + 4096]
    curve = spline_trend(
        make_points_df(spark, x, np.cos(np.arange(52))), "x", "y"
    ).toPandas()
    assert (
        len(curve) == 80
        and (curve.lo <= curve.fit).all()
        and (curve.fit <= curve.hi).all()
    )


def test_rating_trends_match_reference_local_regression(spark, data_dir):
    history = load_history(data_dir)
    mean_by_age = history.groupby("item_age").rating.mean()
    series = {
        "year": history.groupby("year_rated").rating.mean(),
        "age": mean_by_age.loc[2:120],
        "age_band": mean_by_age.loc[26:74],
    }
    expected = [
        (name, *row)
        for name, means in series.items()
        for row in reference_local_regression(means.index, means)
    ]
    assert_rows_equal(
        screening.smooth_rating_trends(spark, data_dir), expected, tolerance=1e-7
    )


def test_user_effect_trends_track_reference_local_regression(spark, sample_dir):
    history = load_history(sample_dir)
    user_effects = (
        (
            history.rating
            - history.groupby("item_id", dropna=False).rating.transform("mean")
        )
        .groupby(history.user_id)
        .mean()
    )
    expected = reference_local_regression(user_effects.index, user_effects)
    assert_rows_equal(
        screening.smooth_user_effect_trend(spark, sample_dir), expected, tolerance=1e-8
    )
    spline = (
        screening.spline_user_effect_trend(spark, sample_dir)
        .toPandas()
        .sort_values("step")
    )
    assert (
        abs(spline.fit - [row[2] for row in expected]).mean()
        < 0.25 * user_effects.std()
    )


def test_age_trend_matches_numpy_regression(spark, data_dir):
    means = load_history(data_dir).groupby("item_age").rating.mean().loc[26:74]
    coefficients, covariance = np.polyfit(
        means.index.to_numpy(float), means, 1, cov=True
    )
    median_residual = float(
        np.median(means - np.polyval(coefficients, means.index.to_numpy(float)))
    )
    expected = zip(
        ["slope", "intercept"],
        coefficients.tolist(),
        np.sqrt(np.diag(covariance)).tolist(),
        [len(means)] * 2,
        [median_residual] * 2,
    )
    summary = screening.age_trend_regression(spark, data_dir)
    assert_rows_equal(
        summary.select("term", "estimate", "std_error", "n_points", "resid_median"),
        expected,
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    ratings = run_sql_to_pandas(
        f"WITH {PREPARED} SELECT year_rated, user_id || '' AS users, item_id || '' AS items FROM prepared",
        data_dir,
    )
    estimates = profiling.approx_distinct_by_year(spark, data_dir).collect()
    assert {
        row.year_rated: row.n_rows for row in estimates
    } == ratings.year_rated.value_counts().to_dict()
    for row in estimates:
        for suffix, period_mask in (
            ("", ratings.year_rated == row.year_rated),
            ("_to_date", ratings.year_rated <= row.year_rated),
        ):
            for name in ("users", "items"):
                assert row[f"n_{name}{suffix}"] == pytest.approx(
                    ratings[period_mask][name].nunique(), rel=0.05, abs=2
                )


def test_approx_residual_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = f"WITH {HISTORY_MODEL}, {score(single_fit_sql('history'))} SELECT rating - prediction AS e FROM scored ORDER BY e"
    residuals = run_sql_to_pandas(sql, data_dir).e.to_numpy()
    quantiles = evaluation.approx_residual_quantiles(spark, data_dir).collect()
    assert [(row.pct, row.n) for row in quantiles] == [
        (pct, len(residuals)) for pct in (1, 5, 25, 50, 75, 95, 99)
    ]
    for pct, residual, n in quantiles:
        low = residuals[math.floor(n * (pct - 0.1) / 100) - 1]
        high = residuals[math.ceil(n * (pct + 0.1) / 100) - 1]
        assert low - 1e-9 <= residual <= high + 1e-9
