"""Least-squares regression and correlation, computed from moments that can be merged across partitions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from halfstar.functions.distributions import student_t_two_sided_p_value
from halfstar.functions.values import finite_or_null
from halfstar.operators.quantiles import QUARTILES, exact_quantiles
from halfstar.operators.relational import select_finite_points
from halfstar.runtime import create_small_dataframe

SUMMARY_SCHEMA = """
    term string, estimate double, std_error double, t_value double, p_value double, n_points bigint,
    r_squared double, adj_r_squared double, residual_se double, f_value double,
    resid_min double, resid_q1 double, resid_median double, resid_q3 double, resid_max double
"""

# A residual sum of squares below this fraction of the total sum of squares is treated as rounding error.
PERFECT_FIT_TOLERANCE = 1e-14


def linear_trend(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit a least-squares line per group, using the rows where x and y are both finite.

    The output columns are n, slope, intercept, r_squared, residual_se, slope_se and intercept_se. Statistics that
    would divide by zero are null: all except n if x is constant, and r_squared if y is constant.
    """
    moments = (
        select_finite_points(df, x, y, by)
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(x) AS mean_x"),
            F.expr("avg(y) AS mean_y"),
            # Detect constant columns by min and max, since merging partial moments introduces floating-point error.
            F.expr("IF(min(x) < max(x), regr_sxx(y, x), NULL) AS sxx"),
            F.expr("IF(min(y) < max(y), regr_sxy(y, x), 0) AS sxy"),
            F.expr("IF(min(y) < max(y), regr_syy(y, x), 0) AS syy"),
        )
        .withColumn("slope", F.expr("try_divide(sxy, sxx)"))
        .withColumn(
            "sse",
            F.expr(
                f"IF(syy - slope * sxy < {PERFECT_FIT_TOLERANCE} * syy, 0, syy - slope * sxy)"
            ),
        )
        .withColumn("residual_se", F.expr("sqrt(try_divide(sse, n - 2))"))
    )
    return moments.selectExpr(
        *by,
        "n",
        "slope",
        "mean_y - slope * mean_x AS intercept",
        "1 - try_divide(sse, syy) AS r_squared",
        "residual_se",
        "try_divide(residual_se, sqrt(sxx)) AS slope_se",
        "residual_se * sqrt(try_divide(1, n) + try_divide(mean_x * mean_x, sxx)) AS intercept_se",
    )


def regression_summary(df: DataFrame, x: str, y: str) -> DataFrame:
    """Regress y on x and return t-tests for the intercept and slope, with fit and residual statistics on both rows.

    The result is empty if there are fewer than three points. The input is scanned several times.
    """
    spark = df.sparkSession
    fit = linear_trend(df, x, y).first()
    if fit.n < 3:
        return create_small_dataframe(spark, [], SUMMARY_SCHEMA)

    dof = fit.n - 2
    resid_stats = [None] * 5
    if fit.slope is not None:
        residuals = select_finite_points(df, x, y).select(
            (F.col("y") - fit.intercept - fit.slope * F.col("x")).alias("e")
        )
        resid_stats = [
            float(quantile.value)
            for quantile in exact_quantiles(residuals, "e", [0, *QUARTILES, 1])[1]
        ]
    adj_r2 = (
        None if fit.r_squared is None else 1 - (1 - fit.r_squared) * (fit.n - 1) / dof
    )
    f_value = (fit.slope / fit.slope_se) ** 2 if fit.slope_se else None

    rows = []
    for term in ("intercept", "slope"):
        estimate, stderr = fit[term], fit[f"{term}_se"]
        t_test = (
            (estimate / stderr, student_t_two_sided_p_value(estimate / stderr, dof))
            if stderr
            else (None, None)
        )
        rows.append(
            (
                term,
                estimate,
                stderr,
                *t_test,
                fit.n,
                fit.r_squared,
                adj_r2,
                fit.residual_se,
                f_value,
                *resid_stats,
            )
        )
    return create_small_dataframe(spark, rows, SUMMARY_SCHEMA)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return Pearson's r for every ordered pair of columns, as (col_x, col_y, n, r).

    Each pair uses the rows where both values are finite; r is null if either is constant over those rows. A single
    pass computes the moments per missing-value pattern, and each pair then pools the patterns where both are present.
    """
    indices = range(len(columns))
    values = df.select(
        *(finite_or_null(columns[i]).cast("double").alias(f"v{i}") for i in indices)
    )
    aggregates = [
        "count(*) AS n",
        *(
            f"{function}(v{i}) AS {function}{i}"
            for function in ("avg", "min", "max")
            for i in indices
        ),
        *(
            f"covar_pop(v{i}, v{j}) AS cov{i}_{j}"
            for i, j in combinations_with_replacement(indices, 2)
        ),
    ]
    moments = (
        values.groupBy(*map(F.isnull, values.columns))
        .agg(*map(F.expr, aggregates))
        .collect()
    )
    rows = (
        (columns[i], columns[j], *_pooled_pearson(moments, *sorted((i, j))))
        for i, j in product(indices, indices)
    )
    return create_small_dataframe(
        df.sparkSession, rows, "col_x string, col_y string, n bigint, r double"
    )


def weighted_correlation(df: DataFrame, x: str, y: str, weight: str) -> float | None:
    """Return Pearson's r using ``weight`` as a frequency weight, or None if either column is constant."""
    points = select_finite_points(df, x, y, [weight])
    mean_x, mean_y, has_variance = points.selectExpr(
        *(f"sum({weight} * {axis}) / sum({weight})" for axis in "xy"),
        "min(x) < max(x) AND min(y) < max(y)",
    ).first()
    if not has_variance:
        return None
    dx, dy = F.col("x") - mean_x, F.col("y") - mean_y
    sxy, sxx, syy = points.agg(
        *(F.sum(F.col(weight) * term) for term in (dx * dy, dx * dx, dy * dy))
    ).first()
    return sxy / math.sqrt(sxx * syy)


def _pooled_pearson(moments: list[Row], i: int, j: int) -> tuple[int, float | None]:
    groups = [
        row
        for row in moments
        if row[f"avg{i}"] is not None and row[f"avg{j}"] is not None
    ]
    n = sum(row.n for row in groups)
    if any(
        len({row[f"{stat}{k}"] for row in groups for stat in ("min", "max")}) < 2
        for k in (i, j)
    ):
        return n, None
    mean = {k: sum(row.n * row[f"avg{k}"] for row in groups) / n for k in (i, j)}

    def co_moment(a: int, b: int) -> float:
        return sum(
            row.n
            * (
                row[f"cov{a}_{b}"]
                + (row[f"avg{a}"] - mean[a]) * (row[f"avg{b}"] - mean[b])
            )
            for row in groups
        )

    return n, co_moment(i, j) / math.sqrt(co_moment(i, i) * co_moment(j, j))
