"""Scalable LOESS and penalised spline smoothers with 95% confidence bands.

Both smoothers aggregate the points into a fixed number of weighted sums in Spark; only the resulting small linear
systems are solved on the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from halfstar.functions.values import double_array, double_sql
from halfstar.operators.ranking import with_global_rank
from halfstar.operators.relational import select_finite_points
from halfstar.runtime import materialize, create_small_dataframe

CURVE_SCHEMA = "step int, x double, fit double, lo double, hi double"
GRID_STEPS = 80
MIN_POINTS = 6
CONFIDENCE_Z_SCORE = 1.96

# The four cubic B-splines that are non-zero on a knot interval, as coefficients of 1, t, t^2 and t^3.
CUBIC_BSPLINE_COEFFICIENTS = (
    np.array([[1, -3, 3, -1], [4, 0, -6, 3], [1, 3, 3, -3], [0, 0, 0, 1]]) / 6
)
# Candidate roughness penalties for the spline, relative to the number of points.
SMOOTHING_PENALTY_GRID = np.logspace(-9, 4, 131)


def smooth_trend(
    df: DataFrame, x: str, y: str, span: float = 0.75, steps: int = GRID_STEPS
) -> DataFrame:
    """Fit a local quadratic regression (LOESS; Cleveland and Devlin 1988) on an evenly spaced grid.

    Returns the columns (step, x, fit, lo, hi). Each local fit applies tricube weights to the nearest ``span``
    fraction of the points. A fit is null if fewer than three points have non-zero weight, in which case the
    confidence band is null at every step. The result is empty if there are fewer than six points.
    """
    if not 0 < span <= 1 or steps < 2:
        raise ValueError(
            "The span must lie above 0 and at most at 1, and the grid needs two steps"
        )
    points_df, count = with_global_rank(select_finite_points(df, x, y), ["x"])
    if count < MIN_POINTS:
        return create_small_dataframe(df.sparkSession, [], CURVE_SCHEMA)

    grid = np.linspace(*points_df.selectExpr("min(x)", "max(x)").first(), steps)
    windows = _nearest_windows(
        points_df, grid, max(1, math.floor(Fraction(str(span)) * count))
    )
    fits = np.full(steps, np.nan)
    norms = np.full(steps, np.nan)
    for moments in _weighted_moments(points_df, grid, windows):
        window = windows[moments.step]
        fits[moments.step], norms[moments.step] = _local_fit(
            moments, (grid[moments.step] - window.mid) / window.half
        )
    margins = (
        np.nan
        if np.isnan(fits).any()
        else CONFIDENCE_Z_SCORE * _residual_rms(points_df, grid, fits) * norms
    )
    return _build_curve_df(df, grid, fits, margins)


def spline_trend(
    df: DataFrame, x: str, y: str, intervals: int = 20, steps: int = GRID_STEPS
) -> DataFrame:
    """Fit a penalised cubic spline (Eilers and Marx 1996), choosing the penalty by generalised cross-validation.

    Returns the columns (step, x, fit, lo, hi) and ``edf``, the effective degrees of freedom (2 is a straight line).
    The result is empty if there are fewer than six points or only one distinct x.
    """
    points_df = materialize(select_finite_points(df, x, y))
    count, x_min, x_max, y_mean = points_df.selectExpr(
        "count(*)", "min(x)", "max(x)", "avg(y)"
    ).first()
    if count < MIN_POINTS or x_min == x_max:
        return create_small_dataframe(
            df.sparkSession, [], f"{CURVE_SCHEMA}, edf double"
        )

    scaled_df = points_df.select(
        ((F.col("x") - x_min) / (x_max - x_min) * intervals).alias("x"),
        (F.col("y") - y_mean).alias("y"),
    )
    gram, projection, total_squares = _spline_moments(scaled_df, intervals)
    diff_matrix = np.diff(np.eye(len(gram)), 2, axis=0)

    def solve(penalty: float) -> tuple[float, float, np.ndarray, np.ndarray]:
        inverse = np.linalg.inv(gram + penalty * count * diff_matrix.T @ diff_matrix)
        coefs = inverse @ projection
        edf = np.trace(inverse @ gram)
        rss = max(total_squares - 2 * coefs @ projection + coefs @ gram @ coefs, 0.0)
        gcv_score = rss / (count - edf) ** 2 if edf < count - 1 else math.inf
        return gcv_score, edf, coefs, inverse * rss / max(count - edf, 1)

    _, edf, coefs, covariance = min(
        map(solve, SMOOTHING_PENALTY_GRID[::-1]), key=lambda solution: solution[0]
    )
    basis = _spline_basis(np.linspace(0, intervals, steps), intervals)
    margins = CONFIDENCE_Z_SCORE * np.sqrt(
        np.einsum("ij,jk,ik->i", basis, covariance, basis)
    )
    return _build_curve_df(
        df, np.linspace(x_min, x_max, steps), y_mean + basis @ coefs, margins
    ).withColumn("edf", F.lit(float(edf)))


def _build_curve_df(
    df: DataFrame, grid: np.ndarray, fits: np.ndarray, margins: np.ndarray | float
) -> DataFrame:
    table = np.column_stack([grid, fits, fits - margins, fits + margins]).tolist()
    rows = (
        (step, *(None if math.isnan(value) else value for value in row))
        for step, row in enumerate(table)
    )
    return create_small_dataframe(df.sparkSession, rows, CURVE_SCHEMA)


def _nearest_windows(
    points_df: DataFrame, grid: np.ndarray, window_size: int
) -> list[Row]:
    """Find the window of the ``window_size`` nearest neighbours of each grid step.

    Each row has the bandwidth ``reach`` (distance to the farthest neighbour) and the window's midpoint and half-width.
    Nearest neighbours are contiguous in sorted order, so this is a minimum over all sliding windows of that size.
    """
    ends_df = points_df.select(
        (F.col("rank") - (window_size - 1)).alias("rank"), F.col("x").alias("last")
    ).filter("rank >= 0")
    windows_df = points_df.selectExpr("rank", "x AS first").join(
        ends_df.hint("merge"), "rank"
    )
    return sorted(
        windows_df.select(
            "first", "last", F.posexplode(double_array(grid)).alias("step", "centre")
        )
        .withColumn("reach", F.expr("greatest(centre - first, last - centre)"))
        .groupBy("step")
        .agg(
            F.expr("min(reach) AS reach"),
            F.expr("min_by((first + last) / 2, reach) AS mid"),
            F.expr("min_by(IF(last > first, (last - first) / 2, 1), reach) AS half"),
        )
        .collect()
    )


def _weighted_moments(
    points_df: DataFrame, grid: np.ndarray, windows: list[Row]
) -> list[Row]:
    """Compute the weighted sums for each step's quadratic fit. Scaling x per window keeps it well conditioned."""
    structs = (
        f"struct({window.step}, {', '.join(map(double_sql, (centre, window.reach, window.mid, window.half)))})"
        for centre, window in zip(grid, windows)
    )
    weighted_df = (
        points_df.selectExpr(
            "x",
            "y",
            f"inline(array({', '.join(structs)})) AS (step, centre, reach, mid, half)",
        )
        .filter("abs(x - centre) < reach")
        .selectExpr(
            "step", "y", "(x - mid) / half AS t", "abs(x - centre) / reach AS d"
        )
        .selectExpr(
            "step", "y", "t", "(1 - d * d * d) * (1 - d * d * d) * (1 - d * d * d) AS w"
        )
    )
    sum_exprs = (
        _power_sums_sql("w", 5, "weights"),
        _power_sums_sql("w * w", 5, "squares"),
        _power_sums_sql("w * y", 3, "targets"),
    )
    return (
        weighted_df.groupBy("step")
        .agg(F.count("*").alias("n"), *map(F.expr, sum_exprs))
        .filter("n >= 3")
        .collect()
    )


def _power_sums_sql(factor: str, n_powers: int, alias: str) -> str:
    """Build SQL for the array of ``sum(factor * t^k)`` for k from 0 to ``n_powers - 1``."""
    return f"array({', '.join(f'sum({factor}' + ' * t' * power + ')' for power in range(n_powers))}) AS {alias}"


def _moment_matrix(power_sums: list[float]) -> np.ndarray:
    size = (len(power_sums) + 1) // 2
    return np.array([power_sums[row : row + size] for row in range(size)])


def _local_fit(moments: Row, t: float) -> tuple[float, float]:
    """Return the fitted value at ``t`` and the norm of its equivalent kernel, which scales the standard error."""
    gram = _moment_matrix(moments.weights)
    if np.linalg.matrix_rank(gram) < len(gram):
        return math.nan, math.nan
    kernel = np.linalg.solve(gram, [1, t, t * t])
    return kernel @ moments.targets, math.sqrt(
        max(kernel @ _moment_matrix(moments.squares) @ kernel, 0.0)
    )


def _residual_rms(points_df: DataFrame, grid: np.ndarray, fits: np.ndarray) -> float:
    position = (
        (F.col("x") - float(grid[0])) / float(grid[-1] - grid[0]) * (len(grid) - 1)
    )
    step = F.least(position.cast("int"), F.lit(len(grid) - 2))
    curve = double_array(fits)
    residual = (
        F.col("y") - curve[step] - (position - step) * (curve[step + 1] - curve[step])
    )
    return points_df.agg(F.sqrt(F.avg(residual * residual))).first()[0]


def _spline_moments(
    points_df: DataFrame, intervals: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute B'B, B'y and y'y for points whose x is measured in knot intervals."""
    binned_df = points_df.selectExpr(
        "y", f"least(int(x), {intervals - 1}) AS knot", "x - knot AS t"
    )
    sum_exprs = (
        _power_sums_sql("1D", 7, "weights"),
        _power_sums_sql("y", 4, "targets"),
        "sum(y * y) AS squares",
    )
    gram = np.zeros((intervals + 3, intervals + 3))
    projection = np.zeros(intervals + 3)
    total_squares = 0.0
    for row in binned_df.groupBy("knot").agg(*map(F.expr, sum_exprs)).collect():
        active = slice(row.knot, row.knot + 4)
        gram[active, active] += (
            CUBIC_BSPLINE_COEFFICIENTS
            @ _moment_matrix(row.weights)
            @ CUBIC_BSPLINE_COEFFICIENTS.T
        )
        projection[active] += CUBIC_BSPLINE_COEFFICIENTS @ row.targets
        total_squares += row.squares
    return gram, projection, total_squares


def _spline_basis(positions: np.ndarray, intervals: int) -> np.ndarray:
    basis = np.zeros((len(positions), intervals + 3))
    for row, position in zip(basis, positions):
        knot = min(int(position), intervals - 1)
        row[knot : knot + 4] = CUBIC_BSPLINE_COEFFICIENTS @ (
            position - knot
        ) ** np.arange(4)
    return basis
