"""Tune the regularisation penalty on a holdout set or by cross-validation."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.models.grid import Folds, Penalties, score_grid
from halfstar.operators.relational import filter_finite_rows
from halfstar.runtime import materialize, stash

PENALTY_GRID = tuple(step / 4 for step in range(41))
# Errors equal to this many decimals are treated as ties; further digits depend on floating-point summation order.
ERROR_DECIMALS = 13


def sweep_penalty(
    train: DataFrame,
    test: DataFrame,
    ages: DataFrame,
    penalties: Iterable[float] = PENALTY_GRID,
) -> DataFrame:
    """Return the tuning curve for a single shared penalty, as (penalty, rmse, n_scored, is_best)."""
    scores = score_grid(train, test, ages, map(Penalties.shared, penalties))
    curve = scores.selectExpr("item_penalty AS penalty", "rmse", "n_scored")
    return curve.withColumn(
        "is_best",
        F.col("penalty").isin(
            [row.penalty for row in select_best_penalty(curve).collect()]
        ),
    )


def select_best_penalty(curve: DataFrame) -> DataFrame:
    """Return the row with the lowest RMSE, or no rows if nothing was scored. Ties go to the smallest penalty."""
    return (
        curve.filter("rmse IS NOT NULL")
        .orderBy(F.round("rmse", ERROR_DECIMALS), "penalty")
        .limit(1)
    )


def refine_penalty(
    train: DataFrame,
    test: DataFrame,
    ages: DataFrame,
    penalties: Sequence[float] = PENALTY_GRID,
    n_steps: int = 10,
) -> DataFrame:
    """Return the best (penalty, rmse, n_scored) from a coarse-to-fine grid search.

    The second sweep uses a grid ``n_steps`` times finer around each local minimum of the first.
    """
    coarse = sweep_penalty(train, test, ages, penalties).filter("rmse IS NOT NULL")
    curve = sorted(coarse.select("penalty", "rmse").collect())
    errors = [
        math.inf,
        *(round(point.rmse, ERROR_DECIMALS) for point in curve),
        math.inf,
    ]
    local_minima = {
        index
        for index in range(len(curve))
        if errors[index] > errors[index + 1] <= errors[index + 2]
    }
    fine_grid = [
        round(low.penalty + (high.penalty - low.penalty) * step / n_steps, 12)
        for index, (low, high) in enumerate(zip(curve, curve[1:]))
        if local_minima & {index, index + 1}
        for step in range(1, n_steps)
    ]
    return select_best_penalty(
        coarse.union(sweep_penalty(train, test, ages, fine_grid))
    ).drop("is_best")


def cross_validate_penalty(
    ratings: DataFrame,
    ages: DataFrame,
    penalties: Iterable[float] = PENALTY_GRID,
    n_folds: int = 5,
    id_column: str = "rating_id",
    seed: int = 1,
) -> DataFrame:
    """Run k-fold cross-validation for each penalty and return (penalty, mean_rmse, sd_rmse, n_scored)."""
    fold_sql = f"int(bigint(conv(left(md5(concat('{seed}:', {id_column})), 8), 16, 10)) % {n_folds}) AS fold"
    df = stash(
        filter_finite_rows(ratings).selectExpr(
            id_column, "user_id", "item_id", "rating", fold_sql
        ),
        "fold",
    )
    folds = Folds("fold", range(n_folds), trains="!=")
    scores = score_grid(
        df, df, materialize(ages), map(Penalties.shared, penalties), folds
    )
    return scores.groupBy(F.col("item_penalty").alias("penalty")).agg(
        F.avg("rmse").alias("mean_rmse"),
        F.stddev_samp("rmse").alias("sd_rmse"),
        F.sum("n_scored").alias("n_scored"),
    )
