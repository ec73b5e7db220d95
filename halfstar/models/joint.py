"""Item, user and age effects that jointly minimise the penalised squared error.

The sequential fit attributes the bias of a movie's raters to the movie. Alternating between user and item updates
corrects this. Given the user effects, the item and age effects have a closed-form solution at the item level, so
each iteration costs just two passes over the distinct (user, item) pairs, which are not reshuffled.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.errors import ConvergenceError
from halfstar.functions.values import double_sql
from halfstar.models.bias import DEFAULT_PENALTY, BiasModel, fit_mean_model, term_of
from halfstar.operators.blocks import Blocks, joining_in_place
from halfstar.operators.lookup import Lookup
from halfstar.operators.relational import filter_finite_rows
from halfstar.runtime import run_concurrently, materialize, stash

logger = logging.getLogger(__name__)

# Abort the fit after this many consecutive iterations without a reduction in the convergence gap.
CONVERGENCE_PATIENCE = 10


@dataclass(frozen=True)
class JointFit:
    """Result of a joint fit. ``gap`` is the largest distance of any effect from its optimum given all the others."""

    model: BiasModel
    sweeps: int
    gap: float


def fit_jointly(
    ratings: DataFrame,
    ages: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    tolerance: float = 0.004,
    patience: int = CONVERGENCE_PATIENCE,
) -> JointFit:
    """Iterate until every effect is within ``tolerance`` of its conditional optimum. ``ages`` has (item_id, item_age).

    There is no iteration limit. Raises :class:`ConvergenceError` if the fit stalls, which rounding error can cause.
    """
    if penalty <= 0:
        raise ValueError("A joint fit needs a positive penalty")
    mean_model = fit_mean_model(ratings)
    pairs = stash(
        filter_finite_rows(ratings)
        .groupBy("user_id", "item_id")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"sum(rating - {double_sql(mean_model.mu)}) AS excess"),
        )
    )
    effects = _init_zero_effects(pairs, ages)
    items = effects["item_id"].table.select("item_id", "n_item", "item_age")
    blocks = Blocks(pairs, "user_id", "item_id", "n", "excess")

    best_gap, best_iteration = math.inf, 0
    for iteration in count(1):
        with joining_in_place(mean_model.spark):
            updated_effects = effects | _solve_item_effects(
                blocks, items, effects, penalty
            )
            model = BiasModel(
                mean_model.spark, mean_model.mu, mean_model.n, penalty, updated_effects
            )
            users = _solve_user_effects(blocks, model)
        gap, shift = _gap_and_shift(users, model.effects["item_age"].table)
        logger.info(
            "Joint fit, sweep %d: effects are within %.6f of their best values",
            iteration,
            gap,
        )
        if gap <= tolerance:
            return JointFit(model, iteration, gap)
        if gap < best_gap:
            best_gap, best_iteration = gap, iteration
        if iteration - best_iteration >= patience:
            raise ConvergenceError(iteration, gap)
        effects["user_id"] = effects["user_id"].with_values(
            users.withColumn("b_user", F.col("b_user") - shift)
        )


def _init_zero_effects(pairs: DataFrame, ages: DataFrame) -> dict[str, Lookup]:
    users = pairs.groupBy("user_id").agg(F.sum("n").alias("n_user"))
    items = (
        pairs.groupBy("item_id")
        .agg(F.sum("n").alias("n_item"))
        .join(ages, "item_id", "left")
    )
    users, items = run_concurrently(
        pairs.sparkSession, [partial(materialize, users), partial(materialize, items)]
    )
    counts = {
        "item_id": items,
        "user_id": users,
        "item_age": items.groupBy("item_age").agg(F.sum("n_item").alias("n_age")),
    }
    return {
        key: Lookup(table.withColumn(f"b_{term_of(key)}", F.lit(0.0)), key)
        for key, table in counts.items()
    }


def _solve_item_effects(
    pairs: Blocks, items: DataFrame, effects: dict[str, Lookup], penalty: float
) -> dict[str, Lookup]:
    """Solve for the optimal item and age effects with the user effects held fixed."""
    residual_sums = (
        pairs.join(effects["user_id"])
        .groupBy("item_id")
        .agg(F.expr("sum(excess - n * b_user) AS total"))
    )
    joined = items.join(
        residual_sums.withColumnRenamed("item_id", "item"), F.expr("item_id <=> item")
    )
    totals = materialize(joined.withColumn("weight", 1 / (F.col("n_item") + penalty)))
    age_effects = totals.groupBy("item_age").agg(
        F.sum("n_item").alias("n_age"),
        F.expr("sum(weight * total) / (sum(weight * n_item) + 1) AS b_age"),
    )
    age_lookup = effects["item_age"].with_values(materialize(age_effects))
    item_effects = age_lookup.join(totals, keys_of=items).withColumn(
        "b_item", F.expr("weight * (total - n_item * b_age)")
    )
    return {
        "item_id": effects["item_id"].with_values(item_effects),
        "item_age": age_lookup,
    }


def _solve_user_effects(pairs: Blocks, model: BiasModel) -> DataFrame:
    """Solve for the optimal user effects given the item and age effects, keeping the old values in ``previous``."""
    residuals = pairs.join(
        model.effects["item_id"], model.effects["item_age"]
    ).selectExpr(
        "user_id", "n", "excess - n * (b_item + b_age) AS total", "0D AS previous"
    )
    return stash(
        residuals.union(
            model.effects["user_id"].table.selectExpr("user_id", "0", "0", "b_user")
        )
        .groupBy("user_id")
        .agg(
            F.sum("n").alias("n_user"),
            (F.sum("total") / (F.sum("n") + model.penalty)).alias("b_user"),
            F.sum("previous").alias("previous"),
        )
    )


def _gap_and_shift(users: DataFrame, ages: DataFrame) -> tuple[float, float]:
    """Return the largest change in a user effect, and the optimal constant to shift from user effects to age effects.

    The shift leaves predictions unchanged, so alternating updates alone would converge to it very slowly.
    """
    effects = users.selectExpr("abs(b_user - previous) AS move", "b_user").union(
        ages.selectExpr("0D", "-b_age")
    )
    return tuple(effects.selectExpr("coalesce(max(move), 0)", "avg(b_user)").first())
