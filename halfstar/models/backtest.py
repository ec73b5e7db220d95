"""Expanding-window backtest: score each period with the item, user and age model fitted on all earlier periods.

The model is updated incrementally instead of being refitted. An effect is linear in the global mean,
``level - weight * mean``, and its level and weight change only in periods where its key is rated or where an upstream
effect of one of its ratings changes. Each key's values are prefix sums over these *deltas*. The cost therefore scales
with the changes in each period, so the many sparse periods caused by bad timestamps are cheap, and the query plan is
independent of the number of periods.

Ratings are shuffled once, into blocks partitioned by user. Each key's deltas are joined to these blocks as a single row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.models.bias import build_rating_blocks
from halfstar.operators.blocks import joining_in_place
from halfstar.operators.lookup import Lookup
from halfstar.operators.relational import filter_finite_rows
from halfstar.runtime import stash


def backtest(
    ratings: DataFrame, ages: DataFrame, period: str, penalty: float
) -> DataFrame:
    """Score each period after the first with a model fitted on all earlier periods.

    Returns (period, n_train, n_total, n_scored, rmse).
    """
    valid_ratings = filter_finite_rows(ratings).filter(F.isnotnull(period))
    blocks = build_rating_blocks(valid_ratings, "user_id", "item_id", period)
    with joining_in_place(ratings.sparkSession):
        age_lookup = Lookup.of(ages, "item_id")
        item_totals = stash(
            valid_ratings.groupBy("item_id", period).agg(
                F.expr("count(*) AS n"), F.expr("sum(rating) AS total")
            )
        )
        item_stats = stash(age_lookup.join(item_totals))

        def join_blocks(*lookups: Lookup) -> DataFrame:
            return blocks.join(*lookups).selectExpr("*", "1L AS n", "rating AS total")

        def join_with_ages(delta_lookup: Lookup) -> DataFrame:
            return (
                delta_lookup.join(item_stats)
                if delta_lookup.keys == ("item_id",)
                else join_blocks(age_lookup, delta_lookup)
            )

        item_deltas = stash(
            compute_effect_deltas(item_stats, "item_id", period, penalty, {})
        )
        user_deltas = stash(
            compute_effect_deltas(
                join_blocks(),
                "user_id",
                period,
                penalty,
                {"item_id": item_deltas},
                join_blocks,
            )
        )
        age_deltas = compute_effect_deltas(
            item_stats,
            "item_age",
            period,
            penalty,
            {"item_id": item_deltas, "user_id": user_deltas},
            join_with_ages,
        )
        means = Lookup.of(_compute_prior_period_means(item_stats, period), period)

        def get_prior_effects(deltas: DataFrame, key: str) -> Lookup:
            """Look up each key's effect before a period. Every rated period has a delta row with the old values."""
            effect_expr = f"old_level - old_weight * mean AS b_{key}"
            return Lookup.of(
                means.join(deltas.filter("is_rated")).selectExpr(
                    key, period, effect_expr
                ),
                key,
                period,
            )

        enriched = means.join(
            blocks.join(
                age_lookup,
                get_prior_effects(item_deltas, "item_id"),
                get_prior_effects(user_deltas, "user_id"),
            ),
            keys_of=valid_ratings,
        )
        residuals = enriched.selectExpr(
            "item_age",
            period,
            "n_train",
            "rating - mean - b_item_id - b_user_id AS rest",
        )
        moments = (
            "count(*) AS n_total",
            "count(rest) AS n",
            "avg(rest) AS rest",
            "var_pop(rest) AS variance",
        )
        residual_stats = stash(
            residuals.filter("n_train > 0")
            .groupBy("item_age", period, "n_train")
            .agg(*map(F.expr, moments))
        )
        scored = get_prior_effects(stash(age_deltas), "item_age").join(residual_stats)

    errors = scored.withColumn(
        "squares", F.expr("n * (variance + pow(rest - b_item_age, 2))")
    )
    n_scored = "sum(IF(squares IS NULL, 0, n))"
    return errors.groupBy(period, "n_train").agg(
        F.expr("sum(n_total) AS n_total"),
        F.expr(f"{n_scored} AS n_scored"),
        F.expr(f"sqrt(try_divide(sum(squares), {n_scored})) AS rmse"),
    )


def compute_effect_deltas(
    rating_stats: DataFrame,
    key: str,
    period: str,
    penalty: float,
    upstream_deltas: dict[str, DataFrame],
    join_stats: Callable[[Lookup], DataFrame] | None = None,
) -> DataFrame:
    """Compute ``old_level``, ``old_weight``, ``level_step`` and ``weight_step`` per key and period with a change.

    ``rating_stats`` has all key columns, the period, and the rating count ``n`` and sum ``total``. ``upstream_deltas``
    holds the deltas of the effects that are fitted first. The old values are null in a key's first period, and
    ``is_rated`` flags the periods in which the key has ratings. ``join_stats`` optionally provides a cheaper way to
    join a lookup table to ``rating_stats``.
    """
    changes = rating_stats.selectExpr(
        key, period, "n", "total AS level", "double(n) AS weight"
    )
    for upstream_key, deltas in upstream_deltas.items():
        packed = deltas.groupBy(upstream_key).agg(
            F.expr(f"collect_list(struct({period}, level_step, weight_step)) AS run")
        )
        delta_lookup = Lookup.of(
            packed.selectExpr(
                upstream_key, f"run.{period} AS at", "run.level_step", "run.weight_step"
            ),
            upstream_key,
        )
        joined = (
            join_stats(delta_lookup) if join_stats else delta_lookup.join(rating_stats)
        )
        exploded = joined.selectExpr(
            key,
            period,
            "n",
            "level_step",
            "weight_step",
            "posexplode(at) AS (step, moved_in)",
        )
        # Subtract upstream deltas: earlier ones apply in the row's own period, later ones in the period they occur.
        adjustment_exprs = (
            f"greatest({period}, moved_in)",
            "0L",
            "-n * level_step[step]",
            "-n * weight_step[step]",
        )
        changes = changes.union(exploded.selectExpr(key, *adjustment_exprs))

    key_window = Window.partitionBy(key).orderBy(period)
    per_period = changes.groupBy(key, period).agg(
        *(F.sum(name).alias(name) for name in ("n", "level", "weight"))
    )

    def regularised_mean(name: str) -> Column:
        return F.sum(name).over(key_window) / (F.sum("n").over(key_window) + penalty)

    return (
        per_period.withColumns(
            {name: regularised_mean(name) for name in ("level", "weight")}
        )
        .selectExpr(key, period, "n > 0 AS is_rated", "level", "weight")
        .withColumns(
            {
                f"old_{name}": F.lag(name).over(key_window)
                for name in ("level", "weight")
            }
        )
        .withColumns(
            {
                f"{name}_step": F.expr(f"{name} - coalesce(old_{name}, 0)")
                for name in ("level", "weight")
            }
        )
        .drop("level", "weight")
    )


def _compute_prior_period_means(rating_stats: DataFrame, period: str) -> DataFrame:
    """Compute the count and mean of the ratings before each period. The global window has only one row per period."""
    prior_window = Window.orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    n_train, total = (F.sum(F.sum(name)).over(prior_window) for name in ("n", "total"))
    return rating_stats.groupBy(period).agg(
        n_train.alias("n_train"), (total / n_train).alias("mean")
    )
