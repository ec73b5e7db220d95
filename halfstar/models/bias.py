"""Additive bias model: a rating is the global mean plus one effect per key.

Effects are fitted sequentially, once each, as ``sum(residual) / (n + penalty)`` over the residuals of the earlier
effects, so the penalty shrinks the effects of infrequent keys towards zero (Koren 2010).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.values import double_sql
from halfstar.models.block_sums import (
    merge_partial_sums,
    can_sum_in_blocks,
    sum_in_blocks,
)
from halfstar.operators.blocks import Blocks, joining_in_place
from halfstar.operators.lookup import (
    Lookup,
    join_lookups,
    select_with_salt_id,
    size_metrics,
)
from halfstar.operators.profile import global_mean
from halfstar.operators.relational import filter_finite_rows, union_with_label
from halfstar.runtime import (
    materialize,
    materialize_with_metrics,
    create_small_dataframe,
)
from halfstar.sources.published import PublishedTable

DEFAULT_PENALTY = 4.5
DEFAULT_KEYS = ("item_id", "user_id", "item_age")

# Term name for each key, used in column names and reports. Unlisted keys default to the key name.
TERM_BY_KEY = {
    "item_id": "item",
    "user_id": "user",
    "item_age": "age",
    "year_rated": "year",
}


def term_of(key: str) -> str:
    return TERM_BY_KEY.get(key, key)


@dataclass(frozen=True)
class BiasModel:
    """A fitted bias model. ``effects`` maps each key to a lookup table of (key, ``n_<term>``, ``b_<term>``).

    The item table also stores the item attributes that later effects are keyed on, such as ``item_age``, even
    for movies without ratings, so a (user_id, item_id) pair can be scored without the catalogue.
    """

    spark: SparkSession
    mu: float | None
    n: int
    penalty: float
    effects: dict[str, Lookup]

    def attach_effects(
        self, df: DataFrame, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Join ``n_<term>`` and ``b_<term>`` for each effect. Both are null for keys not seen in training.

        Item attributes stored in the model overwrite input columns of the same name. Streaming DataFrames require
        ``keys_of``; see :meth:`~halfstar.operators.lookup.Lookup.join`.
        """
        effect_cols = [
            name
            for key, effect in self.effects.items()
            for name in effect.table.columns
            if name != key
        ]
        return join_lookups(
            df.drop(*effect_cols), list(self.effects.values()), keys_of=keys_of
        )

    def prediction(
        self, keys: Sequence[str] | None = None, unseen_as_zero: bool = False
    ) -> Column:
        """Return an expression for the global mean plus the joined effects of ``keys`` (default: all keys).

        The result is null if any key was not seen in training, unless ``unseen_as_zero`` is set.
        """
        effect_cols = [
            f"b_{term_of(key)}" for key in (self.effects if keys is None else keys)
        ]
        terms = [
            f"coalesce({name}, 0)" if unseen_as_zero else name for name in effect_cols
        ]
        return F.expr(" + ".join([double_sql(self.mu), *terms]))

    def predict(
        self,
        df: DataFrame,
        unseen_as_zero: bool = False,
        keys_of: DataFrame | None = None,
    ) -> DataFrame:
        """Join the effects and add an unclipped ``prediction`` column."""
        return self.attach_effects(df, keys_of).withColumn(
            "prediction", self.prediction(unseen_as_zero=unseen_as_zero)
        )

    def residuals(
        self, ratings: DataFrame | Blocks, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Return the finite ratings with ``prediction`` and ``residual`` columns.

        Input from :func:`build_rating_blocks` keeps its partitioning.
        """
        if isinstance(ratings, Blocks):
            scored = ratings.join(*self.effects.values()).withColumn(
                "prediction", self.prediction()
            )
        else:
            scored = self.predict(filter_finite_rows(ratings), keys_of=keys_of)
        return scored.withColumn("residual", F.expr("rating - prediction"))

    def leftover_effects(
        self, residuals: DataFrame, keys: Sequence[str]
    ) -> dict[str, Lookup]:
        """Fit each key independently as the next effect, in a single pass over the same :meth:`residuals`."""
        totals = materialize(
            residuals.groupingSets([[key] for key in keys], *keys).agg(
                F.coalesce(*(F.when(F.grouping(key) == 0, key) for key in keys)).alias(
                    "_key"
                ),
                F.count("residual").alias("n"),
                F.sum("residual").alias("total"),
            )
        )
        return {
            key: _compute_regularised_effects(
                totals.filter(F.col("_key") == key), key, 0.0, self.penalty
            )
            for key in keys
        }

    def with_effects(self, effects: dict[str, Lookup]) -> BiasModel:
        return replace(self, effects=self.effects | effects)

    def terms(self) -> DataFrame:
        """Return all coefficients as (term, key_value, n, effect), with the global mean under the term 'mu'."""
        term_dfs = {
            "mu": create_small_dataframe(
                self.spark,
                [(None, self.n, self.mu)],
                "key_value bigint, n bigint, effect double",
            )
        }
        for key, effect in self.effects.items():
            term = term_of(key)
            term_dfs[term] = effect.table.selectExpr(
                f"{key} AS key_value", f"n_{term} AS n", f"b_{term} AS effect"
            )
        return union_with_label("term", term_dfs).filter("n IS NOT NULL")

    def save(self, table: PublishedTable, **metadata: Any) -> BiasModel:
        """Atomically publish the model as the table's next version and return the stored copy."""
        table.replace_parts(self.parts, **self.figures, **metadata)
        return self.load(table)

    @classmethod
    def load(cls, table: PublishedTable, version: int | None = None) -> BiasModel:
        """Load the given version of the model, or the latest by default."""
        return cls.from_parts(table.spark, *table.read_parts(version))

    @classmethod
    def from_parts(
        cls, spark: SparkSession, parts: dict[str, DataFrame], metadata: dict[str, Any]
    ) -> BiasModel:
        effects = {key: Lookup(parts[key], key) for key in metadata["keys"]}
        return cls(spark, metadata["mu"], metadata["n"], metadata["penalty"], effects)

    @property
    def parts(self) -> dict[str, DataFrame]:
        return {key: effect.table for key, effect in self.effects.items()}

    @property
    def figures(self) -> dict[str, Any]:
        return {
            "mu": self.mu,
            "n": self.n,
            "penalty": self.penalty,
            "keys": list(self.effects),
        }


def fit_mean_model(ratings: DataFrame) -> BiasModel:
    """Fit a baseline model with no effects, which predicts the global mean for every row."""
    n, mu = global_mean(ratings).first()
    return BiasModel(ratings.sparkSession, mu, n, 0.0, {})


def build_rating_blocks(ratings: DataFrame, *keys: str) -> Blocks:
    """Partition the finite ratings and their ``keys`` into blocks by the first key, for reuse during and after a fit."""
    return Blocks(
        select_with_salt_id(filter_finite_rows(ratings), *keys, "rating"),
        *keys,
        "rating",
    )


def fit_bias_model(
    ratings: DataFrame,
    items: DataFrame | None = None,
    keys: Sequence[str] = DEFAULT_KEYS,
    penalty: float = DEFAULT_PENALTY,
    blocks: Blocks | None = None,
    leftovers: Sequence[str] = (),
) -> BiasModel:
    """Fit the effects of ``keys`` sequentially on the finite ratings. Null is treated as a regular key value.

    ``items`` has one row per item_id and supplies the key columns missing from the ratings. It is joined to the item
    effects rather than the ratings, which avoids a join on the largest table. Pass ``blocks`` to reuse the result of
    :func:`build_rating_blocks` for the same ratings. Each key in ``leftovers`` is fitted independently as
    the next effect after all ``keys``, as in :meth:`BiasModel.leftover_effects`.
    """
    if penalty < 0:
        raise ValueError(f"The penalty cannot be negative: {penalty}")
    if leftovers and not keys:
        raise ValueError("Leftover effects need at least one key before them")
    if not keys:
        return fit_mean_model(ratings)
    if items is not None and keys[0] != "item_id":
        raise ValueError(
            "Item attributes reach the ratings through the item effect, so item_id must be the first key"
        )
    item_attributes = (
        [] if items is None else [name for name in items.columns if name != "item_id"]
    )
    all_keys = [*keys, *leftovers]
    rating_keys = [key for key in all_keys if key not in item_attributes]
    valid_ratings = select_with_salt_id(
        filter_finite_rows(ratings), *rating_keys, "rating"
    )
    allow_single_pass = blocks is None and len(keys) > 1 and keys[1] in rating_keys
    blocks = blocks or build_rating_blocks(
        ratings, *reversed(rating_keys[:2]), *rating_keys[2:]
    )

    residuals, effects, n, mu, block_sums = valid_ratings, {}, 0, None, None
    with joining_in_place(ratings.sparkSession):
        for key in keys:
            if block_sums:
                totals = _compute_residual_totals(block_sums, effects, key)
            else:
                if effects:
                    residual_sql = " - ".join(
                        [
                            "rating",
                            *(f"b_{term_of(fitted_key)}" for fitted_key in effects),
                        ]
                    )
                    residuals = blocks.join(*effects.values()).selectExpr(
                        key, f"{residual_sql} AS rating"
                    )
                totals = residuals.groupBy(key).agg(
                    F.count("*").alias("n"), F.sum("rating").alias("total")
                )
            attribute_cols = item_attributes if key == "item_id" else []
            totals = totals.join(items, key, "full") if attribute_cols else totals
            global_aggs = F.expr("coalesce(sum(n), 0) AS n"), F.expr(
                "sum(total) / sum(n) AS mu"
            )
            totals, metrics = materialize_with_metrics(
                totals, *global_aggs, *size_metrics(totals)
            )
            if not effects:
                n, mu = metrics.n, metrics.mu
            effects[key] = _compute_regularised_effects(
                totals, key, mu, penalty, attribute_cols
            ).sized(metrics)
            if allow_single_pass and key == keys[0] and not effects[key].is_small:
                first_effect = effects[key].table.filter(
                    f"n_{term_of(key)} IS NOT NULL"
                )
                first_effect = first_effect.selectExpr(
                    key,
                    f"b_{term_of(key)} AS b",
                    *(name for name in attribute_cols if name in all_keys),
                )
                if can_sum_in_blocks(blocks, first_effect, all_keys):
                    block_sums = sum_in_blocks(
                        blocks, first_effect, all_keys, mu, penalty
                    )

        model = BiasModel(ratings.sparkSession, mu, n, penalty, effects)
        if leftovers and not block_sums:
            return model.with_effects(
                model.leftover_effects(model.residuals(blocks), leftovers)
            )
        return model.with_effects(
            {
                key: _compute_regularised_effects(
                    materialize(_compute_residual_totals(block_sums, effects, key)),
                    key,
                    mu,
                    penalty,
                )
                for key in leftovers
            }
        )


def _compute_residual_totals(
    block_sums: tuple[DataFrame, DataFrame], effects: dict[str, Lookup], key: str
) -> DataFrame:
    """Compute ``n`` and the ``total`` net of ``effects`` per ``key``, from the output of :func:`sum_in_blocks`."""
    second_key_sums, later_key_sums = block_sums
    if len(effects) == 1:
        return second_key_sums
    later_keys = list(effects)[2:]
    residual_sql = " - ".join(
        ["total", *(f"n * b_{term_of(fitted_key)}" for fitted_key in later_keys)]
    )
    return merge_partial_sums(
        join_lookups(
            later_key_sums, [effects[fitted_key] for fitted_key in later_keys]
        ).withColumn("total", F.expr(residual_sql)),
        key,
    )


def _compute_regularised_effects(
    totals: DataFrame,
    key: str,
    mu: float | None,
    penalty: float,
    attribute_cols: Sequence[str] = (),
) -> Lookup:
    term = term_of(key)
    effect_sql = f"try_divide(total - n * {double_sql(mu)}, n + {double_sql(penalty)})"
    return Lookup(
        totals.selectExpr(
            key, f"n AS n_{term}", f"{effect_sql} AS b_{term}", *attribute_cols
        ),
        key,
    )
