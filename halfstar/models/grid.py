"""Fitting and scoring the item, user and age model for many penalties and folds at once.

A refit per setting would repeat every join and shuffle. Here each key carries an array with one slot per setting,
so a whole grid costs the shuffles of a single fit. Training rows stay in blocks by user, so a user's array is summed
in one place. All that a block is sent of an item is its count and sum, from which every penalty's item effect follows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import batched, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from halfstar.functions.values import double_array, double_sql, is_one_of, long_array
from halfstar.operators.blocks import BLOCK_ROWS, Blocks, joining_in_place
from halfstar.operators.lookup import Lookup, select_with_salt_id
from halfstar.operators.relational import filter_finite_rows
from halfstar.runtime import run_concurrently, materialize, create_small_dataframe

# Wider aggregates than this fall out of whole-stage code generation.
SETTINGS_PER_PASS = 64

SCORE_SCHEMA = """
    fold int, item_penalty double, user_penalty double, age_penalty double,
    rmse double, n_scored bigint, n_total bigint, n_train bigint
"""


class Penalties(NamedTuple):
    item: float
    user: float
    age: float

    @classmethod
    def shared(cls, penalty: float) -> Penalties:
        return cls(penalty, penalty, penalty)


@dataclass(frozen=True)
class Folds:
    """Fold ``v`` is scored on the rows whose ``column`` is ``v``, and fitted on those where ``column <trains> v``."""

    column: str
    values: Sequence[int]
    trains: str


SINGLE_FOLD = Folds(column="0", values=[0], trains="=")


def score_grid(
    train: DataFrame,
    test: DataFrame,
    ages: DataFrame,
    grid: Iterable[Penalties],
    folds: Folds = SINGLE_FOLD,
) -> DataFrame:
    """One row of :data:`SCORE_SCHEMA` per fold and setting. ``ages`` has (item_id, item_age), once per item."""
    train, test = (
        select_with_salt_id(
            filter_finite_rows(rows).withColumn("fold", F.expr(folds.column)),
            "user_id",
            "item_id",
            "rating",
            "fold",
        )
        for rows in (train, test)
    )
    blocks = Blocks(train, "user_id", "item_id", "rating", "fold")
    passes = [
        _GridPass(train, blocks, test, ages, settings, replace(folds, values=values))
        for settings in batched(grid, SETTINGS_PER_PASS)
        for values in batched(
            folds.values, max(1, SETTINGS_PER_PASS // (len(settings) + 1))
        )
    ]
    with joining_in_place(train.sparkSession):
        # Large passes take turns, so that only one of them has shuffle files on disk.
        if len(passes) > 1 and blocks.n_rows > BLOCK_ROWS:
            scores = [grid_pass.run() for grid_pass in passes]
        else:
            scores = run_concurrently(
                train.sparkSession, [grid_pass.run for grid_pass in passes]
            )
    return create_small_dataframe(
        train.sparkSession, (score for part in scores for score in part), SCORE_SCHEMA
    )


def _build_sql_array(name: str, entries: Iterable[str]) -> Column:
    """A named array of SQL expressions. Hundreds of terms are parsed far faster than they are built as Columns."""
    return F.expr(f"array({', '.join(entries)}) AS {name}")


class _GridPass:
    """One fit and one scoring pass for a few folds and settings.

    Arrays are laid out by fold, then by setting, and hold null where a fold's fit did not see the key. Settings
    that differ only in their age penalty share their user effects, so those are kept per ``pair`` of item and user
    penalty. A fold's position is called ``f``.
    """

    def __init__(
        self,
        train: DataFrame,
        blocks: Blocks,
        test: DataFrame,
        ages: DataFrame,
        grid: Sequence[Penalties],
        folds: Folds,
    ):
        self.blocks = blocks
        self.test = test
        self.ages = ages
        self.grid = grid
        self.folds = folds
        self.positions = range(len(folds.values))
        self.pairs = list(
            dict.fromkeys((setting.item, setting.user) for setting in grid)
        )
        self.train = self._training(train)

    def run(self) -> list[tuple]:
        items, sizes, means = self._fit_items()
        users = self._fit_users(self._training(self.blocks.join(items)), means)
        ages = self._fit_ages(self._training(self.blocks.join(items, users)), items)
        scored = {row.fold: row for row in self._score(items, users, ages, means)}

        results = []
        for fold, n_train in zip(self.folds.values, sizes):
            row = scored.get(fold, Row(n_scored=0, n_total=0))
            for k, setting in enumerate(self.grid):
                rmse = (
                    math.sqrt(row.squares[k] / row.n_scored) if row.n_scored else None
                )
                results.append(
                    (
                        fold,
                        *map(float, setting),
                        rmse,
                        row.n_scored,
                        row.n_total,
                        n_train or 0,
                    )
                )
        return results

    def _training(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self._trains(0)) if len(self.positions) == 1 else rows

    def _trains(self, f: int) -> str:
        return f"fold {self.folds.trains} {self.folds.values[f]}"

    def _sum(self, f: int, value: str) -> str:
        """SQL for a sum over a fold's training rows."""
        return (
            f"sum({value})"
            if len(self.positions) == 1
            else f"sum(IF({self._trains(f)}, {value}, NULL))"
        )

    def _user_slot(self, f: int | str, setting: Penalties) -> str:
        return f"{f} * {len(self.pairs)} + {self.pairs.index((setting.item, setting.user))}"

    @staticmethod
    def _item_effect(f: int, penalty: float) -> str:
        return f"item_excess[{f}] / (item_n[{f}] + {double_sql(penalty)})"

    def _fit_items(self) -> tuple[Lookup, list[int | None], list[float | None]]:
        """Each item's count and its sum in excess of the mean; then the size and mean of each fold's training set."""
        totals = self.train.groupBy("item_id").agg(
            _build_sql_array("item_n", (self._sum(f, "1") for f in self.positions)),
            _build_sql_array("total", (self._sum(f, "rating") for f in self.positions)),
        )
        totals = materialize(totals.join(self.ages, "item_id", "left"))
        sizes, means = totals.agg(
            _build_sql_array("sizes", (f"sum(item_n[{f}])" for f in self.positions)),
            _build_sql_array(
                "means", (f"sum(total[{f}]) / sum(item_n[{f}])" for f in self.positions)
            ),
        ).first()
        excess = _build_sql_array(
            "item_excess",
            (
                f"total[{f}] - item_n[{f}] * {double_sql(means[f])}"
                for f in self.positions
            ),
        )
        return (
            Lookup(totals.select("item_id", "item_age", "item_n", excess), "item_id"),
            sizes,
            means,
        )

    def _fit_users(self, rows: DataFrame, means: list[float | None]) -> Lookup:
        effects = []
        for f, (item_penalty, user_penalty) in product(self.positions, self.pairs):
            n = self._sum(f, "1")
            total = self._sum(f, f"rating - {self._item_effect(f, item_penalty)}")
            effects.append(
                f"({total} - {n} * {double_sql(means[f])}) / ({n} + {double_sql(user_penalty)})"
            )
        return Lookup.of(
            rows.groupBy("user_id").agg(_build_sql_array("b_user", effects)), "user_id"
        )

    def _fit_ages(self, rows: DataFrame, items: Lookup) -> Lookup:
        """An item has one age, so only the user effects have to be summed over ratings; the rest comes from items."""
        user_sums, item_sums = [], []
        for slot, (f, (item_penalty, _)) in enumerate(
            product(self.positions, self.pairs)
        ):
            user_sums.append(self._sum(f, f"b_user[{slot}]"))
            # What shrinking leaves of an item's excess is its effect times the penalty.
            item_sums.append(
                f"sum({self._item_effect(f, item_penalty)}) * {double_sql(item_penalty)}"
            )
        by_users = rows.groupBy("item_age").agg(
            _build_sql_array("explained", user_sums)
        )
        by_items = items.table.groupBy(F.col("item_age").alias("age")).agg(
            _build_sql_array("n", (f"sum(item_n[{f}])" for f in self.positions)),
            _build_sql_array("unexplained", item_sums),
        )

        effects = []
        for f, setting in product(self.positions, self.grid):
            slot = self._user_slot(f, setting)
            effects.append(
                f"(unexplained[{slot}] - explained[{slot}]) / (n[{f}] + {double_sql(setting.age)})"
            )
        joined = by_users.join(by_items, F.expr("item_age <=> age"))
        return Lookup.of(
            joined.select("item_age", _build_sql_array("b_age", effects)), "item_age"
        )

    def _score(
        self, items: Lookup, users: Lookup, ages: Lookup, means: list[float | None]
    ) -> list[Row]:
        """Per fold with test rows: each setting's sum of squared errors, n_scored and n_total."""
        values = self.folds.values
        position = (
            F.lit(0)
            if len(values) == 1
            else F.array_position(long_array(values), F.col("fold")) - 1
        )
        test = self.test.filter(is_one_of("fold", values)).withColumn(
            "f", position.cast("int")
        )
        rows = (
            items.join(test)
            .withColumn("centred", F.col("rating") - double_array(means)[F.col("f")])
            .selectExpr(
                "fold",
                "f",
                "user_id",
                "item_age",
                "centred",
                "item_excess[f] AS excess",
                "item_n[f] AS n",
            )
        )
        errors = [
            f"centred - excess / (n + {double_sql(setting.item)})"
            f" - b_user[{self._user_slot('f', setting)}] - b_age[f * {len(self.grid)} + {k}]"
            for k, setting in enumerate(self.grid)
        ]
        return (
            ages.join(users.join(rows, keys_of=test), keys_of=rows)
            .groupBy("fold")
            .agg(
                _build_sql_array(
                    "squares", (f"sum(pow({error}, 2))" for error in errors)
                ),
                F.expr(f"count({errors[0]}) AS n_scored"),
                F.expr("count(*) AS n_total"),
            )
            .collect()
        )
