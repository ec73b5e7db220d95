"""Latent factor model: alternating least squares (ALS) on the residuals of the item and user effects.

Each half-step needs only the normal equations of each user or item, which are sums over its ratings. These are a plain
aggregation, so hot keys are reduced before the shuffle and ids may be of any size. Ratings are partitioned into blocks
by the side being solved, so only the other side's vectors are shuffled in and only one set of sums per key is output.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.values import clip_to_rating_scale
from halfstar.models.bias import (
    DEFAULT_PENALTY,
    BiasModel,
    fit_bias_model,
    build_rating_blocks,
    term_of,
)
from halfstar.operators.blocks import Blocks, joining_in_place
from halfstar.operators.lookup import Lookup
from halfstar.operators.pairs import pair_means
from halfstar.runtime import run_concurrently, stash
from halfstar.sources.published import PublishedTable

FACTOR_KEYS = ("item_id", "user_id")


@dataclass(frozen=True)
class FactorModel:
    """A bias model whose item and user tables also hold the latent vectors ``item_factors`` and ``user_factors``.

    ``item_pairs`` counts the distinct users per item, and ``user_pairs`` the distinct items per user.
    """

    bias: BiasModel

    @property
    def items(self) -> DataFrame:
        return self.bias.effects["item_id"].table

    @property
    def users(self) -> DataFrame:
        return self.bias.effects["user_id"].table

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` clipped to the rating scale. Missing effects and factors are treated as zero."""
        products = "zip_with(user_factors, item_factors, (user, item) -> user * item)"
        dot_product = F.expr(
            f"coalesce(aggregate({products}, 0D, (total, x) -> total + x), 0)"
        )
        prediction = clip_to_rating_scale(
            self.bias.prediction(unseen_as_zero=True) + dot_product
        )
        return self.bias.attach_effects(df).select(
            *df.columns, prediction.alias("prediction")
        )

    def save(self, table: PublishedTable) -> FactorModel:
        """Publish the model and return the stored copy."""
        return FactorModel(self.bias.save(table))

    @classmethod
    def load(cls, table: PublishedTable) -> FactorModel:
        return cls(BiasModel.load(table))


def fit_factor_model(
    ratings: DataFrame,
    rank: int = 8,
    regularisation: float = 0.1,
    iterations: int = 6,
    penalty: float = DEFAULT_PENALTY,
    seed: int = 1,
) -> FactorModel:
    """Fit a factor model on the finite ratings, averaging repeated ratings of the same (user, item) pair.

    Each vector's regularisation scales with its pair count (Zhou, Wilkinson, Schreiber and Pan 2008). Like the effects,
    the final vectors are shrunk by ``n / (n + penalty)``, so that rarely rated movies do not top the recommendations.
    """
    rating_blocks = build_rating_blocks(ratings, *reversed(FACTOR_KEYS))
    bias = fit_bias_model(
        ratings, keys=FACTOR_KEYS, penalty=penalty, blocks=rating_blocks
    )
    with joining_in_place(ratings.sparkSession):
        pairs = stash(
            pair_means(
                bias.residuals(rating_blocks).selectExpr(
                    *FACTOR_KEYS, "residual AS rating"
                )
            )
        )

    signs = (f"(xxhash64(item_id, {seed}, {k}) & 1) * 2 - 1" for k in range(rank))
    initial_vector_sql = (
        f"array({', '.join(f'({sign}) / {math.sqrt(rank)}D' for sign in signs)})"
    )
    user_blocks = Blocks(pairs, "user_id", "item_id", "rating")
    item_blocks = Blocks(pairs, "item_id", "user_id", "rating")
    vectors = {}
    with joining_in_place(ratings.sparkSession):
        for key, fixed_key, blocks in [
            ("user_id", "item_id", user_blocks),
            ("item_id", "user_id", item_blocks),
        ] * iterations:
            if vectors:
                rows = blocks.join(vectors[fixed_key])
            else:
                rows = (
                    pairs if bias.effects[key].is_small else blocks.rows
                ).withColumn("vector", F.expr(initial_vector_sql))
            updated_vectors = stash(_least_squares(rows, key, rank, regularisation))
            vectors[key] = (
                vectors[key].with_values(updated_vectors)
                if key in vectors
                else Lookup(updated_vectors, key)
            )

    join_tasks = [
        partial(_join_factors, bias.effects[key], vectors[key].table, rank, penalty)
        for key in FACTOR_KEYS
    ]
    return FactorModel(
        bias.with_effects(
            dict(zip(FACTOR_KEYS, run_concurrently(ratings.sparkSession, join_tasks)))
        )
    )


def _least_squares(
    rows: DataFrame, key: str, rank: int, regularisation: float
) -> DataFrame:
    """Solve a ridge regression of ratings on the rows' vectors per key, returning ``n_pairs`` and ``vector``."""
    upper_indices = np.triu_indices(rank)
    products = [f"vector[{i}] * rating" for i in range(rank)] + [
        f"vector[{i}] * vector[{j}]" for i, j in zip(*upper_indices)
    ]

    @F.arrow_udf("array<double>")
    def solve(moments: pa.Array) -> pa.Array:
        means = moments.flatten().to_numpy().reshape(-1, len(products))
        gram_matrices = np.empty((len(means), rank, rank))
        gram_matrices[:, *upper_indices] = gram_matrices[:, *upper_indices[::-1]] = (
            means[:, rank:]
        )
        solutions = np.linalg.solve(
            gram_matrices + regularisation * np.eye(rank), means[:, :rank, None]
        )
        return pa.ListArray.from_arrays(
            rank * np.arange(len(means) + 1), solutions.ravel()
        )

    moments = F.expr(
        f"array({', '.join(f'sum({product}) / count(*)' for product in products)})"
    )
    return rows.groupBy(key).agg(
        F.count("*").alias("n_pairs"), solve(moments).alias("vector")
    )


def _join_factors(
    effects: Lookup, vectors: DataFrame, rank: int, penalty: float
) -> Lookup:
    """Join each key's shrunken vector to the effect table, using a zero vector for keys without pairs."""
    (key,), term = effects.keys, term_of(*effects.keys)
    shrinkage_factor = F.col("n_pairs") / (F.col("n_pairs") + penalty)
    factors = F.coalesce(
        F.transform("vector", lambda x: x * shrinkage_factor),
        F.array_repeat(F.lit(0.0), rank),
    )
    factor_cols = factors.alias(f"{term}_factors"), F.expr(
        f"coalesce(n_pairs, 0) AS {term}_pairs"
    )
    return Lookup.of(
        effects.table.join(vectors, key, "left").select(
            *effects.table.columns, *factor_cols
        ),
        key,
    )
