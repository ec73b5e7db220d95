"""Exact top-N recommendations from the factor model, without scoring every user-item pair.

Items are ranked by their expected score for a typical user and split into blocks. All users are scored against the
first block. The remaining blocks form bands of doubling size, and a band is pruned for a user unless its maximum base
score and maximum vector norm together could beat the user's N-th best score (Teflioudi, Gemulla and Mykytiuk 2015).
Scoring runs on the executors; only a few statistics per band are collected. Block size grows with the band, so that
each user is replicated to few blocks, and each block returns only the items that could enter the top N.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.values import clip_to_rating_scale, double_sql
from halfstar.models.factors import FactorModel
from halfstar.operators.lookup import Lookup
from halfstar.operators.ranking import top_per_group, with_global_rank
from halfstar.runtime import shuffle_cleanup, get_shuffle_partitions, stash

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Weight of the log of an item's user count, in stars. Users mostly go on to like popular movies, so ranking by
# predicted rating alone has a low hit rate. Tuned on the most recent 10% of a rating history.
POPULARITY_WEIGHT = 1.5
# Weight of the user-item dot product. At 1, popularity dominates and nearly all users get the same few movies.
# On the same ratings, this value more than doubled catalogue coverage without a loss in NDCG.
INTERACTION_WEIGHT = 4.0
# Approximate norm of a typical user factor vector. Results are exact for any value; a realistic one prunes best.
TYPICAL_INTERACTION = 0.5
BLOCK_ITEMS = 1 << 10
# Maximum block size as a multiple of the first block's size. Must be a power of two.
MAX_BLOCK_GROWTH = 32
USERS_PER_TILE = 1 << 12
SCORES_PER_SLICE = 1 << 20

_CANDIDATE_SCHEMA = (
    "user_id bigint, item_id bigint, score double, effects double, taste double"
)


def top_unseen_by_factors(
    model: FactorModel,
    movies: DataFrame,
    seen: DataFrame,
    top: int = 10,
    popularity_weight: float = POPULARITY_WEIGHT,
    taste_weight: float = INTERACTION_WEIGHT,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return each fitted user's top fitted ``movies`` not in ``seen``, as (user_id, place, item_id, prediction).

    Items are ranked by ``b_item + taste_weight * (user . item) + popularity_weight * ln(1 + item user count)``.
    The weights affect only the ranking, not the ``prediction``.
    """
    if taste_weight <= 0:
        raise ValueError(f"taste_weight must be positive, not {taste_weight}")
    base_score_sql = (
        f"b_item + {double_sql(popularity_weight)} * log1p(item_pairs) AS appeal"
    )
    weighted = model.items.withColumn(
        "item_factors", F.transform("item_factors", lambda x: x * taste_weight)
    )
    eligible = weighted.join(movies.select("item_id"), "item_id", "left_semi")
    expected_score = F.col("appeal") + TYPICAL_INTERACTION * F.col("length")
    ranked, _ = with_global_rank(
        _select_factors(eligible, "item", base_score_sql),
        [expected_score.desc(), "item_id"],
    )
    items = ranked.withColumn("block", _block_id(f"(rank DIV {block_items})"))
    users = _select_factors(model.users.filter("user_id IS NOT NULL"), "user")
    seen = seen.select("user_id", "item_id")

    with shuffle_cleanup(users.sparkSession):
        all_users = users.selectExpr("*", "0L AS block", "double(NULL) AS bar")
        candidates = stash(
            _best_in_blocks(all_users, items.filter("block = 0"), seen, top)
        )
        thresholds = candidates.groupBy("user_id").agg(
            F.expr(f"IF(count(*) = {top}, min(score), NULL) AS bar")
        )
        user_blocks = stash(
            _get_candidate_blocks(
                users.join(thresholds, "user_id", "left"), items.filter("block > 0")
            )
        )
        if not user_blocks.isEmpty():
            seen = Lookup.of(user_blocks.select("user_id").distinct(), "user_id").join(
                seen, "left_semi"
            )
            candidates = candidates.union(
                stash(
                    _best_in_blocks(user_blocks, items.filter("block > 0"), seen, top)
                )
            )

    top_items = top_per_group(
        candidates, ["user_id"], [F.desc("score"), "item_id"], top
    )
    prediction = clip_to_rating_scale(
        model.bias.prediction([]) + F.col("effects") + F.col("taste") / taste_weight
    )
    return top_items.select(
        "user_id", "place", "item_id", prediction.alias("prediction")
    )


def _block_id(offset: str) -> Column:
    """Return the id of the block containing ``offset``, a SQL expression for the rank in units of the first block.

    A block's id is its starting offset.
    """
    return F.expr(
        f"{offset} - {offset} % least(shiftleft(1L, length(bin({offset})) - 1), {MAX_BLOCK_GROWTH})"
    )


def _select_factors(df: DataFrame, entity: str, *extra_exprs: str) -> DataFrame:
    norm_sql = (
        f"sqrt(aggregate({entity}_factors, 0D, (total, x) -> total + x * x)) AS length"
    )
    return df.selectExpr(
        f"{entity}_id",
        f"b_{entity} AS effect",
        f"{entity}_factors AS vector",
        norm_sql,
        *extra_exprs,
    )


def _get_candidate_blocks(users: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per user and block whose band's upper bound reaches the user's score threshold (``bar``)."""
    bands = items.groupBy(F.floor(F.log2("block"))).agg(
        F.min("block"), *map(F.max, ["block", "appeal", "length"])
    )
    band_exprs = [
        f"IF({double_sql(max_base_score)} + length * {double_sql(max_norm)} < bar, array(),"
        f" sequence({first_block}L, {last_block}L, {MAX_BLOCK_GROWTH}L))"
        for _, first_block, last_block, max_base_score, max_norm in bands.collect()
    ]
    blocks = F.expr(
        f"concat({', '.join(['CAST(array() AS array<bigint>)', *band_exprs])})"
    )
    return users.withColumn("block", F.explode(blocks))


def _best_in_blocks(
    visits: DataFrame, items: DataFrame, seen: DataFrame, top: int
) -> DataFrame:
    """For each (user, block) row in ``visits``, return the block's top unseen items that score at least ``bar``.

    A block's users are hashed into tiles (``lane``). The block's items are replicated to every tile, so larger blocks
    use more users per tile.
    """
    seen_items = Lookup(items.select("item_id", "block", "rank"), "item_id").join(
        seen, "inner"
    )
    seen_ranks = seen_items.groupBy("user_id", "block").agg(
        F.collect_set("rank").alias("skip")
    )
    tile_size = F.expr(
        f"{USERS_PER_TILE} * greatest(least(block, {MAX_BLOCK_GROWTH}) DIV 4, 1)"
    )
    tile_counts = Lookup.of(
        visits.groupBy("block").agg(F.ceil(F.count("*") / tile_size).alias("n_lanes")),
        "block",
    )
    left = (
        tile_counts.join(visits)
        .join(seen_ranks, ["user_id", "block"], "left")
        .selectExpr(
            "block",
            "pmod(xxhash64(user_id), n_lanes) AS lane",
            "user_id",
            "effect",
            "vector",
            "skip",
            "bar",
        )
    )
    right = tile_counts.join(items, "inner").selectExpr(
        "block",
        "explode(sequence(0L, n_lanes - 1)) AS lane",
        "rank",
        "item_id",
        "effect",
        "vector",
        "appeal",
    )
    # Tiles are small in bytes but expensive to score, so set the partition count explicitly rather than by data size.
    n_tasks = get_shuffle_partitions(visits.sparkSession)
    user_tiles, item_tiles = (
        df.repartition(n_tasks, "block", "lane").groupBy("block", "lane")
        for df in (left, right)
    )
    return user_tiles.cogroup(item_tiles).applyInArrow(
        lambda users, block: _score_tile(users, block, top), _CANDIDATE_SCHEMA
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _score_tile(users: pa.Table, items: pa.Table, top: int) -> pa.Table:
    items = items.sort_by("rank")
    vectors = _to_matrix(items["vector"]).T
    base_scores = items["appeal"].to_numpy()
    k = min(top, len(items))
    top_indices = np.empty((len(users), k), np.int64)
    top_scores = np.empty((len(users), k))
    batch_size = math.ceil(SCORES_PER_SLICE / len(items))
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(users), batch_size)
    ):
        scores = _to_matrix(users["vector"][batch]) @ vectors + base_scores
        seen = users["skip"][batch].combine_chunks()
        rows = np.repeat(
            np.arange(len(seen)), seen.value_lengths().fill_null(0).to_numpy()
        )
        scores[rows, seen.flatten().to_numpy() - items["rank"][0].as_py()] = -np.inf
        top_indices[batch] = np.argpartition(scores, -k, axis=1)[:, -k:]
        top_scores[batch] = np.take_along_axis(scores, top_indices[batch], axis=1)

    is_candidate = (top_scores > -np.inf) & (
        top_scores >= users["bar"].fill_null(-np.inf).to_numpy()[:, None]
    )
    user_idx = np.nonzero(is_candidate)[0]
    item_idx = top_indices[is_candidate]
    score = top_scores[is_candidate]
    ids = {
        "user_id": users["user_id"].take(user_idx),
        "item_id": items["item_id"].take(item_idx),
    }
    effects = (
        items["effect"].to_numpy()[item_idx] + users["effect"].to_numpy()[user_idx]
    )
    return pa.table(
        ids
        | {"score": score, "effects": effects, "taste": score - base_scores[item_idx]}
    )
