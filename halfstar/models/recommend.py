"""Top-N unseen items per user from a global, non-personalised ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.models.bias import BiasModel
from halfstar.operators.lookup import Lookup
from halfstar.operators.pairs import distinct_pairs
from halfstar.operators.ranking import (
    RANKING_DECIMALS,
    top_per_group,
    top_rows,
    with_global_rank,
)
from halfstar.runtime import materialize

# Each user's seen ranks are stored as a bitmap, one bigint per page.
RANKS_PER_PAGE = 64


def top_unseen_by_effects(
    model: BiasModel, movies: DataFrame, seen: DataFrame, top: int = 10
) -> DataFrame:
    """Return each fitted user's top fitted ``movies`` not in ``seen``, as (user_id, place, item_id, prediction)."""
    items = (
        model.effects["item_age"]
        .join(_candidates(model, movies))
        .select("item_id", "b_item", "b_age")
    )
    order_by = [
        F.round(F.col("b_item") + F.col("b_age"), RANKING_DECIMALS).desc(),
        F.col("item_id"),
    ]
    top_items = _top_unseen(model, items, order_by, seen, top)
    return top_items.select(
        "user_id", "place", "item_id", model.prediction().alias("prediction")
    )


def top_unseen_by_popularity(
    model: BiasModel, movies: DataFrame, seen: DataFrame, top: int = 10
) -> DataFrame:
    """Like :func:`top_unseen_by_effects`, but rank by distinct user count and return (user_id, place, item_id)."""
    user_counts = distinct_pairs(seen).groupBy("item_id").count()
    items = materialize(
        _candidates(model, movies)
        .select("item_id")
        .join(user_counts, "item_id", "left")
    )
    top_items = _top_unseen(
        model, items, [F.desc("count"), F.col("item_id")], seen, top
    )
    return top_items.select("user_id", "place", "item_id")


def _candidates(model: BiasModel, movies: DataFrame) -> DataFrame:
    fitted = model.effects["item_id"].table.filter("n_item IS NOT NULL")
    return fitted.join(movies.select("item_id"), "item_id", "left_semi")


def _top_unseen(
    model: BiasModel,
    items: DataFrame,
    order_by: Sequence[Column],
    seen: DataFrame,
    top: int,
) -> DataFrame:
    """Return the ``top`` highest-ranked items that each user has not seen.

    The first page of the ranking is enough for nearly all users; the full ranking is built only for the rest.
    """
    if not 0 < top <= RANKS_PER_PAGE:
        raise ValueError(f"top must lie from 1 to {RANKS_PER_PAGE}, not {top}")
    users = (
        model.effects["user_id"]
        .table.filter("user_id IS NOT NULL")
        .select("user_id", "b_user")
    )
    seen = seen.select("user_id", "item_id").filter("user_id IS NOT NULL")

    head = materialize(
        top_rows(items, order_by, RANKS_PER_PAGE).selectExpr(
            *items.columns, "place - 1 AS rank"
        )
    )
    seen_in_head = _build_seen_bitmaps(seen.join(F.broadcast(head), "item_id"))
    first_pages = materialize(
        users.join(seen_in_head, "user_id", "left").fillna(0, ["page", "mask"])
    )
    overflows_page = F.bit_count("mask") > RANKS_PER_PAGE - top
    top_items = _first_unseen_ranks(first_pages.filter(~overflows_page), top).join(
        F.broadcast(head), "rank"
    )

    overflow_users = Lookup(
        first_pages.filter(overflows_page).select(*users.columns), "user_id"
    )
    if overflow_users.size.n_rows:
        ranking, _ = with_global_rank(items, order_by)
        pages = materialize(
            _build_seen_bitmaps(
                Lookup(ranking, "item_id").join(
                    overflow_users.join(seen, "left_semi"), "inner"
                )
            )
        )
        # A page with no seen items is needed only if the previous page has fewer than `top` unseen ranks.
        all_pages = pages.union(
            pages.filter(overflows_page).selectExpr("user_id", "page + 1", "0L")
        )
        unseen = _first_unseen_ranks(
            all_pages.groupBy("user_id", "page").agg(F.bit_or("mask").alias("mask")),
            top,
        )
        overflow_ranks = overflow_users.join(
            top_per_group(unseen, ["user_id"], ["rank"], top)
        )
        top_items = top_items.unionByName(
            Lookup(ranking, "rank").join(materialize(overflow_ranks), "inner")
        )
    return top_items


def _build_seen_bitmaps(seen_ranks: DataFrame) -> DataFrame:
    return seen_ranks.groupBy(
        "user_id", F.expr(f"rank DIV {RANKS_PER_PAGE} AS page")
    ).agg(F.expr(f"bit_or(shiftleft(1L, int(rank % {RANKS_PER_PAGE}))) AS mask"))


def _first_unseen_ranks(pages: DataFrame, top: int) -> DataFrame:
    """Explode each page into one row for each of its first ``top`` unseen ranks."""
    bits = f"sequence(0, least({RANKS_PER_PAGE}, {top} + bit_count(mask)) - 1)"
    unseen = pages.selectExpr(
        "*",
        f"posexplode(slice(filter({bits}, bit -> getbit(mask, bit) = 0), 1, {top}))",
    )
    return unseen.selectExpr(
        *pages.columns, "pos + 1 AS place", f"page * {RANKS_PER_PAGE} + col AS rank"
    )
