"""Convert a stream of rating upserts into additive deltas.

State is a few fixed fields per user-item pair, so a batch reads and writes only the pairs it contains. All steps
aggregate by the same key and share one shuffle, and partial aggregation merges a hot key's events before that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.pairs import PAIR_KEYS


def get_latest_ratings(events: DataFrame) -> DataFrame:
    """Emit the latest rating for each user-item pair, once per batch that contains the pair.

    Ratings are ordered by ``ts``, with ties broken by the highest ``event_id``. A null ``ts`` sorts as the oldest.
    """
    latest = events.groupBy(*PAIR_KEYS).agg(
        F.max(F.struct("ts", "event_id", "rating")).alias("latest")
    )
    return latest.select(*PAIR_KEYS, "latest.*")


def compute_rating_deltas(events: DataFrame) -> DataFrame:
    """Compute each batch's deltas to a movie's count (``n``) and sum (``total``) of current ratings.

    Events must have both ids and a finite rating. A pair's first rating adds 1 to the count and its value to the sum;
    a revision adds its difference from the previous rating. Stale and duplicate events produce no delta.
    """
    updates = (
        get_latest_ratings(events)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("*").alias("update"),
            F.expr("max(struct(ts, event_id, rating)).rating AS rating"),
        )
    )
    # Updates are numbered from 1, so the latest odd and even updates together hold the current and previous ratings.
    odd, even = (
        F.expr(f"max_by(rating, IF(update % 2 = {parity}, update, NULL))")
        for parity in (1, 0)
    )
    last_two = updates.groupBy(*PAIR_KEYS).agg(
        F.max("update").alias("update"), odd.alias("odd"), even.alias("even")
    )
    deltas = last_two.selectExpr(
        "item_id",
        "int(update = 1) AS n",
        "IF(update % 2 = 1, odd - coalesce(even, 0), even - odd) AS total",
    )
    return deltas.filter("n != 0 OR total != 0")
