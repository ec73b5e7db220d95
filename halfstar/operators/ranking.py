"""Ranking and top-N operators that avoid moving the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.values import long_array
from halfstar.runtime import materialize

# Scores are compared at this precision so that floating-point summation order cannot reorder ties.
RANKING_DECIMALS = 9

# monotonically_increasing_id() stores the row's position within its partition in this many low bits.
_POSITION_BITS = 33


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str = "rank"
) -> tuple[DataFrame, int]:
    """Add a zero-based row number in the given order, and return the result with its row count.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of the preceding ones.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_position", _POSITION_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    rank = long_array(offsets)[partition_id] + F.col("_position").bitwiseAND(
        (1 << _POSITION_BITS) - 1
    )
    return sorted_df.withColumn(rank_col, rank).drop("_position"), offsets[-1]


def top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows overall, with a one-based row number in ``place``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with a one-based row number in ``place``.

    Spark also applies the row number limit before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
