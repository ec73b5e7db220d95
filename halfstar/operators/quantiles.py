"""Exact quantiles for a column of any size, computed without sorting.

Spark's exact ``percentile`` collects every distinct value in one task. Here each pass builds a histogram with a
bounded number of buckets, and the next pass refines only the buckets that contain a target rank. A rating scale
takes one pass and Unix timestamps take three.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.relational import filter_finite_rows

BUCKETS_PER_DOUBLING = 32
BUCKETS_PER_PASS = 1 << 14

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))


@dataclass(frozen=True)
class Quantile:
    """A linearly interpolated quantile, the largest observed value at or below it, and its cumulative count."""

    value: Fraction
    floor: float
    n_up_to: int


@dataclass(frozen=True)
class _Bucket:
    """A histogram bucket of values from ``low`` to ``high``, covering the ranks in ``[start, end)``."""

    low: float
    high: float
    start: int
    end: int


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[Fraction | int]
) -> tuple[int, list[Quantile]]:
    """Return the count of finite values and their quantiles at ``probabilities`` in [0, 1], or ``(0, [])`` if none."""
    values = filter_finite_rows(df, column).select(F.col(column).alias("x"))
    # Logarithmic buckets cover every double without knowing the range beforehand.
    histogram = _count_buckets(
        values,
        F.sign("x"),
        F.floor(F.log2(F.abs(F.col("x").cast("double"))) * BUCKETS_PER_DOUBLING),
    )
    if not histogram:
        return 0, []
    total = sum(count for _, _, count in histogram)
    positions = [Fraction(probability) * (total - 1) for probability in probabilities]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    buckets_by_rank = _refine_buckets(
        values, {rank: _find_bucket(rank, histogram, 0) for rank in ranks}
    )

    quantiles = []
    for position in positions:
        lower = buckets_by_rank[math.floor(position)]
        upper = buckets_by_rank[math.ceil(position)]
        value = Fraction(lower.low) + (position % 1) * (
            Fraction(upper.low) - Fraction(lower.low)
        )
        quantiles.append(Quantile(value, lower.low, lower.end))
    return total, quantiles


def _refine_buckets(
    values: DataFrame, buckets: dict[int, _Bucket]
) -> dict[int, _Bucket]:
    """Narrow each rank's bucket until it contains a single distinct value."""
    x = F.col("x")
    while unresolved := list(
        {bucket for bucket in buckets.values() if bucket.low < bucket.high}
    ):
        parent_id = _case_by_bucket(unresolved, lambda bucket: F.lit(bucket.start))
        scaled = _case_by_bucket(
            unresolved, lambda bucket: (x - bucket.low) / (bucket.high - bucket.low)
        )
        histogram = _count_buckets(
            values.filter(parent_id.isNotNull()),
            parent_id,
            F.floor(scaled * BUCKETS_PER_PASS),
        )
        for rank, bucket in buckets.items():
            if bucket in unresolved:
                sub_buckets = [
                    row for row in histogram if bucket.low <= row[0] <= bucket.high
                ]
                buckets[rank] = _find_bucket(rank, sub_buckets, bucket.start)
    return buckets


def _case_by_bucket(
    buckets: Iterable[_Bucket], value_fn: Callable[[_Bucket], Column]
) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("x").between(bucket.low, bucket.high), value_fn(bucket))
            for bucket in buckets
        )
    )


def _count_buckets(values: DataFrame, *keys: Column) -> list[tuple[float, float, int]]:
    """Return (min, max, count) for each bucket, in ascending order."""
    counts = values.groupBy(*keys).agg(
        F.min("x").alias("low"), F.max("x").alias("high"), F.count("*").alias("n")
    )
    return sorted(
        zip(*counts.select("low", "high", "n").toArrow().to_pydict().values())
    )


def _find_bucket(
    rank: int, histogram: list[tuple[float, float, int]], start: int
) -> _Bucket:
    offsets = list(accumulate((count for _, _, count in histogram), initial=start))
    index = bisect.bisect_right(offsets, rank) - 1
    low, high, count = histogram[index]
    if count == 2 and low < high:
        value = low if rank == offsets[index] else high
        return _Bucket(value, value, rank, rank + 1)
    return _Bucket(low, high, offsets[index], offsets[index + 1])
