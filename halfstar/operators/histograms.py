"""Equal-width histogram tables for plotting."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.profile import group_counts
from halfstar.operators.relational import filter_finite_rows
from halfstar.runtime import materialize, create_small_dataframe

HISTOGRAM_SCHEMA = "bin int, lo double, hi double, n bigint"

# Keeps a value on a bin's upper edge in that bin despite floating-point rounding.
EDGE_TOLERANCE = 1e-9


def histogram(
    df: DataFrame, column: str, bins: int, min_spread: float = 0.0
) -> DataFrame:
    """Count the finite values of ``column`` in ``bins`` bins, including empty ones, as (bin, lo, hi, n).

    Bins are right-closed, ``(max - min) / (bins - 1)`` wide and centred on multiples of that width. Values that are
    all equal, or span less than ``min_spread``, produce a single bin. The input is scanned twice.
    """
    if bins < 2:
        raise ValueError("A histogram needs at least two bins")
    spark = df.sparkSession
    values = filter_finite_rows(df, column).select(
        F.col(column).cast("double").alias("x")
    )
    count, low, high = values.selectExpr("count(*)", "min(x)", "max(x)").first()
    if count == 0 or high == low or high - low < min_spread:
        return create_small_dataframe(
            spark, [(0, low, high, count)] if count else [], HISTOGRAM_SCHEMA
        )

    width = (high - low) / (bins - 1)
    bin_offset = math.ceil(low / width - 0.5 - EDGE_TOLERANCE)
    bin_index = F.least(
        F.ceil(F.col("x") / width - 0.5 - EDGE_TOLERANCE) - bin_offset, F.lit(bins - 1)
    )
    binned = values.select(bin_index.alias("bin"), F.lit(1).alias("n"))
    empty_bins = spark.range(0, bins, numPartitions=1).selectExpr("id AS bin", "0 AS n")
    counts = binned.union(empty_bins).groupBy("bin").agg(F.sum("n").alias("n"))
    centre = F.col("bin") + bin_offset
    return counts.select(
        F.col("bin").cast("int"),
        ((centre - 0.5) * width).alias("lo"),
        ((centre + 0.5) * width).alias("hi"),
        "n",
    )


def activity_histogram(df: DataFrame, key: str, bins: int = 30) -> DataFrame:
    """Return a histogram of row counts per key, with equal-width bins on a log scale."""
    log_counts = materialize(
        group_counts(df, [key]).select(F.log10("n").alias("log_n"))
    )
    return histogram(log_counts, "log_n", bins).selectExpr(
        "bin", "pow(10, lo) AS lo", "pow(10, hi) AS hi", "n"
    )
