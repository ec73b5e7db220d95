"""Data profiling: counts, means and quality checks. All use map-side partial aggregation before any shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.values import any_missing, is_missing, is_one_of
from halfstar.operators.lookup import hash_bucket
from halfstar.operators.relational import filter_out_of_range, filter_finite_rows

# A HyperLogLog sketch with 2^14 registers has a relative error of about 0.8%.
SKETCH_LOG_SIZE = 14


def count_distinct_with_null(column: str) -> Column:
    """Return the exact distinct count, treating null as a value."""
    return F.count_distinct(column) + F.coalesce(
        F.max(F.isnull(column).cast("bigint")), F.lit(0)
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def count_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Return a single row with ``n``, the number of rows matching the predicate."""
    return df.filter(predicate).agg(F.count("*").alias("n"))


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with each column's distinct count as ``n_<column>``, treating null as a value."""
    return df.agg(
        *(count_distinct_with_null(column).alias(f"n_{column}") for column in columns)
    )


def group_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` per key."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def group_means(
    df: DataFrame, keys: Sequence[str], column: str = "rating"
) -> DataFrame:
    """Return the count ``n`` and mean ``mean_<column>`` of the finite values per key."""
    return (
        filter_finite_rows(df, column)
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), F.avg(column).alias(f"mean_{column}"))
    )


def global_mean(df: DataFrame, column: str = "rating") -> DataFrame:
    """Return a single row with the count ``n`` and mean ``mean_<column>`` of all finite values."""
    return group_means(df, [], column)


def roll_up_means(
    means: DataFrame, keys: Sequence[str], column: str = "rating"
) -> DataFrame:
    """Roll up the output of :func:`group_means` to coarser groups without rescanning the source rows."""
    mean = f"mean_{column}"
    return means.groupBy(*keys).agg(
        F.expr("coalesce(sum(n), 0) AS n"),
        F.expr(f"sum(n * {mean}) / sum(n) AS {mean}"),
    )


def count_out_of_range(
    df: DataFrame,
    column: str,
    low: float,
    high: float,
    by: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Count out-of-range rows, grouped by ``by`` and ``column``. ``weight`` is an optional row count column."""
    n = F.sum(weight) if weight else F.count("*")
    return (
        filter_out_of_range(df, column, low, high)
        .groupBy(*by, column)
        .agg(n.alias("n"))
    )


def find_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return rows with a null or NaN in ``columns`` (default: all), listing those affected in ``missing_columns``."""
    columns = columns or df.columns
    missing = F.concat_ws(
        ",", *(F.when(is_missing(df, column), column) for column in columns)
    )
    return df.filter(any_missing(df, columns)).withColumn("missing_columns", missing)


def frequent_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the non-null keys that account for at least ``min_share`` of all rows, with exact counts ``n``.

    The first pass counts rows per hash bucket. A frequent key must fall in a frequent bucket, and there are at most
    ``1 / min_share`` of those, so the second pass shuffles only a small fraction of the keys.
    """
    counts = df.groupBy(hash_bucket(key).alias("slot")).count().toArrow().to_pydict()
    threshold = math.ceil(Fraction(str(min_share)) * sum(counts["count"]))
    hot_buckets = [
        bucket
        for bucket, count in zip(counts["slot"], counts["count"])
        if count >= threshold
    ]
    candidates = df.select(key, hash_bucket(key).alias("slot")).filter(
        is_one_of("slot", hot_buckets)
    )
    return group_counts(candidates.dropna(), [key]).filter(F.col("n") >= threshold)


def cumulative_distinct_counts(
    df: DataFrame, period: str, columns: dict[str, str]
) -> DataFrame:
    """Return ``n_rows`` per period, with per-period and cumulative approximate distinct counts of non-null values.

    ``columns`` maps output names to input columns; the cumulative count is named ``<name>_to_date``. A single pass
    builds a HyperLogLog sketch per period, and the cumulative counts merge these sketches instead of rescanning rows.
    """
    sketches = df.groupBy(period).agg(
        F.count("*").alias("n_rows"),
        *(
            F.hll_sketch_agg(column, SKETCH_LOG_SIZE).alias(name)
            for name, column in columns.items()
        ),
    )
    window = Window.orderBy(period).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        period,
        "n_rows",
        *(F.hll_sketch_estimate(name).alias(name) for name in columns),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(window)).alias(
                f"{name}_to_date"
            )
            for name in columns
        ),
    )
