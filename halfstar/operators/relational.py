"""Projections, filters, joins and unions with the null and NaN handling that rating tables need."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.errors import DataCheckError
from halfstar.functions.values import finite_or_null, is_finite
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.runtime import materialize


def conform_schema(df: DataFrame, schema: str) -> DataFrame:
    """Rename columns by position and cast them to a DDL schema. Values that cannot be cast become null."""
    struct = StructType.fromDDL(schema)
    return df.toDF(*struct.names).select(
        *(F.col(field.name).try_cast(field.dataType) for field in struct)
    )


def project_columns(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Select and drop columns. Unlike ``DataFrame.drop``, this raises an error for unknown column names."""
    if unknown_columns := {*(keep or ()), *drop} - set(df.columns):
        raise ValueError(f"No such columns: {sorted(unknown_columns)}")
    return df.select(*(name for name in keep or df.columns if name not in drop))


def filter_finite_rows(df: DataFrame, value_column: str = "rating") -> DataFrame:
    """Keep rows with a finite value, so that nulls and NaNs cannot corrupt aggregates or model fits."""
    return df.filter(is_finite(value_column))


def select_finite_points(
    df: DataFrame, x: str, y: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Keep rows where both columns are finite, casting them to the double columns ``x`` and ``y``."""
    return df.filter(is_finite(x) & is_finite(y)).selectExpr(
        *keep, f"double(`{x}`) AS x", f"double(`{y}`) AS y"
    )


def filter_open_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep rows whose value is strictly between the bounds."""
    return df.filter((F.col(column) > low) & (F.col(column) < high))


def filter_out_of_range(
    df: DataFrame, column: str, low: float, high: float
) -> DataFrame:
    """Keep rows whose value is strictly outside the bounds. Nulls do not count as out of range."""
    return df.filter(~F.col(column).between(low, high))


def filter_min_support(
    stats_df: DataFrame, min_n: int = 100, scope: str = "group"
) -> DataFrame:
    """Filter an aggregated DataFrame by minimum support.

    Scope 'group' keeps the rows whose ``n`` is at least ``min_n``. Scope 'table' keeps all rows if there are at
    least ``min_n`` of them, and otherwise none.
    """
    if scope == "group":
        return stats_df.filter(F.col("n") >= min_n)
    if scope == "table":
        return stats_df.filter(F.lit(stats_df.count() >= min_n))
    raise ValueError(f"scope must be 'group' or 'table', not {scope!r}")


def preview(df: DataFrame, order_by: Sequence[str], n: int = 6) -> DataFrame:
    """Return the first ``n`` rows in the given order. Each task keeps only its top ``n``, avoiding a full sort."""
    return df.orderBy(*order_by).limit(n)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    label_column: str, dfs_by_label: dict[object, DataFrame]
) -> DataFrame:
    """Union DataFrames by name, prepending a label column that identifies each row's source."""
    return union_by_name(
        *(
            df.select(F.lit(label).alias(label_column), "*")
            for label, df in dfs_by_label.items()
        )
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row in ``order_by`` order (nulls sort first).

    Uses an aggregate instead of a window so that skewed keys are reduced map-side.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)


def filter_known_keys(
    df: DataFrame, known_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys each occur in ``known_df``, not necessarily in the same row. Matching is null-safe."""
    return join_lookups(
        df,
        [Lookup.of(known_df.select(key).distinct(), key) for key in keys],
        "left_semi",
    )


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, on: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows with no match in ``other``, keeping duplicates. Join keys default to all shared columns.

    Null equals null and NaN equals NaN. ``other`` is first reduced with a semi join, so a large history table is
    not shuffled when ``df`` is a small batch.
    """
    join_keys = on or [name for name in df.columns if name in other.columns]
    key_lookup = Lookup.of(df.select(*join_keys).distinct(), *join_keys)
    matched_keys_df = materialize(
        key_lookup.join(other, "left_semi").select(*join_keys).distinct()
    )
    return Lookup(matched_keys_df, *join_keys).join(df, "left_anti")


def attach_group_stats(
    df: DataFrame, key: str, value: str = "rating", groups: DataFrame | None = None
) -> DataFrame:
    """Add to each row its group's row count ``n`` and the mean of the group's finite values, ``mean_<value>``.

    ``groups``, with one row per key, limits the result to those keys and adds its own columns in the same join.
    """
    stats_df = df.groupBy(key).agg(
        F.count("*").alias("n"), F.avg(finite_or_null(value)).alias(f"mean_{value}")
    )
    return Lookup.of(
        stats_df if groups is None else stats_df.join(groups, key), key
    ).join(df, "inner")


def content_fingerprint(df: DataFrame) -> str:
    """Compute an order-independent hash of all rows, including duplicates, without shuffling them."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast(
        "decimal(28, 0)"
    )
    row_count, hash_sum = df.agg(F.count("*"), F.sum(row_hash)).first()
    return hashlib.sha256(f"{row_count}:{hash_sum}".encode()).hexdigest()[:32]


def check_unique(df: DataFrame, key: str, table_name: str) -> None:
    """Raise :class:`DataCheckError` if the key column has duplicate values."""
    if duplicate := df.groupBy(key).count().filter("count > 1").first():
        raise DataCheckError(
            f"{table_name} has {duplicate['count']} rows with {key} = {duplicate[key]}"
        )
