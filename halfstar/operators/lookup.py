"""Skew-aware joins of a large fact table to a lookup table of any size.

The join strategy is chosen by comparing measured sizes with the session's broadcast threshold:

- A small lookup table is broadcast, so the facts are not shuffled.
- Otherwise both sides are shuffled and hot keys are salted: their fact rows are spread over several tasks, and
  only their lookup rows are replicated to each.
- If the facts are small, as in a micro-batch, the lookup table is first semi-joined to their keys to reduce the
  shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from weakref import WeakKeyDictionary

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, NumericType, StructField

from halfstar.runtime import (
    run_concurrently,
    materialize_with_metrics,
    get_shuffle_partitions,
)

NUM_HASH_BUCKETS = 1 << 14
SPLITS_PER_TASK = 4
ROWS_PER_SALT = 5000
# Use a shuffle hash join up to this many lookup table bytes per task, to avoid sorting the facts.
HASHED_BYTES_PER_TASK = 16 << 20

# Iterative jobs join the same facts repeatedly, so cache their key statistics.
_KEY_STATS_CACHE: WeakKeyDictionary[DataFrame, dict[tuple, _KeyStats]] = (
    WeakKeyDictionary()
)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are turned off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def hash_bucket(*keys: Column | str) -> Column:
    """Hash keys into a fixed number of buckets. Bucket counts reveal hot keys without shuffling every key."""
    return F.pmod(F.xxhash64(*keys), F.lit(NUM_HASH_BUCKETS)).cast("int")


class Lookup:
    """A lookup table joined on ``keys`` with null-safe equality.

    The table is read once to measure its size and once per join, so use :meth:`of` if it is expensive to compute.
    """

    def __init__(self, table: DataFrame, *keys: str):
        self.table = table
        self.keys = keys
        self._renamed = {key: f"_lookup_{key}" for key in keys}

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> Lookup:
        """Create a lookup, materializing the table and measuring its size in the same job."""
        table, size = materialize_with_metrics(df, *size_metrics(df))
        return cls(table, *keys).sized(size)

    def sized(self, size: Row) -> Lookup:
        """Set precomputed :func:`size_metrics` so the table does not need to be measured."""
        self.size = size
        return self

    @cached_property
    def size(self) -> Row:
        """The table's row count (``n_rows``) and estimated uncompressed size (``n_bytes``)."""
        return self.table.agg(*size_metrics(self.table)).first()

    @property
    def is_small(self) -> bool:
        return self.size.n_bytes <= get_broadcast_threshold(self.table.sparkSession)

    def with_values(self, table: DataFrame) -> Lookup:
        """Return a lookup with the same keys and size but new values, e.g. for the next training iteration."""
        return Lookup(table.select(*self.table.columns), *self.keys).sized(self.size)

    def join(
        self, facts: DataFrame, how: str = "left", keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Join ``facts`` to the lookup table; ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'.

        ``keys_of`` is an optional DataFrame that is cheaper to compute than ``facts`` and has the same keys, either
        row for row or with duplicates. It is required for streaming facts, which cannot be counted; in that case any
        DataFrame with the same hot keys will do, such as historical data.
        """
        conditions = [
            f"`{key}` <=> `{lookup_key}`" for key, lookup_key in self._renamed.items()
        ]
        if self.is_small:
            table = F.broadcast(self.table.withColumnsRenamed(self._renamed))
        else:
            facts, table = self._salted(
                facts, facts if keys_of is None else keys_of, conditions
            )
            conditions.append("_salt = _lookup_salt")
        joined = facts.join(table, F.expr(" AND ".join(conditions)), how)
        return joined.drop(*self._renamed.values(), "_salt", "_lookup_salt")

    def _salted(
        self, facts: DataFrame, keys_of: DataFrame, conditions: list[str]
    ) -> tuple[DataFrame, DataFrame]:
        # Cast to a common type, since equal keys of different types can hash differently.
        types = [
            field.dataType
            for field in facts.select(*self.keys)
            .union(self.table.select(*self.keys))
            .schema
        ]
        bucket = hash_bucket(
            *(F.col(key).cast(dtype) for key, dtype in zip(self.keys, types))
        )
        cache = _KEY_STATS_CACHE.setdefault(keys_of, {})
        cache_key = (*self.keys, *types)
        if cache_key not in cache:
            cache[cache_key] = _KeyStats.take(
                keys_of.select(*self.keys),
                bucket,
                get_shuffle_partitions(facts.sparkSession),
            )
        key_stats = cache[cache_key]
        n_salts = key_stats.pieces(bucket)

        replicated = self.table.withColumn(
            "_lookup_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        table = replicated.withColumnsRenamed(self._renamed)
        strategy = "merge"
        if (
            key_stats.n_bytes <= get_broadcast_threshold(facts.sparkSession)
            and not facts.isStreaming
        ):
            fact_keys = F.broadcast(keys_of.select(*self.keys).distinct())
            table = table.join(fact_keys, F.expr(" AND ".join(conditions)), "left_semi")
        elif self.size.n_bytes <= HASHED_BYTES_PER_TASK * get_shuffle_partitions(
            facts.sparkSession
        ):
            strategy = "shuffle_hash"
        # Either hint prevents Spark from auto-broadcasting the table based on its compressed size.
        return facts.withColumn(
            "_salt", F.pmod(row_salt(facts, self.keys), n_salts)
        ), table.hint(strategy)


def row_salt(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Return a deterministic salt that, unlike a random one, is stable across task retries.

    The input partition id separates identical rows, and a non-key id column separates rows within a partition.
    """
    return F.hash(F.spark_partition_id(), *_find_id_column(facts, keys))


def key_salt_count(facts: DataFrame, key: str, n_tasks: int) -> Column:
    """Return the number of salts each row's ``key`` needs to spread the facts evenly over ``n_tasks`` tasks."""
    bucket = hash_bucket(key)
    return _KeyStats.take(facts.select(key), bucket, n_tasks).pieces(bucket)


def select_with_salt_id(facts: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a row id to salt a later lookup on. Spark prunes the id if salting is not needed."""
    return facts.select(*_find_id_column(facts, columns), *columns)


def _find_id_column(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Return a list with the first ``id`` or ``*_id`` column not in ``exclude``, or an empty list."""
    return [
        name
        for name in df.columns
        if name.split("_")[-1] == "id" and name not in exclude
    ][:1]


def join_lookups(
    facts: DataFrame,
    lookups: Sequence[Lookup],
    how: str = "left",
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Join several lookups in order. Hot keys are counted on the unjoined facts where possible, to avoid rejoining."""
    run_concurrently(
        facts.sparkSession, [partial(getattr, lookup, "size") for lookup in lookups]
    )
    joined = facts
    key_source = facts if keys_of is None else keys_of
    for index, lookup in enumerate(lookups):
        if set(lookup.keys) <= set(key_source.columns) or lookup.is_small:
            joined = lookup.join(joined, how, key_source)
        else:
            joined = lookup.join(
                joined, how, join_lookups(key_source, lookups[:index], how)
            )
    return joined


def salted_many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_id: str,
    piece_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join on non-null keys that may be skewed on either or both sides.

    Each side of a hot key is salted by row id into groups of about ``piece_rows`` rows, then replicated across the
    other side's salts so that every pair of groups has its own join key.
    """
    tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    salt_counts = tagged_keys.groupBy(*keys).agg(
        F.expr(f"greatest(ceil(count_if(is_left) / {piece_rows}), 1) AS _left_pieces"),
        F.expr(
            f"greatest(ceil(count_if(NOT is_left) / {piece_rows}), 1) AS _right_pieces"
        ),
    )
    hot_keys = Lookup.of(
        salt_counts.filter("_left_pieces > 1 OR _right_pieces > 1"), *keys
    )

    def add_salts(
        df: DataFrame, row_id: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return hot_keys.join(df).selectExpr(
            *df.columns,
            f"pmod(hash({row_id}), coalesce({salt_col}_pieces, 1)) AS {salt_col}",
            f"explode(sequence(0L, coalesce({other_salt_col}_pieces, 1) - 1)) AS {other_salt_col}",
        )

    left_df = add_salts(left, left_id, "_left", "_right")
    right_df = add_salts(right, right_id, "_right", "_left")
    return left_df.join(right_df.hint("merge"), [*keys, "_left", "_right"]).drop(
        "_left", "_right"
    )


@dataclass(frozen=True)
class _KeyStats:
    """The total size of the fact keys, and the salt count for each hash bucket well above the median row count."""

    n_bytes: int
    hot_slots: dict[int, int]

    @classmethod
    def take(cls, keys: DataFrame, bucket: Column, n_tasks: int) -> _KeyStats:
        metrics = keys.groupBy(bucket.alias("slot")).agg(*size_metrics(keys)).toArrow()
        row_counts = np.zeros(NUM_HASH_BUCKETS)
        row_counts[metrics["slot"].to_numpy()] = metrics["n_rows"].to_numpy()
        piece_rows = max(1, row_counts.sum() / (SPLITS_PER_TASK * n_tasks))
        n_salts = (
            np.ceil((row_counts - np.median(row_counts)) / piece_rows)
            .astype(int)
            .tolist()
        )
        return cls(
            int(metrics["n_bytes"].to_numpy().sum()),
            {index: n for index, n in enumerate(n_salts) if n > 1},
        )

    def pieces(self, bucket: Column) -> Column:
        entries = ", ".join(f"{index}, {n}" for index, n in self.hot_slots.items())
        return F.coalesce(
            F.try_element_at(F.expr(f"map({entries})").cast("map<int, int>"), bucket),
            F.lit(1),
        )


def size_metrics(df: DataFrame) -> list[Column]:
    """Return aggregate expressions for a table's row count (``n_rows``) and estimated size (``n_bytes``)."""
    row_bytes = " + ".join(["8L", *map(_field_bytes, df.schema)])
    return [
        F.expr("count(*) AS n_rows"),
        F.expr(f"coalesce(sum({row_bytes}), 0) AS n_bytes"),
    ]


def _field_bytes(field: StructField) -> str:
    dtype = field.dataType
    if isinstance(dtype, (NumericType, BooleanType)):
        return "8"
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return f"24 + 8L * coalesce(array_size(`{field.name}`), 0)"
    return f"16 + coalesce(octet_length(string(`{field.name}`)), 0)"
