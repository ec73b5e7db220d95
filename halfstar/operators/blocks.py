"""Bucketed joins that avoid reshuffling the ratings during model fitting.

Fitting joins the same ratings repeatedly, alternating between item and user. Instead of being shuffled for every join,
the ratings are stored once in blocks, bucketed by one key, and each lookup row is replicated to the blocks containing
its key. Aggregations on that key are then local to a block, so even wide ones are shuffled only about once per key.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.functions.values import long_array
from halfstar.operators.lookup import Lookup, join_lookups, key_salt_count, row_salt
from halfstar.operators.packing import (
    should_pack,
    map_joined_blocks,
    pack_rows,
    repartition_packed,
)
from halfstar.runtime import borrowed_setting, shuffle_cleanup, stash, stash_in_buckets

BLOCK_ROWS = 1 << 22
# Smaller inputs are still spread across all cores, down to this minimum block size.
MIN_BLOCK_ROWS = 1 << 16
# Use a shuffled hash join up to this much lookup data per block, and a sort-merge join above it.
HASHED_BYTES_PER_BLOCK = 128 << 20


@contextmanager
def joining_in_place(spark: SparkSession) -> Iterator[None]:
    """Enable co-partitioned block joins, and clean up shuffle files as each enclosed step finishes.

    Outside this context, joining :class:`Blocks` returns the same rows, but Spark reshuffles the blocks.
    """
    with borrowed_setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    ), shuffle_cleanup(spark):
        yield


class Blocks:
    """A fact table's ``key`` and ``others`` columns, bucketed into blocks of bounded size.

    Hot keys are salted across several blocks. Joins persist nothing if all lookups are small enough to broadcast.
    """

    def __init__(self, facts: DataFrame, key: str, *others: str):
        self._facts = facts
        self._key = key
        self._columns = [key, *others]
        self._routes: dict[tuple[str, ...], tuple[DataFrame, int]] = {}
        self._lock = threading.Lock()

    def join(self, *lookups: Lookup, by_merging: bool = False) -> DataFrame:
        """Left-join the lookups in order. Evaluate the result within :func:`joining_in_place`.

        ``by_merging`` forces a sort-merge join for large lookups, so that rows with the same key are contiguous.
        """
        if all(lookup.is_small for lookup in lookups):
            return join_lookups(self._facts.select(*self._columns), lookups)
        with self._lock:
            joined = self._rows
            for lookup in lookups:
                use_block_join = not lookup.is_small and set(lookup.keys) <= set(
                    self._columns
                )
                joined = (
                    self._join_by_block(joined, lookup, by_merging)
                    if use_block_join
                    else lookup.join(joined)
                )
        return joined.drop("_block")

    def map_joined(
        self,
        table: DataFrame,
        key: str,
        func: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Left-join each block to a large table and apply ``func``. ``key`` must have the same type on both sides.

        For a single pass this shuffles far less data than :meth:`join`, because both sides stay packed. ``func`` also
        receives an ``is_cut`` column, which flags hot keys that are split across blocks.
        """
        df = self._placed.withColumn("is_cut", self._pieces > 1)
        n_blocks = len(self._names)
        packed = stash_in_buckets(
            pack_rows(df, "_block", self._key).repartition(n_blocks, "_block"),
            "_block",
            n_blocks,
        )
        block_id = long_array(self._names)[F.pmod(F.hash(key), F.lit(n_blocks))]
        return map_joined_blocks(packed, table, key, block_id, n_blocks, func, schema)

    @property
    def schema(self) -> StructType:
        return self._facts.select(*self._columns).schema

    @property
    def are_packed(self) -> bool:
        return should_pack(len(self._names))

    @property
    def rows(self) -> DataFrame:
        """The stored rows, clustered by key."""
        with self._lock:
            return self._rows.drop("_block")

    @cached_property
    def n_rows(self) -> int:
        return self._facts.count()

    @cached_property
    def _names(self) -> list[int]:
        """The block ids, chosen so that each hashes to a different bucket."""
        spark = self._facts.sparkSession
        parallelism = min(
            spark.sparkContext.defaultParallelism, self.n_rows // MIN_BLOCK_ROWS
        )
        n_blocks = max(math.ceil(self.n_rows / BLOCK_ROWS), parallelism)
        if n_blocks <= 1:
            return [0]
        buckets = (
            spark.range(64 * n_blocks)
            .groupBy(F.pmod(F.hash("id"), F.lit(n_blocks)))
            .min("id")
        )
        return sorted(block_id for _, block_id in buckets.collect())

    @cached_property
    def _pieces(self) -> Column:
        n_blocks = len(self._names)
        return (
            F.least(key_salt_count(self._facts, self._key, n_blocks), F.lit(n_blocks))
            if n_blocks > 1
            else F.lit(1)
        )

    def _block(self, piece: Column) -> Column:
        return long_array(self._names)[
            F.pmod(F.hash(self._key).cast("bigint") + piece, F.lit(len(self._names)))
        ]

    @property
    def _placed(self) -> DataFrame:
        block_id = self._block(F.pmod(row_salt(self._facts, [self._key]), self._pieces))
        return self._facts.select(*self._columns, block_id.alias("_block"))

    @cached_property
    def _rows(self) -> DataFrame:
        df, n_blocks = self._placed, len(self._names)
        return stash_in_buckets(
            repartition_packed(df, n_blocks, "_block", self._key), "_block", n_blocks
        )

    def _join_by_block(
        self, df: DataFrame, lookup: Lookup, by_merging: bool
    ) -> DataFrame:
        if (
            lookup.keys == (self._key,)
            and lookup.table.schema[self._key].dataType == df.schema[self._key].dataType
        ):
            salted = lookup.table.withColumn(
                "_block", F.explode(F.sequence(F.lit(0), self._pieces - 1))
            )
            replicas = salted.withColumn("_block", self._block(F.col("_block")))
            n_replicas = lookup.size.n_rows
        else:
            routes, n_replicas = self._routes_of(lookup.keys)
            routed = _null_safe_join(
                lookup.table, routes.hint("merge"), "inner", lookup.keys
            )
            replicas = routed.withColumn("_block", F.explode("_block"))
        n_bytes = lookup.size.n_bytes / max(lookup.size.n_rows, 1) * n_replicas
        strategy = (
            "merge"
            if by_merging or n_bytes > HASHED_BYTES_PER_BLOCK * len(self._names)
            else "shuffle_hash"
        )
        partitioned = replicas.repartition(len(self._names), "_block").hint(strategy)
        return _null_safe_join(df, partitioned, "left", lookup.keys, ("_block",))

    def _routes_of(self, keys: tuple[str, ...]) -> tuple[DataFrame, int]:
        """Return a routing table from each key value to the blocks containing it, and the (key, block) pair count."""
        if keys not in self._routes:
            key_blocks = self._rows.select(*keys, "_block").distinct()
            routes = stash(
                key_blocks.repartition(*keys)
                .groupBy(*keys)
                .agg(F.collect_list("_block").alias("_block"))
            )
            self._routes[keys] = (
                routes,
                routes.selectExpr("coalesce(sum(size(_block)), 0)").first()[0],
            )
        return self._routes[keys]


def _null_safe_join(
    left: DataFrame,
    right: DataFrame,
    how: str,
    nullable_keys: tuple[str, ...],
    non_null_keys: tuple[str, ...] = (),
) -> DataFrame:
    """Join on same-named columns, keeping one copy of each. ``nullable_keys`` use null-safe equality."""
    aliases = {key: f"_right_{key}" for key in (*non_null_keys, *nullable_keys)}
    conditions = (
        f"`{key}` {'=' if key in non_null_keys else '<=>'} `{alias}`"
        for key, alias in aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())
