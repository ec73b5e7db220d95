"""Size-balanced sharding using longest-processing-time scheduling (Graham 1969).

Groups are assigned, largest first, to the least loaded shard. The algorithm is sequential, but groups of equal size are
interchangeable, so the loads at any point can be derived from the group count per size. Groups are range-partitioned
and sorted, each partition's initial loads are computed from those counts, and all partitions are then scheduled in
parallel, each with its own heap. The result is identical to using a single heap over all groups.

Only the counts are collected to the driver. A corpus of B bytes has at most sqrt(2 B) distinct group sizes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.values import long_array
from halfstar.llm.corpus import doc_id
from halfstar.operators.lookup import Lookup
from halfstar.operators.ranking import with_global_rank
from halfstar.runtime import materialize, stash

# Min-heap of (load, shard index) pairs.
ShardLoads = list[tuple[int, int]]


def assign_shards(
    docs: DataFrame, n_shards: int, group_by: Column | str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row, including duplicate rows.

    Rows with the same ``group_by`` value (the text by default) get consecutive slots in the same shard. Slots start at
    0 in each shard. A row's size is its text's length in UTF-8 bytes plus one for a separator. Null texts and group
    keys are treated as empty strings. Ties between groups are broken by the key's SHA-256 and ties between shards by
    the lowest index, so the result does not depend on the input partitioning.
    """
    if n_shards < 1:
        raise ValueError(f"There must be at least one shard, not {n_shards}")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    group_key = (
        F.col(group_by)
        if isinstance(group_by, str)
        else F.col("text") if group_by is None else group_by
    )
    rows = stash(
        docs.select(
            doc_id(),
            (F.length(text_bytes).cast("bigint") + 1).alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
            F.unhex(F.sha2(F.coalesce(group_key.cast("string"), F.lit("")), 256)).alias(
                "group"
            ),
        )
    )
    assignments = stash(
        schedule_groups(
            rows.groupBy("group").agg(F.sum("size").alias("size")), n_shards
        )
    )
    sharded = stash(
        Lookup(assignments.select("group", "shard"), "group").join(rows, "inner")
    )

    ranked, _ = with_global_rank(sharded, ["shard", "group", "doc_id", "text_crc32"])
    row_counts = dict(sharded.groupBy("shard").count().collect())
    shard_offsets = long_array(
        accumulate((row_counts.get(shard, 0) for shard in range(n_shards)), initial=0)
    )
    slot = F.col("rank") - shard_offsets[F.col("shard")]
    return ranked.select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))


def schedule_groups(groups: DataFrame, n_shards: int) -> DataFrame:
    """Assign a ``shard`` to each ``group`` based on its ``size``, which must be a positive integer."""
    sorted_groups = groups.select("group", "size").orderBy(F.desc("size"), "group")
    partitioned = materialize(
        sorted_groups.withColumn("range_no", F.spark_partition_id())
    )
    size_counts = partitioned.groupBy("range_no", "size").count().toArrow()

    loads = [(0, shard) for shard in range(n_shards)]
    initial_loads = {}
    for batch in size_counts.sort_by(
        [("range_no", "ascending"), ("size", "descending")]
    ).to_batches(1 << 16):
        for partition_id, size, count in zip(*batch.to_pydict().values()):
            initial_loads.setdefault(partition_id, loads)
            loads = assign_equal_size_groups(loads, size, count)
    broadcast_loads = groups.sparkSession.sparkContext.broadcast(initial_loads)

    def schedule_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        heap = None
        for batch in batches:
            heap = heap or list(broadcast_loads.value[batch["range_no"][0].as_py()])
            shards = [
                assign_to_least_loaded(heap, size) for size in batch["size"].to_pylist()
            ]
            yield batch.select(["group"]).append_column(
                "shard", pa.array(shards, pa.int32())
            )

    return partitioned.mapInArrow(
        schedule_partition, partitioned.selectExpr("group", "range_no AS shard").schema
    )


def assign_to_least_loaded(heap: ShardLoads, size: int) -> int:
    """Add a group to the least loaded shard and return that shard's index."""
    load, shard = heap[0]
    heapq.heapreplace(heap, (load + size, shard))
    return shard


def assign_equal_size_groups(loads: ShardLoads, size: int, count: int) -> ShardLoads:
    """Return the loads after assigning ``count`` groups of equal size, in time independent of ``count``.

    The least loaded shards are filled to a common level, measured in whole groups. This leaves fewer groups than
    shards to assign individually.
    """
    heap = list(loads)
    if count > len(heap):
        levels = sorted(load // size for load, _ in heap)
        fill_level = min(
            (count + prefix_sum) // n
            for n, prefix_sum in enumerate(accumulate(levels), 1)
        )
        count -= sum(max(fill_level - level, 0) for level in levels)
        heap = sorted(
            (load + size * max(fill_level - load // size, 0), shard)
            for load, shard in heap
        )
    for _ in range(count):
        assign_to_least_loaded(heap, size)
    return heap
