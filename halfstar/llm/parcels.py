"""Helpers for shuffling small NumPy records in packed binary chunks, to reduce Spark's per-row overhead."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.arrays import records_to_binary, find_run_offsets
from halfstar.runtime import get_shuffle_partitions


def pack_records(
    keys: np.ndarray, records: np.ndarray, max_records: int
) -> tuple[np.ndarray, pa.BinaryArray]:
    """Pack records by key into chunks of at most ``max_records``. Return their first-record indices and the chunks."""
    order = np.argsort(keys, kind="stable")
    offsets = np.union1d(
        find_run_offsets(keys[order]), np.arange(0, len(keys), max_records)
    )
    return order[offsets[:-1]], records_to_binary(records.take(order, axis=0), offsets)


def map_groups(
    rows: DataFrame,
    key: str,
    work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Group rows by the integer column ``key`` and apply ``work`` to each group. Groups must be of bounded size.

    Groups are small relative to their compute cost, so the partition count is set explicitly rather than by data size.
    """

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            yield from (
                (keys[start], batch[start:end])
                for start, end in pairwise(find_run_offsets(keys).tolist())
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group_batches in groupby(split_by_key(batches), itemgetter(0)):
            yield from work(pa.concat_batches([batch for _, batch in group_batches]))

    partitioned = rows.repartition(get_shuffle_partitions(rows.sparkSession), key)
    return partitioned.sortWithinPartitions(key).mapInArrow(process_partition, schema)
