"""Compressed columnar shuffles for large numbers of narrow rows.

Spark's shuffle is row-based, so rows of a few numeric columns take about three times their on-disk size. Here each
task packs rows with the same destination into a small in-memory Parquet file, and Spark shuffles these binary
payloads (the ``parcel`` column) instead.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of bytes a task buffers before packing.
PACKED_BYTES = 32 << 20
# With more partitions, each payload would hold too few rows to amortize the Parquet metadata overhead.
MAX_PACKED_PARTITIONS = 1 << 12


def repartition_packed(
    df: DataFrame, n_partitions: int, key: str, order: str
) -> DataFrame:
    """Repartition like ``df.repartition(n_partitions, key)``, for a key with about one distinct value per partition.

    Packed rows are shuffled and returned in runs sorted by ``order``, so its repeated values compress very well.
    """
    if not should_pack(n_partitions):
        return df.repartition(n_partitions, key)
    return (
        pack_rows(df, key, order)
        .repartition(n_partitions, key)
        .mapInArrow(_unpack_batches, df.schema)
    )


def should_pack(n_partitions: int) -> bool:
    return 1 < n_partitions <= MAX_PACKED_PARTITIONS


def pack_rows(df: DataFrame, key: str, order: str) -> DataFrame:
    """Pack rows into Parquet payloads with columns (``key``, parcel). A key may have several payloads."""
    return df.mapInArrow(
        partial(_pack_batches, key, order),
        f"`{key}` {dict(df.dtypes)[key]}, parcel binary",
    )


def map_joined_blocks(
    packed: DataFrame,
    table: DataFrame,
    key: str,
    shard: Column,
    n_partitions: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Left-join each block of ``packed`` to ``table``, which has one row per ``key``, and apply ``func`` to the result.

    ``shard`` hashes each key to a shard of the table, and a block requests each of its distinct keys from that shard
    once. Requests and responses are also packed. The join is null-safe. A task holds one block or shard at a time.
    """
    block_col = packed.columns[0]

    def group_by(df: DataFrame, column: str) -> GroupedData:
        return df.repartition(n_partitions, column).groupBy(column)

    def build_requests(block: pa.Table) -> pa.Table:
        distinct_keys = pc.unique(_read_payloads(block, [key])[key])
        return pa.table(
            {
                block_col: pa.repeat(block[block_col][0], len(distinct_keys)),
                key: distinct_keys,
            }
        )

    def build_responses(requests: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(requests):
            return pa.table({})
        return pa.Table.from_batches(
            _pack_batches(
                block_col,
                key,
                _join_arrow_tables(
                    _read_payloads(requests), rows, key, "_home"
                ).to_batches(),
            )
        )

    def join_and_apply(block: pa.Table, responses: pa.Table) -> pa.Table:
        return func(
            _join_arrow_tables(
                _read_payloads(block).drop_columns(block_col),
                _read_payloads(responses),
                key,
                block_col,
            )
        )

    block_keys = packed.groupBy(block_col).applyInArrow(
        build_requests,
        packed.select(block_col).schema.add(key, table.schema[key].dataType),
    )
    requests = pack_rows(block_keys.withColumn("_home", shard), "_home", key)
    shards = group_by(requests, "_home").cogroup(
        group_by(table.withColumn("_home", shard), "_home")
    )
    responses = shards.applyInArrow(build_responses, packed.schema)
    return (
        packed.groupBy(block_col)
        .cogroup(group_by(responses, block_col))
        .applyInArrow(join_and_apply, schema)
    )


def _join_arrow_tables(
    left: pa.Table, right: pa.Table, key: str, partition_col: str
) -> pa.Table:
    matched = right.drop_columns([key, partition_col]).take(
        pc.index_in(left[key], right[key])
    )
    return pa.table(
        [*left.columns, *matched.columns], [*left.column_names, *matched.column_names]
    )


def _read_payloads(packed: pa.Table, columns: list[str] | None = None) -> pa.Table:
    files = (
        pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
        for payload in packed["parcel"]
    )
    return pa.concat_tables(file.read(columns, use_threads=False) for file in files)


def _pack_batches(
    key: str, order: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _coalesce_batches(batches):
        int_cols = [
            field.name for field in table.schema if pa.types.is_integer(field.type)
        ]
        other_cols = [name for name in table.column_names if name not in int_cols]
        table, start = table.sort_by(key), 0
        runs = pc.run_end_encode(table[key].combine_chunks())
        payloads = []
        for end in runs.run_ends.to_pylist():
            group = table[start:end].sort_by(order)
            sink = pa.BufferOutputStream()
            start = end
            pq.write_table(
                group,
                sink,
                compression="zstd",
                use_byte_stream_split=int_cols,
                use_dictionary=other_cols,
            )
            payloads.append(sink.getvalue().to_pybytes())
        yield pa.record_batch({key: runs.values, "parcel": payloads})


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered, n_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= PACKED_BYTES:
            yield pa.Table.from_batches(buffered).combine_chunks()
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["parcel"]:
            yield from pq.ParquetFile(
                pa.BufferReader(payload.as_buffer())
            ).iter_batches(use_threads=False)
