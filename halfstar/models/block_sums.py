"""Single-pass aggregation over rating blocks for all effects after the first.

A block holds all ratings of its users, so user effects can be subtracted locally and the residuals summed by the later
keys, such as age and year. The item effects are therefore joined to the blocks only once, however many effects follow.
Only hot users, whose ratings are split across several blocks, need their partial sums merged afterwards.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from halfstar.operators.blocks import Blocks
from halfstar.runtime import stash

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def can_sum_in_blocks(blocks: Blocks, effect: DataFrame, keys: Sequence[str]) -> bool:
    """Check that the blocks are packed and each key has a single integer type, which Arrow and Spark compare alike."""
    key_types = {
        (field.name, field.dataType)
        for field in (*blocks.schema, *effect.schema)
        if field.name in keys
    }
    return (
        len(key_types) == len(keys)
        and all(isinstance(data_type, IntegralType) for _, data_type in key_types)
        and blocks.are_packed
    )


def sum_in_blocks(
    blocks: Blocks, effect: DataFrame, keys: Sequence[str], mu: float, penalty: float
) -> tuple[DataFrame, DataFrame]:
    """Sum the ratings net of the first effect by the second key, and net of the first two by all later keys together.

    ``blocks`` must be partitioned by the second key. ``effect`` has the first key, its effect ``b`` and any later keys
    missing from the blocks. Both results have ``n`` and ``total``; the second may have several rows for the same keys.
    """
    first_key, second_key, *later_keys = keys
    column_types = {
        field.name: field.dataType.simpleString()
        for field in (*blocks.schema, *effect.schema)
    }
    output_fields = [
        *(f"`{key}` {column_types[key]}" for key in keys[1:]),
        "is_cut boolean",
        "n bigint",
        "total double",
    ]
    sums = stash(
        blocks.map_joined(
            effect,
            first_key,
            partial(_sum_block, second_key, later_keys, mu, penalty),
            ", ".join(output_fields),
        )
    )

    hot_key_sums = merge_partial_sums(sums.filter("is_cut"), second_key, *later_keys)
    key_window = Window.partitionBy(second_key)
    n = F.sum("n").over(key_window)
    total = F.sum("total").over(key_window)
    hot_key_residuals = hot_key_sums.select(
        *later_keys,
        "n",
        (F.col("total") - F.col("n") * (total - n * mu) / (n + penalty)).alias("total"),
    )
    return (
        sums.filter("is_cut IS NULL")
        .select(second_key, "n", "total")
        .union(merge_partial_sums(hot_key_sums, second_key)),
        sums.filter("NOT is_cut")
        .select(*later_keys, "n", "total")
        .union(hot_key_residuals),
    )


def merge_partial_sums(sums: DataFrame, *keys: str) -> DataFrame:
    """Merge partial sums into one ``n`` and ``total`` per combination of ``keys``."""
    return sums.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def _sum_block(
    key: str, later: Sequence[str], mu: float, penalty: float, rows: pa.Table
) -> pa.Table:
    """Aggregate one block's residuals by ``key`` and by the ``later`` keys.

    Rows with a null ``is_cut`` are the totals of ``key`` values contained entirely in this block. The other rows are
    grouped by the later keys, and also by ``key`` for values that are split across blocks.
    """
    is_split = rows["is_cut"]
    residuals = pc.subtract(rows["rating"].cast(pa.float64(), safe=False), rows["b"])
    totals = _sum_by_keys(rows.select([key, "is_cut"]), residuals)
    n = totals["n"].to_numpy()
    total = totals["total"].to_numpy()
    effects = pc.if_else(totals["is_cut"], 0.0, (total - n * mu) / (n + penalty))
    residuals = pc.subtract(
        residuals, effects.take(pc.index_in(rows[key], totals[key]))
    )
    later_key_sums = _sum_by_keys(
        rows.select([*later, "is_cut"]).add_column(
            0, key, pc.if_else(is_split, rows[key], None)
        ),
        residuals,
    )
    unsplit_totals = totals.filter(pc.invert(totals["is_cut"])).drop_columns("is_cut")
    return pa.concat_tables([later_key_sums, unsplit_totals], promote_options="default")


def _sum_by_keys(keys: pa.Table, values: pa.ChunkedArray) -> pa.Table:
    groups = keys.append_column("_value", values).group_by(
        keys.column_names, use_threads=False
    )
    sums = groups.aggregate([("_value", "count"), ("_value", "sum")])
    return sums.rename_columns({"_value_count": "n", "_value_sum": "total"})
