"""Connected components by iterative graph contraction, for graphs of any size and shape.

In each iteration, every task finds the local components (``piece``) of each Arrow batch it reads and labels each with
one of its nodes. A node that belongs to several local components links them, and these links become the edges of the
next iteration, so the edge count never grows. Labels are chosen in a new random order each time, so that even a long
chain converges in a logarithmic number of iterations (Boegeholz, Brand and Todor 2020).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup
from halfstar.runtime import stash

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to its component's root, as (node, root). ``edges`` must have two non-null integer columns."""
    edges = edges.toDF("a", "b").selectExpr("bigint(a) AS a", "bigint(b) AS b")
    root_mappings = []
    while not root_mappings or not edges.isEmpty():
        # The first iteration keeps the input partitioning, so that the edges are reduced before any shuffle.
        seed = len(root_mappings)
        contracted = stash(
            _contract_edges(
                _repartition_edges(edges, seed) if root_mappings else edges, seed
            )
        )
        root_mappings.append(contracted.filter("is_first").select("node", "root"))
        edges = contracted.filter("piece != root").selectExpr("piece AS a", "root AS b")

    roots = root_mappings.pop()
    while root_mappings:
        roots = stash(replace_nodes(root_mappings.pop(), roots, "root"))
    return roots


def replace_nodes(df: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its root. An isolated node is its own root."""
    joined = Lookup(roots.toDF(column, "_root"), column).join(df)
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each ``a`` with its ``b`` and return the updated ``roots``, the lowest index in each node's component."""
    while (unmerged := roots[a] != roots[b]).any():
        a = roots[a[unmerged]]
        b = roots[b[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _node_hash(column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), column)


def _repartition_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Partition edges by the endpoint with the higher hash.

    Co-location is not required for correctness, so Spark may split the skewed partition of a high-degree node.
    """
    endpoints = F.when(
        _node_hash("a", seed) > _node_hash("b", seed), F.array("a", "b")
    ).otherwise(F.array("b", "a"))
    return edges.select(endpoints[0].alias("a"), endpoints[1].alias("b")).hint(
        "rebalance", "a"
    )


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return one row per node and local component, with the node's first component in hash order as its ``root``."""
    # Sort in a total order so that a retried task produces the same batches and component labels.
    ordered = edges.sortWithinPartitions("a", "b").withColumns(
        {f"order_{end}": _node_hash(end, seed) for end in "ab"}
    )
    by_node = Window.partitionBy("node").orderBy(_node_hash("piece", seed))
    return ordered.mapInArrow(_pieces, "node bigint, piece bigint").withColumns(
        {
            "root": F.first("piece").over(by_node),
            "is_first": F.row_number().over(by_node) == 1,
        }
    )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, hash_a, hash_b = (column.to_numpy() for column in batch.columns)
        _, first_idx, node_idx = np.unique(
            np.concatenate([hash_a, hash_b]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_idx]
        roots = merge_roots(
            np.arange(len(nodes)), node_idx[: len(a)], node_idx[len(a) :]
        )
        yield pa.record_batch({"node": nodes, "piece": nodes[roots]})
