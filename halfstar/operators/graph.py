"""Algorithms on the bipartite user-item rating graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.components import find_component_roots, replace_nodes
from halfstar.operators.lookup import Lookup, select_with_salt_id
from halfstar.operators.pairs import PAIR_KEYS, distinct_pairs, drop_null_ids
from halfstar.runtime import materialize, stash


def compute_k_core(ratings: DataFrame, min_degree: int = 20) -> DataFrame:
    """Return the largest subgraph whose nodes all have at least ``min_degree`` edges, as (kind, key_value, n_links).

    The edge list is never rewritten. Each iteration looks up only the edges of the nodes just removed
    and decrements their neighbours' degrees.
    """
    edges = stash(distinct_pairs(ratings)).selectExpr(
        "stack(2, true, user_id, item_id, false, item_id, user_id) AS (is_user, id, neighbour)"
    )
    nodes = materialize(
        edges.groupBy("is_user", "id").agg(F.count("*").alias("n_links"))
    )
    below_min = F.col("n_links") < min_degree
    while (
        removed := Lookup(nodes.filter(below_min).drop("n_links"), "is_user", "id")
    ).size.n_rows:
        deltas = removed.join(edges, "left_semi").selectExpr(
            "NOT is_user", "neighbour", "-1"
        )
        degrees = (
            nodes.filter(~below_min)
            .union(deltas)
            .groupBy("is_user", "id")
            .agg(F.sum("n_links").alias("n_links"))
        )
        nodes = materialize(degrees.filter("n_links > 0"))
    return nodes.selectExpr(
        "IF(is_user, 'user', 'item') AS kind", "id AS key_value", "n_links"
    )


def connected_components(ratings: DataFrame) -> DataFrame:
    """Return the component of every user and item with an edge, as (kind, key_value, component, n_users, n_items).

    A component is labelled with its lowest user id. Each item is first contracted into its lowest user id, which
    leaves a smaller, user-only graph.
    """
    edges = select_with_salt_id(drop_null_ids(ratings), *PAIR_KEYS)
    item_nodes = materialize(
        edges.groupBy("item_id").agg(F.min("user_id").alias("node"))
    )
    user_edges = materialize(
        Lookup(item_nodes, "item_id")
        .join(edges, "inner")
        .select("user_id", "node")
        .distinct()
    )
    roots = find_component_roots(user_edges.filter("user_id != node"))

    user_nodes = user_edges.selectExpr(
        "'user' AS kind", "user_id AS key_value", "user_id AS node"
    ).distinct()
    nodes = user_nodes.union(item_nodes.selectExpr("'item'", "item_id", "node"))
    labelled = materialize(replace_nodes(nodes, roots, "node"))
    component_stats = labelled.groupBy("node").agg(
        F.expr("min(IF(kind = 'user', key_value, NULL)) AS component"),
        F.expr("count_if(kind = 'user') AS n_users"),
        F.expr("count_if(kind = 'item') AS n_items"),
    )
    return Lookup.of(component_stats, "node").join(labelled).drop("node")
