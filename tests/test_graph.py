from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from halfstar.operators.graph import connected_components, compute_k_core
from halfstar.plans import connectivity
from halfstar.runtime import create_small_dataframe
from tests.support import assert_rows_equal, rows_of, run_sql, session_settings

SCHEMA = "user_id bigint, item_id bigint"
EDGES_SQL = "SELECT DISTINCT user_id, item_id FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL"


def reference_k_core(edges, min_degree):
    edges = set(edges)
    while True:
        user_degrees, item_degrees = Counter(user for user, _ in edges), Counter(
            item for _, item in edges
        )
        remaining_edges = {
            (user, item)
            for user, item in edges
            if min(user_degrees[user], item_degrees[item]) >= min_degree
        }
        if remaining_edges == edges:
            return [("user", *entry) for entry in user_degrees.items()] + [
                ("item", *entry) for entry in item_degrees.items()
            ]
        edges = remaining_edges


def reference_connected_components(edges):
    neighbours = defaultdict(set)
    for user, item in edges:
        neighbours["user", user].add(("item", item))
        neighbours["item", item].add(("user", user))
    rows, unvisited = [], set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - component
        ):
            component = component | frontier
        unvisited -= component
        users = [node_id for node_type, node_id in component if node_type == "user"]
        rows += [
            (*node, min(users), len(users), len(component) - len(users))
            for node in component
        ]
    return rows


def test_k_core_matches_iterative_peeling(spark, data_dir):
    assert_rows_equal(
        connectivity.min_support_core(spark, data_dir),
        reference_k_core(rows_of(run_sql(EDGES_SQL, data_dir)), 20),
    )


def test_k_core_iteratively_prunes_dangling_chain(spark):
    cycle = [(1, 1), (1, 2), (2, 1), (2, 2)]
    chain = [(n + 1, n + step) for n in range(2, 7) for step in (0, 1)]
    ratings_df = create_small_dataframe(
        spark, [*cycle, *chain, *chain, (None, 7), (7, None)], SCHEMA
    )
    assert_rows_equal(compute_k_core(ratings_df, 2), reference_k_core(cycle, 2))
    assert compute_k_core(ratings_df, 3).isEmpty()


def test_connected_components_match_breadth_first_search(spark, data_dir):
    edges = rows_of(run_sql(f"{EDGES_SQL} AND isfinite(rating)", data_dir))
    assert_rows_equal(
        connectivity.rating_graph_components(spark, data_dir),
        reference_connected_components(edges),
    )


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_contraction_merges_long_chains_across_partitions_and_batches(
    spark, batch_rows
):
    node_ids = random.Random(4).sample(range(-(10**6), 10**6), 400)
    edges = [
        (node_ids[n + step], node_ids[n])
        for n in range(399)
        if n % 150 != 149
        for step in (0, 1)
    ]
    edges += [
        (2**63 - 1, 2**63 - 1),
        *((user, 2**40) for user in range(2**40, 2**40 + 200)),
    ]
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    with session_settings(spark, settings):
        assert_rows_equal(
            connected_components(create_small_dataframe(spark, edges, SCHEMA)),
            reference_connected_components(edges),
        )
