from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm import jobs
from halfstar.llm.sharding import (
    assign_shards,
    assign_equal_size_groups,
    assign_to_least_loaded,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    MULTI_PARTITION_CONF,
    documents,
    read_table_rows,
)
from tests.support import assert_rows_equal, session_settings


def reference_shard_assignment(texts, n_shards):
    """Return (doc_id, size, text_crc32, shard, slot) rows from a single greedy pass over all groups."""
    groups = defaultdict(list)
    for doc_id, text in texts:
        content = (text or "").encode()
        groups[hashlib.sha256(content).digest()].append(
            (doc_id, len(content) + 1, zlib.crc32(content))
        )
    sizes = {key: sum(row[1] for row in rows) for key, rows in groups.items()}
    loads = [0] * n_shards
    shards = [[] for _ in range(n_shards)]
    for key in sorted(groups, key=lambda key: (-sizes[key], key)):
        shard = loads.index(min(loads))
        loads[shard] += sizes[key]
        shards[shard].append(key)

    def iter_sorted_rows(keys):
        for key in sorted(keys):
            yield from sorted(groups[key], key=lambda row: (row[0] is not None, row[0]))

    return [
        (*row, shard, slot)
        for shard, keys in enumerate(shards)
        for slot, row in enumerate(iter_sorted_rows(keys))
    ]


def test_job_matches_reference_and_balances_shard_sizes(spark, sample_dir):
    result = jobs.shard_documents(spark, sample_dir)
    expected = reference_shard_assignment(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 16
    )
    assert_rows_equal(result, [(*row[:3], "bytes", *row[3:], None) for row in expected])
    loads = result.toPandas().groupby("shard")["size"].sum()
    assert len(loads) == 16 and loads.median() < 1.01 * loads.min()


def test_range_partitioned_assignment_matches_reference_with_ties_and_hot_key(spark):
    rng = random.Random(3)
    texts = [
        (n, f"{n:04}" + "x" * rng.choice([0, 0, 0, 3, rng.randrange(200)]))
        for n in range(1500)
    ]
    texts += [(n, "one hot text") for n in range(2000, 2750)]
    with session_settings(
        spark, MULTI_PARTITION_CONF | {"spark.sql.shuffle.partitions": "7"}
    ):
        assert_rows_equal(
            assign_shards(documents(spark, texts), 5),
            reference_shard_assignment(texts, 5),
        )


@pytest.mark.parametrize("n_shards", [1, 40])
def test_assigns_slot_to_every_edge_case_row(spark, n_shards):
    assert_rows_equal(
        assign_shards(documents(spark, EDGE_CASE_TEXTS), n_shards),
        reference_shard_assignment(EDGE_CASE_TEXTS, n_shards),
    )


def test_colocates_rows_by_custom_key(spark):
    docs = documents(spark, [(n, "x" * n) for n in range(30)]).withColumn(
        "host", F.expr("nullif(doc_id % 3, 0)")
    )
    assignments = {
        (row.doc_id % 3, row.shard) for row in assign_shards(docs, 3, "host").collect()
    }
    assert assignments == {(2, 0), (1, 1), (0, 2)}


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []


@given(
    st.lists(st.integers(0, 300), min_size=1, max_size=6),
    st.integers(1, 20),
    st.integers(0, 200),
)
def test_bulk_assignment_of_equal_size_groups_matches_sequential_assignment(
    loads, size, count
):
    heap = sorted((load, shard) for shard, load in enumerate(loads))
    bulk_heap = assign_equal_size_groups(heap, size, count)
    for _ in range(count):
        assign_to_least_loaded(heap, size)
    assert sorted(bulk_heap) == sorted(heap)
