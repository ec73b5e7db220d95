from __future__ import annotations

import re
from itertools import accumulate, combinations
from operator import xor

import numpy as np
import pytest
import xxhash

from halfstar.llm import jobs
from halfstar.llm.bit_slices import to_bit_planes, find_pairs_within_radius
from halfstar.llm.block_tables import BlockTables
from halfstar.llm.hamming_groups import find_hamming_components
from halfstar.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from halfstar.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    MULTI_PARTITION_CONF,
    documents,
    find_connected_components,
    id_order,
    collect_with_passthrough_check,
    generate_text,
    read_table_rows,
)
from tests.llm.test_fingerprints import generate_fingerprint_clusters, signed
from tests.support import assert_rows_equal, get_sample_data_dir, session_settings

TEXTS = [
    *EDGE_CASE_TEXTS,
    (20, generate_text(6, 40_000) + " and one more line"),
    (21, "Two\x0bWORDS"),
    (22, "two words"),
    (23, "two words"),
    (24, "a tie of shingles"),
]


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def close_groups(fingerprints, radius=3):
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints, (pair for pair in pairs if xor(*pair).bit_count() <= radius)
    )


def brute_force_near_duplicates(texts):
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in texts]
    components = close_groups([simhash for _, simhash in rows])
    return [
        (
            doc_id,
            simhash,
            min(
                (
                    other_id
                    for other_id, other_hash in rows
                    if other_hash in components[simhash]
                ),
                key=id_order,
            ),
        )
        for doc_id, simhash in rows
    ]


def test_job_matches_brute_force(spark):
    data_dir = get_sample_data_dir("sf0.01")
    expected = brute_force_near_duplicates(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    assert_rows_equal(
        jobs.group_near_duplicates(spark, data_dir),
        [
            (doc_id, f"{simhash:016x}", component)
            for doc_id, simhash, component in expected
        ],
    )


def test_assigns_component_to_every_edge_case_row(spark, no_broadcasts):
    expected = [
        (doc_id, signed(simhash), component)
        for doc_id, simhash, component in brute_force_near_duplicates(TEXTS)
    ]
    assert_rows_equal(find_near_duplicate_groups(documents(spark, TEXTS)), expected)


def test_keeps_exactly_one_row_per_group(spark, either_join):
    expected = {
        row
        for row, (doc_id, _, component) in zip(
            TEXTS, brute_force_near_duplicates(TEXTS)
        )
        if doc_id == component
    }
    assert not {2, 20, 22} & {doc_id for doc_id, _ in expected}
    assert_rows_equal(
        collect_with_passthrough_check(drop_near_duplicates(documents(spark, TEXTS))),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("n_fingerprints", "n_tables"), [(0, 10), (10**9, 10), (10**12, 20), (10**14, 56)]
)
def test_table_count_scales_with_corpus_to_keep_buckets_small(n_fingerprints, n_tables):
    tables = BlockTables.cheapest(3, n_fingerprints)
    assert len(tables.masks) == n_tables
    assert n_fingerprints >> tables.key_bits < 2000


@pytest.mark.parametrize("key_blocks", [2, 3])
def test_components_are_complete_with_hot_buckets_and_long_chains(spark, key_blocks):
    chain = accumulate(
        (7 << 3 * step for step in range(21)), xor, initial=0x5A5A5A5A5A5A5A5A
    )
    fingerprints = {*generate_fingerprint_clusters(1, 3, 300, 5), *chain}
    points = create_small_dataframe(
        spark,
        [(signed(fingerprint),) * 2 for fingerprint in fingerprints],
        "id bigint, fingerprint bigint",
    )
    with session_settings(spark, MULTI_PARTITION_CONF):
        roots = find_hamming_components(
            points, BlockTables(3, key_blocks), 3, tile_rows=8
        ).collect()
    components = find_connected_components(
        fingerprints, ((node % 2**64, root % 2**64) for node, root in roots)
    )
    assert components == close_groups(fingerprints)
    assert len({root for _, root in roots}) == len(
        {min(component) for component in components.values() if len(component) > 1}
    )


def test_bit_planes_transpose_fingerprints():
    fingerprints = generate_fingerprint_clusters(2, 10, 7, 9)
    planes = to_bit_planes(np.array(fingerprints, np.uint64)).tolist()
    assert [
        sum((planes[bit][n // 64] >> n % 64 & 1) << bit for bit in range(64))
        for n in range(70)
    ] == fingerprints


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 63, 64])
def test_bit_sliced_distances_match_popcount(radius):
    fingerprints = generate_fingerprint_clusters(radius, 4, 50, 6)
    rng = np.random.default_rng(radius)
    starts, ends = rng.integers(0, 201, (2, 200))
    batches = find_pairs_within_radius(
        np.array(fingerprints, np.uint64), starts, ends, radius
    )
    actual = [
        pair
        for probes, targets in batches
        for pair in zip(probes.tolist(), targets.tolist())
    ]
    pairs = ((i, j) for i in range(200) for j in range(starts[i], ends[i]))
    assert actual == [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
