from __future__ import annotations

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa

from halfstar.llm import incidence, jaccard_join, jobs
from halfstar.llm.jaccard_join import find_jaccard_components, count_overlaps
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    MULTI_PARTITION_CONF,
    documents,
    find_connected_components,
    id_order,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows_equal, get_sample_data_dir, session_settings


def brute_force_jaccard_components(texts, width=5, percent=80):
    """Return (doc_id, n_shingles, component_id) rows by comparing all pairs of shingle sets."""
    shingle_sets = []
    for _, text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            set(
                map(
                    b" ".join,
                    zip(*(words[shift:] for shift in range(min(width, len(words))))),
                )
            )
        )

    def is_similar(left, right):
        min_size, max_size = sorted([len(left), len(right)])
        n_shared = 100 * min_size >= percent * max_size and len(left & right)
        return n_shared and 100 * n_shared >= percent * (min_size + max_size - n_shared)

    indices = range(len(texts))
    components = find_connected_components(
        indices,
        [
            (i, j)
            for i, j in combinations(indices, 2)
            if is_similar(shingle_sets[i], shingle_sets[j])
        ],
    )
    return [
        (
            texts[i][0],
            len(shingle_sets[i]),
            min((texts[j][0] for j in components[i]), key=id_order),
        )
        for i in indices
    ]


def test_job_matches_brute_force(spark):
    data_dir = get_sample_data_dir("sf0.01")
    expected = brute_force_jaccard_components(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    assert sum(doc_id != component for doc_id, _, component in expected) > 50
    assert_rows_equal(jobs.join_similar_documents(spark, data_dir), expected)


def test_blocking_preserves_edges_for_clusters_chains_and_boilerplate(
    spark, monkeypatch
):
    monkeypatch.setattr(incidence, "ENTRIES_PER_PASS", 10_000)
    monkeypatch.setattr(incidence, "SAMPLE_ONE_IN", 4)
    monkeypatch.setattr(incidence, "MAX_COMMON_COLUMNS", 130)
    rng = random.Random(4)
    template = generate_text(1, 100).split()
    source_words = generate_text(2, 400).split()

    def make_variant(suffix):
        changed_positions = rng.sample(range(100), rng.randint(1, 3))
        return " ".join(
            f"{word}{suffix}" if position in changed_positions else word
            for position, word in enumerate(template)
        )

    texts = [make_variant(i) for i in range(120)]
    texts += [
        " ".join(source_words[start : start + 60])
        for start in rng.sample(range(340), 70)
    ]
    texts += [
        f"{generate_text(3, 60)} {generate_text(100 + i, 1 + i % 12)}"
        for i in range(50)
    ]
    texts = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = brute_force_jaccard_components(texts)
    assert 40 < len({component for *_, component in expected}) < 120
    with session_settings(spark, MULTI_PARTITION_CONF):
        assert_rows_equal(
            find_jaccard_components(documents(spark, texts), block_rows=8), expected
        )


def test_prunes_comparisons_between_dissimilar_texts_sharing_a_template(
    spark, monkeypatch
):
    # No two texts built on the same template meet the threshold. Those built on the second template do match the
    # template-only document, with the longest of them exactly at the threshold.
    texts = [
        (i, f"{generate_text(i % 2, 104)} {generate_text(100 + i, 13 + i % 13)}")
        for i in range(400)
    ] + [(400, generate_text(1, 104))]
    expected = brute_force_jaccard_components(texts)
    assert len({component for *_, component in expected}) == 201
    monkeypatch.setattr(
        jaccard_join, "_tile_links", mock.Mock(wraps=jaccard_join._tile_links)
    )
    assert_rows_equal(
        find_jaccard_components(documents(spark, texts), block_rows=8), expected
    )
    assert jaccard_join._tile_links.call_args.args[0].count() < len(texts)


def test_size_filter_preserves_edges_in_off_diagonal_tiles(spark):
    rng = random.Random(12)
    source_words = generate_text(5, 300).split()
    texts = [
        (doc_id, " ".join(source_words[rng.randrange(280) :][: rng.randint(8, 30)]))
        for doc_id in range(400)
    ]
    expected = brute_force_jaccard_components(texts)
    assert 100 < len({component for *_, component in expected}) < 350
    assert_rows_equal(
        find_jaccard_components(documents(spark, texts), block_rows=1), expected
    )


def test_handles_edge_cases_short_texts_and_threshold_boundary(spark):
    words = generate_text(30, 104).split()
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    short_texts = [
        "one two",
        "ONE\ttwo\x0b",
        "two one",
        "one two\x00",
        "one\xa0two",
        "É",
        "é",
        "a " * 5,
        "a " * 9,
        "a a",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *enumerate(
            [
                " ".join(words),
                at_threshold,
                below_threshold,
                *short_texts,
                generate_text(6, 39_000),
            ],
            30,
        ),
    ]
    expected = brute_force_jaccard_components(texts)
    assert {(31, 80, 30), (32, 79, 32), (34, 1, 33), (2, 0, 2), (43, 38_996, 6)} <= set(
        expected
    )
    assert_rows_equal(find_jaccard_components(documents(spark, texts)), expected)


def test_supports_custom_shingle_size_and_threshold(spark):
    rng = random.Random(8)
    texts = [
        (doc_id, " ".join(rng.choices("abcde", k=rng.randint(1, 12))))
        for doc_id in range(150)
    ]
    expected = brute_force_jaccard_components(texts, width=2, percent=55)
    assert 30 < len({component for *_, component in expected}) < 130
    assert_rows_equal(
        find_jaccard_components(
            documents(spark, texts), shingle_words=2, threshold=0.55
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_jaccard_components(documents(spark, [])).collect() == []


def test_count_overlaps_matches_dense_matrix_product(monkeypatch):
    monkeypatch.setattr(jaccard_join, "_CELLS_PER_STEP", 500)
    rng = np.random.default_rng(1)
    matrix = rng.random((150, 400)) < rng.random(400) ** 4
    left, right = (
        pa.array([np.flatnonzero(row).tolist() for row in rows])
        for rows in (matrix[:60], matrix[60:])
    )
    assert (
        count_overlaps(left, right) == matrix[:60].astype(int) @ matrix[60:].T
    ).all()
