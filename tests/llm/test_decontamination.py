from __future__ import annotations

import random
import time

import numpy as np
import pytest

from halfstar.llm import bloom, jobs
from halfstar.llm.decontamination import drop_contaminated, find_leaks
from halfstar.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    MULTI_PARTITION_CONF,
    documents,
    normal_words,
    collect_with_passthrough_check,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_sample_data_dir, session_settings

EDGE_CASE_ITEMS = [
    (1, None),
    (2, " ?! "),
    (3, "STRAßE, istanbul"),
    (4, generate_text(9, 20).upper().replace(" ", ",\n")),
    (4, generate_text(9, 20)),
    (5, generate_text(9, 20)),
    (None, generate_text(10, 5)),
    (6, " ".join(generate_text(6, 40_000).split()[-6:])),
    (7, generate_text(11, 90)),
    (8, " ".join(generate_text(7, 60).split()[-3:] + generate_text(8, 60).split()[:2])),
]


def make_benchmark_df(spark, items):
    return add_conflicting_columns(
        create_small_dataframe(spark, items, "item_id bigint, text string").coalesce(2)
    )


def brute_force_contamination(texts, items, threshold=0.8):
    def build_shingles(words, width):
        return set(zip(*(words[shift:] for shift in range(width))))

    distinct_items = {
        (item_id, tuple(words))
        for item_id, text in items
        if (words := normal_words(text))
    }
    shingled_items = [
        (item_id, width := min(5, len(words)), build_shingles(words, width))
        for item_id, words in distinct_items
    ]
    leaks = []
    for doc_id, text in set(texts):
        doc_shingles = {
            width: build_shingles(normal_words(text), width)
            for width in {width for _, width, _ in shingled_items}
        }
        overlaps = (
            (item_id, len(item_shingles & doc_shingles[width]), len(item_shingles))
            for item_id, width, item_shingles in shingled_items
        )
        leaks += [
            (doc_id, item_id, n_shared, size, n_shared / size)
            for item_id, n_shared, size in overlaps
            if n_shared / size >= threshold
        ]
    return leaks


def test_job_matches_brute_force(spark):
    data_dir = get_sample_data_dir("sf0.01")
    items = read_table_rows(data_dir, "benchmark", "item_id", "text")
    expected = brute_force_contamination(
        read_table_rows(data_dir, "documents", "doc_id", "text"), items
    )
    assert len(expected) > 10
    assert_rows_equal(jobs.find_benchmark_leaks(spark, data_dir), expected)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_detects_partial_leaks_near_threshold_across_document_sizes(spark, threshold):
    rng = random.Random(5)
    items = [
        (item_id, generate_text(item_id, rng.choice([9, 14, 24, 104, 504])))
        for item_id in range(40)
    ]
    texts = []
    for doc_id in range(160):
        words = items[doc_id % 40][1].split()
        leaked_words = words[
            : 4 + round((len(words) - 4) * threshold) - doc_id % 3 // 2
        ]
        texts.append(
            (
                doc_id,
                f"{generate_text(1000 + doc_id, 2 ** (doc_id % 14))} {' '.join(leaked_words)} {generate_text(2000 + doc_id, 3)}",
            )
        )
    expected = brute_force_contamination(texts, items, threshold)
    assert 60 < len(expected) < 120
    with session_settings(spark, MULTI_PARTITION_CONF):
        leaks_df = find_leaks(
            documents(spark, texts),
            make_benchmark_df(spark, items),
            threshold=threshold,
        )
        assert_rows_equal(leaks_df.drop("text_hash"), expected)


def test_shared_template_causes_no_false_negatives(spark):
    template = generate_text(1, 30)
    items = [
        (item_id, f"{template} {generate_text(100 + item_id, item_id)}")
        for item_id in range(40)
    ]
    texts = [
        (doc_id, f"{generate_text(200 + doc_id, 20)} {template}")
        for doc_id in range(30)
    ] + [(99, items[35][1])]
    expected = brute_force_contamination(texts, items)
    assert {item_id for _, item_id, *_ in expected} == {*range(7), 35}
    assert_rows_equal(
        find_leaks(documents(spark, texts), make_benchmark_df(spark, items)).drop(
            "text_hash"
        ),
        expected,
    )


def test_runtime_scales_sublinearly_with_leaked_items_per_document(spark):
    def measure_runtime(n_items):
        items = [(item_id, generate_text(item_id, 25)) for item_id in range(n_items)]
        docs_df = documents(spark, [(1, "\n".join(text for _, text in items))])
        start_time = time.monotonic()
        leaks = (
            find_leaks(docs_df, make_benchmark_df(spark, items))
            .select("item_id", "n_shared")
            .collect()
        )
        assert sorted(leaks) == [(item_id, 21) for item_id in range(n_items)]
        return time.monotonic() - start_time

    assert 5 * measure_runtime(50) > measure_runtime(5000)


def test_detects_and_drops_contaminated_edge_case_documents(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    benchmark_df = make_benchmark_df(spark, EDGE_CASE_ITEMS)
    expected = brute_force_contamination(EDGE_CASE_TEXTS, EDGE_CASE_ITEMS)
    assert {item_id for _, item_id, *_ in expected} == {3, 4, 5, 6, None}
    assert_rows_equal(find_leaks(docs_df, benchmark_df).drop("text_hash"), expected)
    clean_rows = [row for row in EDGE_CASE_TEXTS if row[0] not in (5, 6, 9, None)]
    assert_rows_equal(
        collect_with_passthrough_check(drop_contaminated(docs_df, benchmark_df)),
        clean_rows,
    )


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    assert (
        find_leaks(
            documents(spark, []), make_benchmark_df(spark, EDGE_CASE_ITEMS)
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, EDGE_CASE_TEXTS), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize(
    ("max_words", "false_share"), [(bloom.MAX_WORDS, 0.001), (128, 0.1)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives_even_when_undersized(
    spark, monkeypatch, max_words, false_share
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 21_000)
    bloom_filter = bloom.build_bloom_filter(
        create_small_dataframe(spark, zip(hashes[:1000].tolist()), "h bigint"), "h"
    )
    matches = bloom.may_contain(bloom_filter, hashes.view(np.uint64))
    assert (
        len(bloom_filter) <= max_words
        and matches[:1000].all()
        and matches[1000:].mean() < false_share
    )
