from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash

from halfstar.llm import jobs
from halfstar.llm.corpus import read_table
from halfstar.llm.fingerprints import (
    FULL_WEIGHT_FREQUENCY,
    FULL_WEIGHT_LENGTH,
    fingerprint_documents,
    search_fingerprints,
)
from halfstar.runtime import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, normal_words, read_table_rows
from tests.support import assert_rows_equal, get_query_plan

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def signed(bits):
    return bits - (bits >> 63 << 64)


def weighted_simhash(text):
    votes = [0] * 64
    for term, count in Counter(normal_words((text or "").lower())).items():
        weight = min(count, FULL_WEIGHT_FREQUENCY) * min(len(term), FULL_WEIGHT_LENGTH)
        term_hash = xxhash.xxh64_intdigest(term.encode(), 42)
        votes = [
            vote + (weight if term_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


def generate_fingerprint_clusters(seed, n_clusters, cluster_size, max_flips):
    """Generate clusters of unsigned fingerprints by flipping up to ``max_flips`` random bits of each centroid."""
    rng = random.Random(seed)
    centroids = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(n_clusters - 2))]
    return [
        centroid
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips)))
        for centroid in centroids
        for _ in range(cluster_size)
    ]


def test_job_matches_reference_simhash(spark, sample_dir):
    texts = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        jobs.fingerprint_corpus(spark, sample_dir),
        [(doc_id, f"{weighted_simhash(text):016x}") for doc_id, text in texts],
    )


def test_fingerprints_edge_cases_and_tied_votes_without_python_udfs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        (20, "tie one"),
        (21, "again " * 50 + "once " + "x" * 500),
    ]
    result_df = fingerprint_documents(documents(spark, texts), "term")
    assert_rows_equal(
        result_df.drop("text_hash"),
        [(doc_id, "term", signed(weighted_simhash(text))) for doc_id, text in texts],
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df))


def test_preserves_duplicate_rows_across_partitions(spark):
    texts = [(1, "the same words")] * 7 + [(None, None)] * 5
    result_df = fingerprint_documents(documents(spark, texts).repartition(3))
    assert_rows_equal(
        result_df.drop("text_hash"),
        [(doc_id, signed(weighted_simhash(text))) for doc_id, text in texts],
    )


def test_text_column_is_pruned_before_exploding_terms(spark, sample_dir):
    plan = get_query_plan(
        fingerprint_documents(read_table(spark, sample_dir, "documents"))
    )
    assert "text#" not in re.search(r"Generate.*\nInput.*", plan)[0]


@pytest.mark.parametrize(("radius", "key_blocks"), [(0, 1), (3, 3), (6, 1)])
def test_hamming_search_matches_brute_force(spark, radius, key_blocks):
    fingerprints = generate_fingerprint_clusters(radius, 6, 60, 5)
    corpus_df = create_small_dataframe(
        spark, [*enumerate(map(signed, fingerprints)), (999, None)], FINGERPRINT_SCHEMA
    )
    expected = {
        (
            signed(query),
            signed(candidate),
            (query ^ candidate).bit_count(),
            fingerprints.count(candidate),
            fingerprints.index(candidate),
        )
        for query in fingerprints[::3]
        for candidate in fingerprints
        if (query ^ candidate).bit_count() <= radius
    }
    assert_rows_equal(
        search_fingerprints(
            corpus_df.where("doc_id % 3 = 0"), corpus_df, radius, key_blocks
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    fingerprints_df = fingerprint_documents(documents(spark, []))
    assert (
        fingerprints_df.collect()
        == search_fingerprints(fingerprints_df, fingerprints_df).collect()
        == []
    )
