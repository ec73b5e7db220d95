from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from functools import cache

import pytest
import regex
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from halfstar.llm import jobs, quality
from halfstar.llm.corpus import read_table
from halfstar.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_with_passthrough_check,
    read_table_rows,
)
from tests.support import assert_rows_equal, get_sample_data_dir

LABEL_SCHEMA = "doc_id bigint, quality int"


def mix_hash(value):
    value %= 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


@cache
def word_hash(word):
    data = word.encode()
    chunk_hashes = {
        offset: mix_hash(int.from_bytes(data[offset : offset + 8], "little"))
        for offset in range(0, len(data), 8)
    }
    return (
        sum(
            mix_hash(value + offset) if offset else value
            for offset, value in chunk_hashes.items()
        )
        % 2**64
    )


def reference_ngram_buckets(text):
    unigrams = [
        word_hash(word)
        for word in regex.findall(r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+", text)
    ]
    bigrams = [
        0 if a == b else mix_hash(3 * a + b) for a, b in zip([0, *unigrams], unigrams)
    ]
    return [(ngram >> 32) * quality.N_BUCKETS >> 32 for ngram in unigrams + bigrams]


def reference_importance_sample(texts, labels, fraction, seed=1):
    """Return the document IDs selected by importance resampling, scoring one document at a time."""
    doc_buckets = {
        doc_id: reference_ngram_buckets(text) for doc_id, text in texts.items()
    }
    raw_counts = Counter(
        bucket for buckets in doc_buckets.values() for bucket in buckets
    )
    target_counts = Counter(
        bucket
        for doc_id, buckets in doc_buckets.items()
        if labels.get(doc_id)
        for bucket in buckets
    )
    scale = target_counts.total() / raw_counts.total()
    prior = quality.PRIOR_COUNT

    def compute_gumbel_key(doc_id):
        noise = 42
        text_hash = xxh64_intdigest(texts[doc_id].encode(), 42)
        for value, width in ((seed, 4), (doc_id, 8), (text_hash, 8)):
            noise = xxh64_intdigest(value.to_bytes(width, "little"), noise)
        log_weight = sum(
            math.log(
                (target_counts[bucket] + prior) / (raw_counts[bucket] * scale + prior)
            )
            for bucket in doc_buckets[doc_id]
        )
        return log_weight - math.log(-math.log(((noise >> 12) + 0.5) / 2**52))

    ranked = sorted(
        (doc_id for doc_id in texts if doc_buckets[doc_id]),
        key=compute_gumbel_key,
        reverse=True,
    )
    return set(ranked[: math.ceil(fraction * len(ranked))])


def test_job_matches_reference_sample(spark):
    data_dir = get_sample_data_dir("sf0.01")
    texts = dict(read_table_rows(data_dir, "documents", "doc_id", "text"))
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    half_sample = quality.resample_documents(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels")), 0.5
    )
    job_result = jobs.select_quality_documents(spark, data_dir)
    positive_fraction = Fraction(sum(labels.values()), len(labels))
    for result, fraction in ((job_result, positive_fraction), (half_sample, 0.5)):
        assert {
            row.doc_id for row in result.where("keep").collect()
        } == reference_importance_sample(texts, labels, fraction)


def test_recall_and_specificity_on_held_out_labels(spark):
    data_dir = get_sample_data_dir("sf0.1")
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    keep_by_id = dict(
        quality.resample_documents(docs, labels.where("doc_id % 2 = 0"))
        .select("doc_id", "keep")
        .collect()
    )
    confusion = Counter(
        (label, keep_by_id[doc_id])
        for doc_id, label in read_table_rows(data_dir, "labels", "doc_id", "quality")
        if doc_id % 2
    )
    assert confusion[1, True] / (confusion[1, True] + confusion[1, False]) > 0.98
    assert confusion[0, False] / (confusion[0, True] + confusion[0, False]) > 0.9


def test_weights_are_smoothed_unigram_and_bigram_likelihood_ratios(spark):
    texts = {
        1: "the cat sat down",
        2: "the dog sat",
        3: "BUY BUY now !!",
        4: "the cat " * 200,
        5: "dog dog",
    }

    def extract_ngrams(text):
        words = text.split()
        return words + [
            "repeat" if a == b else (a, b) for a, b in zip([None, *words], words)
        ]

    raw_counts, target_counts = (
        Counter(ngram for doc_id in doc_ids for ngram in extract_ngrams(texts[doc_id]))
        for doc_ids in (texts, (1, 2))
    )
    scale = target_counts.total() / raw_counts.total()
    prior = quality.PRIOR_COUNT

    def compute_log_weight(text):
        return sum(
            math.log(
                (target_counts[ngram] + prior) / (raw_counts[ngram] * scale + prior)
            )
            for ngram in extract_ngrams(text)
        )

    docs = documents(spark, texts.items())
    labels = create_small_dataframe(
        spark,
        [(1, 1), (1, 1), (2, 1), (3, 0), (3, 1), (4, None), (None, 1)],
        LABEL_SCHEMA,
    )
    model = quality.fit_importance_model(docs, labels)
    assert model.good_share == Fraction(2, 3)
    weights = quality.compute_importance_weights(docs, model).drop("text_hash")
    assert_rows_equal(
        weights,
        [(doc_id, compute_log_weight(text)) for doc_id, text in texts.items()],
        tolerance=1e-4,
    )


def test_target_model_uses_bounded_sample_and_raw_model_uses_full_corpus(spark):
    docs = documents(spark, [(n, f"word{n}") for n in range(40)])
    model = quality.fit_importance_model(
        docs,
        create_small_dataframe(spark, [(n, 1) for n in range(40)], LABEL_SCHEMA),
        10,
    )
    assert 0 < (model.log_ratios > 0).sum() <= 2 * 10
    assert (model.log_ratios != 0).sum() == 2 * 40


def test_gumbel_top_k_samples_exactly_k_rows_in_proportion_to_weight(spark):
    weights = spark.range(60_000).selectExpr(
        "id AS doc_id", "0L AS text_hash", "ln(1 + id % 2 * 2) AS log_weight"
    )
    result = quality.gumbel_top_k(weights, 0.02)
    sample = result.where("keep").toPandas()
    assert len(sample) == 1200
    assert (sample.doc_id % 2).mean() == pytest.approx(0.75, abs=0.04)
    assert (
        sample.gumbel_key.min()
        > result.where("NOT keep").agg(F.max("gumbel_key")).first()[0]
    )

    same_seed_sample, other_seed_sample = (
        quality.gumbel_top_k(weights.repartition(3), 0.02, seed)
        .where("keep")
        .toPandas()
        for seed in (1, 2)
    )
    assert (
        set(sample.doc_id)
        == set(same_seed_sample.doc_id)
        != set(other_seed_sample.doc_id)
    )


def test_drops_only_null_and_blank_texts_without_labels(spark, no_broadcasts):
    result = quality.filter_resampled_documents(
        documents(spark, EDGE_CASE_TEXTS),
        create_small_dataframe(spark, [], LABEL_SCHEMA),
    )
    assert_rows_equal(
        collect_with_passthrough_check(result),
        [row for row in EDGE_CASE_TEXTS if row[1] and row[1].strip()],
    )


def test_keeps_all_duplicate_rows_tied_at_cutoff(spark):
    docs = documents(spark, [(1, "same text")] * 4)
    labels = create_small_dataframe(spark, [(1, 1)], LABEL_SCHEMA)
    assert quality.filter_resampled_documents(docs, labels, share=0.5).count() == 4
    assert quality.filter_resampled_documents(docs, labels, share=0).count() == 0


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.resample_documents(
            documents(spark, []), create_small_dataframe(spark, [(1, 1)], LABEL_SCHEMA)
        ).collect()
        == []
    )
