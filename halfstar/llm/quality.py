"""Quality filtering by importance resampling (Xie, Santurkar, Ma and Liang 2023).

Two generative models are fitted from hashed unigram and bigram counts: one on the target set (documents labelled good)
and one on the whole raw corpus. A document's importance weight is its likelihood ratio under the two models. Adding
Gumbel noise to the log weights and taking the top k samples k documents without replacement, with probability
proportional to their weights.

This scans the corpus twice and never shuffles it. The models have a fixed number of buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import mix64, segment_sums, rebatch_by_text_bytes
from halfstar.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_id,
    filter_documents,
    select_keyed_texts,
)
from halfstar.llm.words import WordSpans
from halfstar.operators.quantiles import exact_quantiles
from halfstar.runtime import stash

N_BUCKETS = 1 << 16
MAX_TARGET_DOCS = 200_000
# Additive smoothing for both sides of a bucket's ratio, so that rare n-grams are neutral rather than penalised.
PRIOR_COUNT = 20

# Log ratios are summed in fixed point at this resolution, so that weights do not depend on summation order.
_LOG_UNIT = 2.0**-24


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of target to raw probability, and the fraction of labelled documents that are good."""

    log_ratios: np.ndarray
    good_share: Fraction


def fit_importance_model(
    docs: DataFrame,
    labels: DataFrame,
    max_target_docs: int = MAX_TARGET_DOCS,
    n_buckets: int = N_BUCKETS,
) -> ImportanceModel:
    """Fit the raw model on all documents and the target model on those whose ``quality`` in ``labels`` is 1.

    The target set is a sample of at most ``max_target_docs`` ids, which bounds the broadcast size. Labels with a null
    id or quality are ignored, and the lowest quality is used if an id has several labels. If there are no labels, all
    n-grams are neutral and all documents are assumed to be good.
    """
    doc_labels = (
        labels.select(doc_id(), "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.expr("min(quality) = 1 AS good"))
    )
    n_labelled, n_good = doc_labels.agg(F.count("*"), F.count_if("good")).first()
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(n_good, 1)))
    target_ids = (
        doc_labels.filter(F.col("good") & (sample_key < max_target_docs))
        .orderBy(sample_key, "doc_id")
        .limit(max_target_docs)
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * n_buckets, np.int64)
        for batch in rebatch_by_text_bytes(batches):
            buckets, offsets = _hash_ngrams_to_buckets(batch["text"], n_buckets)
            shift = np.repeat(
                batch["good"].is_valid().to_numpy(zero_copy_only=False) * n_buckets,
                np.diff(offsets),
            )
            counts += np.bincount((buckets + shift).ravel(), minlength=len(counts))
        other_counts, good_counts = counts.reshape(2, -1)
        nonempty = np.flatnonzero(other_counts + good_counts)
        yield pa.record_batch(
            {
                "bucket": nonempty,
                "raw": (other_counts + good_counts)[nonempty],
                "target": good_counts[nonempty],
            }
        )

    flagged_texts = (
        select_keyed_texts(docs)
        .join(F.broadcast(target_ids), "doc_id", "left")
        .select("text", "good")
    )
    partial_counts = flagged_texts.mapInArrow(
        count_ngrams, "bucket bigint, raw bigint, target bigint"
    )
    totals = partial_counts.groupBy("bucket").sum("raw", "target").toArrow()
    buckets, raw_counts, target_counts = (
        column.to_numpy() for column in totals.columns
    )

    log_ratios = np.zeros(n_buckets)
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios[buckets] = np.log(
        (target_counts + PRIOR_COUNT) / (expected_counts + PRIOR_COUNT)
    )
    return ImportanceModel(
        log_ratios, Fraction(n_good, n_labelled) if n_labelled else Fraction(1)
    )


def compute_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and ``log_weight`` for every row: the sum of the log ratios of all its n-grams.

    Texts are not truncated and weights are not length-normalised. The weight is null for a null, empty or blank text.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(
        np.rint(model.log_ratios / _LOG_UNIT).astype(np.int64)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            buckets, offsets = _hash_ngrams_to_buckets(
                batch["text"], len(broadcast_ratios.value)
            )
            log_weights = (
                segment_sums(broadcast_ratios.value[buckets].sum(axis=0), offsets)
                * _LOG_UNIT
            )
            yield batch.select(DOC_KEY_COLUMNS).append_column(
                "log_weight", pa.array(log_weights, mask=np.diff(offsets) == 0)
            )

    return select_keyed_texts(docs).mapInArrow(
        score_batches, "doc_id bigint, text_hash bigint, log_weight double"
    )


def gumbel_top_k(
    weights: DataFrame, share: Fraction | float, seed: int = 1
) -> DataFrame:
    """Add ``gumbel_key`` and a ``keep`` flag that is true for the top ``share`` of rows by that key, rounded up.

    Rows with a null weight are not counted and never kept. The noise is a hash of the seed and the document key, so
    task retries are deterministic and duplicate rows get the same decision. The k-th key is found without a sort.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *DOC_KEY_COLUMNS), 12) + 0.5
    ) / 2.0**52
    scored = stash(
        weights.withColumn("gumbel_key", F.col("log_weight") - F.log(-F.log(uniform)))
    )
    n = scored.filter("gumbel_key IS NOT NULL").count()
    k = math.ceil(Fraction(str(share)) * n)
    if not k:
        return scored.withColumn("keep", F.lit(False))
    _, (threshold,) = exact_quantiles(
        scored, "gumbel_key", [Fraction(n - k, max(n - 1, 1))]
    )
    return scored.withColumn(
        "keep", F.coalesce(F.col("gumbel_key") >= threshold.floor, F.lit(False))
    )


def resample_documents(
    docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 1
) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS``, ``log_weight``, ``gumbel_key`` and ``keep`` for every row.

    Blank and null texts are rejected. ``share`` defaults to the fraction of labelled documents that are good.
    """
    model = fit_importance_model(docs, labels)
    return gumbel_top_k(
        compute_importance_weights(docs, model),
        model.good_share if share is None else share,
        seed,
    )


def filter_resampled_documents(
    docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 1
) -> DataFrame:
    """Return the rows that :func:`resample_documents` keeps, unchanged."""
    decisions = resample_documents(docs, labels, share, seed)
    return filter_documents(
        docs, decisions.filter("NOT keep"), "left_anti", keys_of=decisions
    )


def _hash_ngrams_to_buckets(
    texts: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two rows of buckets, for each word's unigram and the bigram ending at it, and the per-text offsets."""
    words = WordSpans.with_symbols(texts)
    hashes = words.hashes()
    prev_hashes = np.concatenate([np.zeros(1, np.uint64), hashes])
    prev_hashes[words.offsets] = 0
    # All repeated-word bigrams share one feature. Individually, they would be too rare to detect repetitive text.
    bigrams = np.where(
        prev_hashes[:-1] == hashes, 0, mix64(3 * prev_hashes[:-1] + hashes)
    )
    return ((np.stack([hashes, bigrams]) >> 32) * n_buckets >> 32).view(
        np.int64
    ), words.offsets
