"""Benchmark contamination detection using size-partitioned MinHash containment search.

A benchmark item has leaked into a document if the document contains at least a ``threshold`` fraction of the item's
distinct word shingles. For a short item and a long document the Jaccard similarity is tiny, so no single signature
length suits all documents. Documents are therefore partitioned by size in powers of two, and each partition's upper
bound converts the containment threshold into the number of MinHash slots needed to detect a leak (Zhu, Nargesian, Pu
and Miller 2016).

Signatures use one permutation hashing (Li, Owen and Zhang 2012): with 2^b slots, the top b bits of a shingle's hash
select its slot, and each slot keeps its minimum. A minimum remains a minimum as b grows, so it is stored once, with the
smallest such b as its ``depth``, and a single table of item signatures serves all partitions.

A document and an item that collide in a slot form a candidate pair, which is verified against the actual shingles. The
corpus is scanned once and prefiltered with a Bloom filter of the item signatures. Instead of its full text, each
remaining document carries a ``quotes`` column with only the shingles that may occur in some item. The cost of verifying
a pair is therefore proportional to the item length, regardless of the document length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.arrays import mix64, counts_to_offsets, rebatch_by_text_bytes
from halfstar.llm.bloom import build_bloom_filter, may_contain
from halfstar.llm.corpus import (
    DOC_KEY_COLUMNS,
    filter_documents,
    select_keyed_texts,
    sanitize_text,
)
from halfstar.llm.words import WordSpans
from halfstar.operators.lookup import Lookup, salted_many_to_many_join
from halfstar.runtime import stash

SHINGLE_WORDS = 5
CONTAINMENT_THRESHOLD = 0.8
FALSE_NEGATIVE_RATE = 1e-6
# Shingles in more items than this (e.g. question templates) are not probed if the item's other shingles suffice.
COMMON_ITEM_THRESHOLD = 16

_SIGNATURE_SCHEMA = "n_shingles bigint, hashes array<bigint>, depths array<bigint>"
_EXPLODE_SLOTS_EXPR = "inline(arrays_zip(hashes, depths))"
_POWERS_OF_TWO = np.uint64(1) << np.arange(64, dtype=np.uint64)


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = CONTAINMENT_THRESHOLD,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Find benchmark items contained in documents, returning one row per document and leaked item.

    The output columns are ``DOC_KEY_COLUMNS``, ``item_id``, ``n_shared``, ``n_shingles`` and ``containment``.

    ``benchmark_df`` must have ``item_id`` and ``text``. Words are lowercased runs of letters, marks and digits. An item
    shorter than one shingle must occur in full, and null texts or texts without words never match. Duplicate rows in
    either input count once, and a null ``item_id`` is preserved. A leak exactly at the threshold is missed with
    probability below ``false_negative_rate``; there are no false positives. Runtime is linear in the document length,
    even for a very long document that contains many items.
    """
    if not (0 < threshold <= 1 and 0 < false_negative_rate < 1 and shingle_words > 0):
        raise ValueError(
            "threshold must lie in (0, 1], miss_rate in (0, 1), and a shingle needs at least one word"
        )
    item_texts_df = benchmark_df.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    )
    schema = f"item_id bigint, text string, width int, shingles array<string>, {_SIGNATURE_SCHEMA}"
    signatures_df = item_texts_df.mapInArrow(
        partial(_compute_item_signatures, shingle_words), schema
    )
    keyed_items_df = stash(
        signatures_df.selectExpr("*", "unhex(md5(text)) AS item").drop("text")
    )
    items_df = stash(keyed_items_df.drop("item_id").dropDuplicates(["item"]))

    item_slots_df = stash(_select_probe_slots(items_df, threshold))
    widths = [row.width for row in items_df.select("width").distinct().collect()]
    filters = build_bloom_filter(item_slots_df, "hash"), build_bloom_filter(
        items_df.selectExpr("explode(hashes) AS hash"), "hash"
    )
    compute_doc_signatures = partial(
        _compute_candidate_signatures,
        widths,
        docs_df.sparkSession.sparkContext.broadcast(filters),
    )
    signatures_df = select_keyed_texts(docs_df).mapInArrow(
        compute_doc_signatures,
        f"doc_id bigint, text_hash bigint, quotes array<string>, {_SIGNATURE_SCHEMA}",
    )
    candidate_docs_df = stash(signatures_df.dropDuplicates(DOC_KEY_COLUMNS))

    candidate_pairs_df = stash(
        _candidates(candidate_docs_df, item_slots_df, false_negative_rate)
    )
    verified_df = stash(
        _count_shared_shingles(candidate_pairs_df, items_df, candidate_docs_df)
    ).filter(f"n_shared >= {_min_overlap_expr(threshold)}")
    leaks_df = (
        Lookup(keyed_items_df.select("item", "item_id"), "item")
        .join(verified_df, "inner")
        .distinct()
    )
    return leaks_df.selectExpr(
        *DOC_KEY_COLUMNS,
        "item_id",
        "n_shared",
        "n_shingles",
        "n_shared / n_shingles AS containment",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`. Other rows, including duplicates, are returned unchanged."""
    leaks_df = find_leaks(docs_df, benchmark_df, shingle_words, threshold)
    return filter_documents(
        docs_df, stash(leaks_df.select(*DOC_KEY_COLUMNS).distinct()), "left_anti"
    )


def _min_overlap_expr(threshold: float) -> str:
    return f"greatest(ceil(round(n_shingles * {float(threshold)}D, 6)), 1)"


def _select_probe_slots(items_df: DataFrame, threshold: float) -> DataFrame:
    """Select each item's MinHash values except the most common. ``n_sure`` is how many of them any leak must share."""
    slots_df = items_df.selectExpr(
        "item",
        "n_shingles AS item_size",
        f"{_min_overlap_expr(threshold)} AS needed",
        _EXPLODE_SLOTS_EXPR,
    )
    slots_df = slots_df.withColumnsRenamed({"hashes": "hash", "depths": "item_depth"})
    common_hash_lookup = Lookup(
        stash(
            slots_df.groupBy("hash").count().filter(f"count > {COMMON_ITEM_THRESHOLD}")
        ),
        "hash",
    )
    item_window = Window.partitionBy("item")
    frequency_rank = F.row_number().over(item_window.orderBy(F.desc("count"), "hash"))
    flagged_df = common_hash_lookup.join(slots_df).withColumn(
        "skipped", F.isnotnull("count") & (frequency_rank < F.col("needed"))
    )
    with_overlap_df = flagged_df.withColumn(
        "n_sure", F.col("needed") - F.count_if("skipped").over(item_window)
    )
    return with_overlap_df.filter("NOT skipped").select(
        "hash", "item", "item_size", "item_depth", "n_sure"
    )


def _candidates(
    candidate_docs_df: DataFrame, item_slots_df: DataFrame, false_negative_rate: float
) -> DataFrame:
    """Return the document-item pairs that collide in a slot at the signature length of the document's size partition.

    With m slots and u shingles in total, a shared shingle is displaced by a smaller hash with probability below
    u / (u + m). The signature length is the smallest for which the probability of displacing all ``n_sure`` shared
    shingles is at most ``false_negative_rate``.
    """
    doc_slots_df = candidate_docs_df.selectExpr(
        *DOC_KEY_COLUMNS,
        "ceil(log2(n_shingles)) AS size_partition",
        f"{_EXPLODE_SLOTS_EXPR} AS (hash, depth)",
    )
    n_slots_expr = f"(pow(2, size_partition) + item_size) * expm1(-ln({float(false_negative_rate)}D) / n_sure)"
    joined_df = salted_many_to_many_join(
        doc_slots_df, item_slots_df, ["hash"], "xxhash64(doc_id, text_hash)", "item"
    )
    collisions_df = joined_df.filter(
        f"greatest(depth, item_depth) <= ceil(log2({n_slots_expr}))"
    )
    return collisions_df.select(*DOC_KEY_COLUMNS, "item").distinct()


def _count_shared_shingles(
    candidate_pairs_df: DataFrame, items_df: DataFrame, candidate_docs_df: DataFrame
) -> DataFrame:
    """For each candidate pair, count how many of the item's ``n_shingles`` occur in the document, as ``n_shared``."""
    # Wrap the join key in a struct so that null ids compare equal.
    doc_key = F.struct(*DOC_KEY_COLUMNS).alias("document")
    with_items_df = Lookup(
        items_df.select("item", "n_shingles", "shingles"), "item"
    ).join(candidate_pairs_df, "inner")
    item_shingles_df = with_items_df.select(
        doc_key, "item", "n_shingles", F.explode("shingles").alias("shingle")
    )
    doc_shingles_df = candidate_docs_df.select(
        doc_key, F.explode("quotes").alias("shingle")
    )
    matched_df = item_shingles_df.join(
        doc_shingles_df.hint("merge"), ["document", "shingle"], "left_semi"
    )
    counts_df = matched_df.groupBy("document", "item", "n_shingles").count()
    return counts_df.selectExpr(
        "document.*", "item", "int(count) AS n_shared", "int(n_shingles) AS n_shingles"
    )


def _compute_item_signatures(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        words = WordSpans.normalised(batch["text"])
        n_words = np.diff(words.offsets)
        rows, word_hashes_by_row = np.flatnonzero(n_words), np.split(
            words.hashes(), words.offsets[1:-1]
        )
        texts, widths = words.joined().take(rows), np.minimum(
            n_words[rows], shingle_words
        ).astype(np.int32)
        shingle_hashes = [
            _hash_shingles(word_hashes_by_row[row], width)
            for row, width in zip(rows, widths.tolist())
        ]
        starts = (range(len(hashes)) for hashes in shingle_hashes)
        shingles = list(
            map(_extract_shingles, texts.to_pylist(), widths.tolist(), starts)
        )
        if shingles:
            columns = {
                "item_id": batch["item_id"].take(rows),
                "text": texts,
                "width": widths,
                "shingles": shingles,
            }
            yield pa.record_batch(columns | _compute_signatures(shingle_hashes))


def _compute_candidate_signatures(
    widths: Sequence[int], filters: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    probe_filter, all_shingles_filter = filters.value
    for batch in rebatch_by_text_bytes(batches):
        words = WordSpans.normalised(batch["text"])
        word_hashes, is_candidate = words.hashes(), np.zeros(len(batch), bool)
        for width in widths:
            starts = np.flatnonzero(
                may_contain(probe_filter, _hash_shingles(word_hashes, width))
            )
            next_rows = np.searchsorted(words.offsets, starts, side="right")
            is_candidate[next_rows[starts + width <= words.offsets[next_rows]] - 1] = (
                True
            )
        if not is_candidate.any():
            continue

        candidates, shingle_hashes, matched_shingles = (
            batch.filter(is_candidate),
            [],
            [],
        )
        for row, text in zip(
            np.flatnonzero(is_candidate),
            WordSpans.normalised(candidates["text"]).joined().to_pylist(),
        ):
            hashes_by_width = {
                width: _hash_shingles(
                    word_hashes[slice(*words.offsets[row : row + 2])], width
                )
                for width in widths
            }
            starts = {
                width: np.flatnonzero(may_contain(all_shingles_filter, hashes)).tolist()
                for width, hashes in hashes_by_width.items()
            }
            shingle_hashes.append(np.concatenate(list(hashes_by_width.values())))
            matched_shingles.append(
                [
                    shingle
                    for width in widths
                    for shingle in _extract_shingles(text, width, starts[width])
                ]
            )
        columns = {name: candidates[name] for name in DOC_KEY_COLUMNS} | {
            "quotes": matched_shingles
        }
        yield pa.record_batch(
            columns | _compute_signatures(shingle_hashes, probe_filter)
        )


def _extract_shingles(normalised: str, width: int, starts: Iterable[int]) -> list[str]:
    """Return the distinct shingles that start at the given word indices."""
    words = normalised.split(" ")
    return list(
        dict.fromkeys(" ".join(words[start : start + width]) for start in starts)
    )


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    n_shingles = max(len(word_hashes) - width + 1, 0)
    factors = mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
    return mix64(
        sum(
            word_hashes[shift : shift + n_shingles] * factor
            for shift, factor in enumerate(factors)
        )
    )


def _compute_signatures(
    shingle_hashes: list[np.ndarray], bloom_filter: np.ndarray | None = None
) -> dict[str, pa.Array]:
    """Build the ``_SIGNATURE_SCHEMA`` columns from per-text shingle hashes, dropping those ``bloom_filter`` rejects."""
    distinct_hashes = list(map(np.unique, shingle_hashes))
    sizes = np.array(list(map(len, distinct_hashes)))
    hashes = np.concatenate(distinct_hashes)
    offsets = counts_to_offsets(sizes)
    # A hash becomes the minimum of its slot at the first bit where it differs from the next smaller hash.
    depths = 65 - np.searchsorted(
        _POWERS_OF_TWO, hashes ^ np.roll(hashes, 1), side="right"
    )
    depths[offsets[:-1]] = 0
    if bloom_filter is not None:
        keep_mask = may_contain(bloom_filter, hashes)
        hashes = hashes[keep_mask]
        depths = depths[keep_mask]
        offsets = counts_to_offsets(keep_mask)[offsets]
    return {
        "n_shingles": pa.array(sizes),
        "hashes": pa.ListArray.from_arrays(offsets, hashes.view(np.int64)),
        "depths": pa.ListArray.from_arrays(offsets, depths),
    }
