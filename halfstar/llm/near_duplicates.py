"""Near-duplicate document detection using SimHash over word shingles.

Two documents match if their fingerprints differ in at most ``max_distance`` bits, and groups are the connected
components of the matches. Only distinct fingerprints are searched, so exact duplicates add no search cost. Fingerprints
are compared in bit-sliced form within the buckets of pigeonhole tables (see ``hamming_groups`` and ``bit_slices``).
The search has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    compute_simhash,
    counts_to_offsets,
    rebatch_by_text_bytes,
)
from halfstar.llm.block_tables import BlockTables
from halfstar.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_sort_key,
    select_keyed_rows,
    select_keyed_texts,
)
from halfstar.llm.hamming_groups import find_hamming_components
from halfstar.operators.components import replace_nodes
from halfstar.operators.lookup import Lookup
from halfstar.runtime import stash

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def compute_shingle_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and ``fingerprint`` for every row: the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, only A to Z are lower-cased, and repeated shingles count each time. A text with
    fewer than ``shingle_words`` words is a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            hashes = [
                _hash_shingles(text, shingle_words)
                for text in batch["text"].cast(pa.large_binary()).tolist()
            ]
            simhashes = compute_simhash(
                np.concatenate(hashes),
                counts_to_offsets(np.array(list(map(len, hashes)))),
            )
            yield batch.select(DOC_KEY_COLUMNS).append_column(
                "fingerprint", pa.array(simhashes.view(np.int64))
            )

    return select_keyed_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicate rows.

    ``component_id`` is the lowest ``doc_id`` in the component, and is null only if all of its ids are null. Texts
    without words are matched like any others, so they all fall into one group.
    """
    doc_roots = _assign_component_roots(docs, shingle_words, max_distance)
    component_ids = stash(
        doc_roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return (
        Lookup(component_ids, "root")
        .join(doc_roots)
        .select("doc_id", "fingerprint", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group: the row with the lowest id, deduplicated if it occurs repeatedly."""
    doc_roots = _assign_component_roots(docs, shingle_words, max_distance)
    key_counts = doc_roots.groupBy("root", *DOC_KEY_COLUMNS).count()
    canonical_keys = stash(
        key_counts.groupBy("root")
        .agg(F.min(doc_sort_key("count")).alias("first"))
        .select("first.*")
    )
    keyed_rows = select_keyed_rows(docs)
    unique_rows, duplicate_rows = (
        Lookup(
            canonical_keys.filter(condition).select(*DOC_KEY_COLUMNS), *DOC_KEY_COLUMNS
        ).join(keyed_rows, "left_semi", keys_of=doc_roots)
        for condition in ("count = 1", "count > 1")
    )
    return unique_rows.union(duplicate_rows.dropDuplicates(DOC_KEY_COLUMNS)).select(
        "row.*"
    )


def _assign_component_roots(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its component's representative fingerprint as ``root``."""
    fingerprints = stash(compute_shingle_fingerprints(docs, shingle_words))
    nodes = stash(fingerprints.select("fingerprint").distinct()).selectExpr(
        "fingerprint AS id", "fingerprint"
    )
    components = find_hamming_components(
        nodes, BlockTables.cheapest(max_distance, nodes.count()), max_distance
    )
    return stash(
        replace_nodes(
            fingerprints.withColumn("root", F.col("fingerprint")), components, "root"
        )
    )


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
