"""Sparse text-by-shingle incidence matrix, pruned to the rows and columns that can contribute to a match.

Entries are packed into binary blobs and shuffled by shingle to count each column. Most shingles occur in only one text
and are dropped at that stage, since they add to no overlap. The rest are shuffled back to their rows. The most common
shingles are identified up front from a sample and bypass both shuffles, so a passage shared by a third of all texts
causes no skew.

A column ID stores a frequency class in its high bits, above 57 bits of the shingle's hash, so the columns of every row
sort in the same global order, rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    binary_to_records,
    records_to_binary,
    mix64,
    counts_to_offsets,
    find_run_offsets,
    spans,
    rebatch_by_text_bytes,
    slice_texts_by_bytes,
)
from halfstar.llm.corpus import materialize_and_free_shuffle
from halfstar.llm.parcels import map_groups, pack_records
from halfstar.llm.words import WordSpans
from halfstar.runtime import get_shuffle_partitions, stash

ENTRIES_PER_BUCKET = 1 << 20
# Shuffle columns in up to MAX_PASSES passes, sized by ENTRIES_PER_PASS. This limits disk usage; results are unaffected.
MAX_PASSES = 3
ENTRIES_PER_PASS = 1 << 23
# A column is common if at least COMMON_SAMPLE_THRESHOLD sampled texts contain it. At most MAX_COMMON_COLUMNS (16 MB)
# bypass the shuffle.
SAMPLE_ONE_IN = 64
COMMON_SAMPLE_THRESHOLD = 8
MAX_COMMON_COLUMNS = 1 << 20

_CLASS_SHIFT = 57
_PACK_TEXT_BYTES = 8 << 20
_STORED_PACK_ENTRIES = 256
_ENTRY_DTYPE = np.dtype([("column", np.uint64), ("id", np.int64)])
_SHINGLE_SET_SCHEMA = "id bigint, size bigint, common array<bigint>"
_PACKED_SCHEMA = "bucket bigint, entries binary"


def build_incidence_matrix(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return (id, size) for every shingle set, and (id, size, columns) for the rows that can have a match.

    ``texts`` must be materialized (id, text) rows. ``columns`` lists the columns shared with other rows. A row can
    match only if these make up at least ``threshold`` of its size.
    """
    spark = texts.sparkSession
    common = spark.sparkContext.broadcast(_find_common_columns(texts, shingle_words))
    shingle_sets = stash(
        texts.mapInArrow(
            partial(_build_shingle_sets, shingle_words, common), _SHINGLE_SET_SCHEMA
        )
    )

    n_entries = shingle_sets.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    n_passes = min(n_entries // ENTRIES_PER_PASS + 1, MAX_PASSES)
    n_buckets = max(n_entries // ENTRIES_PER_BUCKET, 4 * get_shuffle_partitions(spark))
    pass_results = []
    for pass_index in range(n_passes):
        partition_fn = partial(
            _partition_by_column, shingle_words, common, pass_index, n_passes, n_buckets
        )
        pass_results.append(
            materialize_and_free_shuffle(
                map_groups(
                    texts.mapInArrow(partition_fn, _PACKED_SCHEMA),
                    "bucket",
                    _filter_shared_entries,
                    "entries binary",
                )
            )
        )
    entries_by_row = reduce(DataFrame.union, pass_results).mapInArrow(
        partial(_partition_by_row, n_buckets), _PACKED_SCHEMA
    )
    rare_columns = map_groups(
        entries_by_row, "bucket", _rows, "id bigint, others array<bigint>"
    )

    columns = F.concat(F.coalesce("others", F.array()), "common").alias("columns")
    rows = shingle_sets.join(rare_columns.hint("merge"), "id", "left").select(
        "id", "size", columns
    )
    can_match = f"size > 0 AND size(columns) * {threshold.denominator}L >= size * {threshold.numerator}L"
    return shingle_sets.select("id", "size"), materialize_and_free_shuffle(
        rows.filter(can_match)
    )


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, including duplicates, and the shingle count per text.

    A text with at least one but fewer than ``shingle_words`` words yields a single shingle.
    """
    words = WordSpans.spaced(texts)
    n_words = np.diff(words.offsets)
    # Zero-pad after each text so that a short text still fills a shingle.
    starts = words.offsets + np.arange(len(words.offsets)) * (shingle_words - 1)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[spans(starts[:-1], n_words)] = mix64(
        words.hashes() + words.lengths.view(np.uint64)
    )
    factors = mix64(np.arange(1, shingle_words + 1, dtype=np.uint64)) | 1
    sums = sum(
        padded[shift : shift + starts[-1]] * factor
        for shift, factor in enumerate(factors)
    )
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    return mix64(sums[spans(starts[:-1], counts)]), counts


def _find_common_columns(
    texts: DataFrame, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the most common shingles and their column IDs, which sort after all others."""

    def emit_shingle_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            yield pa.record_batch(
                {
                    "hash": _deduplicate_runs(
                        *hash_shingles(batch["text"], shingle_words)
                    )[0].view(np.int64)
                }
            )

    sampled = texts.filter(f"pmod(hash(id), {SAMPLE_ONE_IN}) = 0").mapInArrow(
        emit_shingle_hashes, "hash bigint"
    )
    hash_counts = stash(
        sampled.groupBy("hash").count().filter(f"count >= {COMMON_SAMPLE_THRESHOLD}")
    )
    # Fewer than n counts can exceed total / n, which bounds the number of rows collected to the driver.
    total = hash_counts.selectExpr("coalesce(sum(count), 0)").first()[0]
    most_common = hash_counts.filter(
        F.col("count") > total // MAX_COMMON_COLUMNS
    ).toArrow()
    hashes, order = np.unique(
        most_common["hash"].to_numpy().view(np.uint64), return_index=True
    )
    return (
        hashes,
        _columns(hashes, most_common["count"].to_numpy()[order]) | 32 << _CLASS_SHIFT,
    )


class _CommonColumnLookup:
    """Looks up common shingles by hash. A prefilter on the leading bits avoids most binary searches."""

    def __init__(self, hashes: np.ndarray, columns: np.ndarray):
        self._hashes = hashes
        self._columns = columns
        self._shift = 60 - len(hashes).bit_length()
        self._is_taken = np.zeros(1 << 64 - self._shift, bool)
        self._is_taken[hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the common shingles in ``hashes`` and their column IDs."""
        indices = np.flatnonzero(self._is_taken[(hashes >> self._shift).view(np.int64)])
        nearest = np.searchsorted(self._hashes, hashes[indices], side="right") - 1
        is_match = self._hashes[nearest] == hashes[indices]
        return indices[is_match], self._columns[nearest[is_match]]


def _columns(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (
        np.minimum(np.log2(counts) * 1.5, 31).astype(np.uint64) << _CLASS_SHIFT
        | hashes >> 64 - _CLASS_SHIFT
    )


def _deduplicate_runs(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each run and their offsets. Sorts the runs of ``values`` in place."""
    offsets = counts_to_offsets(counts)
    for run in np.split(values, offsets[1:-1]):
        run.sort()
    is_new = np.append(values != np.roll(values, 1), True)
    is_new[offsets] = True
    return values[is_new[:-1]], counts_to_offsets(is_new)[offsets]


def _build_shingle_sets(
    shingle_words: int, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    common_lookup = _CommonColumnLookup(*common.value)
    for batch in rebatch_by_text_bytes(batches):
        hashes, offsets = _deduplicate_runs(
            *hash_shingles(batch["text"], shingle_words)
        )
        indices, columns = common_lookup.find(hashes)
        column_lists = _to_column_lists(
            columns, np.diff(np.searchsorted(indices, offsets))
        )
        yield pa.record_batch(
            {"id": batch["id"], "size": np.diff(offsets), "common": column_lists}
        )


def _partition_by_column(
    shingle_words: int,
    common: Broadcast,
    number: int,
    n_passes: int,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    common_lookup = _CommonColumnLookup(*common.value)

    def extract_entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = hash_shingles(batch["text"], shingle_words)
        indices = np.flatnonzero(_hash_partition(hashes << 32, n_passes) == number)
        indices = np.delete(indices, common_lookup.find(hashes[indices])[0])
        return hashes[indices], np.repeat(batch["id"].to_numpy(), counts)[indices]

    for batch in rebatch_by_text_bytes(batches, _PACK_TEXT_BYTES):
        hashes, ids = map(
            np.concatenate, zip(*map(extract_entries, rebatch_by_text_bytes([batch])))
        )
        yield _parcels(
            _hash_partition(hashes, max(n_buckets // n_passes, 1)), hashes, ids
        )


def _filter_shared_entries(bucket: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Keep the entries whose shingle occurs in more than one text, replacing shingle hashes with column IDs."""
    entries = binary_to_records(bucket["entries"], _ENTRY_DTYPE)[0]
    entries = entries.take(np.argsort(entries["column"]))
    offsets = find_run_offsets(entries["column"])
    starts, counts = offsets[:-1], np.diff(offsets)
    is_shared = np.minimum.reduceat(entries["id"], starts) != np.maximum.reduceat(
        entries["id"], starts
    )
    starts = starts[is_shared]
    counts = counts[is_shared]
    ids = entries["id"][spans(starts, counts)]
    columns = np.repeat(_columns(entries["column"][starts], counts), counts)
    pack_offsets = np.append(np.arange(0, len(ids), _STORED_PACK_ENTRIES), len(ids))
    yield pa.record_batch(
        {
            "entries": records_to_binary(
                np.rec.fromarrays([columns, ids], _ENTRY_DTYPE), pack_offsets
            )
        }
    )


def _partition_by_row(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_texts_by_bytes(
            batch["entries"], ENTRIES_PER_BUCKET * _ENTRY_DTYPE.itemsize
        ):
            entries = binary_to_records(batch["entries"][chunk], _ENTRY_DTYPE)[0]
            yield _parcels(
                _hash_partition(mix64(entries["id"].view(np.uint64)), n_buckets),
                entries["column"],
                entries["id"],
            )


def _rows(bucket: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    entries = binary_to_records(bucket["entries"], _ENTRY_DTYPE)[0]
    entries = entries.take(np.argsort(entries["id"]))
    offsets = find_run_offsets(entries["id"])
    column_lists = _to_column_lists(entries["column"].copy(), np.diff(offsets))
    yield pa.record_batch({"id": entries["id"][offsets[:-1]], "others": column_lists})


def _to_column_lists(columns: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    columns, offsets = _deduplicate_runs(columns, counts)
    return pa.ListArray.from_arrays(offsets, columns.view(np.int64))


def _hash_partition(hashes: np.ndarray, n_partitions: int) -> np.ndarray:
    """Return the partition index of each hash in the narrowest dtype, which NumPy sorts fastest."""
    return ((hashes >> 32) * n_partitions >> 32).astype(
        np.min_scalar_type(n_partitions)
    )


def _parcels(
    buckets: np.ndarray, columns: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    first_indices, packed = pack_records(
        buckets, np.rec.fromarrays([columns, ids], _ENTRY_DTYPE), ENTRIES_PER_BUCKET
    )
    return pa.record_batch(
        {"bucket": buckets[first_indices].astype(np.int64), "entries": packed}
    )
