"""Compressed bitmaps over a block of documents, and bit-sliced counts built from them.

Each bitmap uses the smaller of two encodings: a sparse sorted array of 16-bit document slots, or a dense bitset with
one bit per document in the block (Chambi, Lemire, Kaser and Godin 2016). Bit plane ``p`` of a key holds the documents
in which bit ``p`` of that key's count is set (O'Neil and Quass 1997). A key's planes are stored as one list value in
an Arrow column, and all functions are vectorized over keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import (
    binary_to_records,
    records_to_binary,
    counts_to_offsets,
    ragged_range,
    find_run_offsets,
)

DOCS_PER_BLOCK = 1 << 12

# Size of a dense bitset in 16-bit words. Sparse bitmaps are always shorter.
_BITSET_WORDS = DOCS_PER_BLOCK // 16


def build_count_planes(
    keys: np.ndarray, slots: np.ndarray, counts: np.ndarray
) -> pa.ListArray:
    """Build each distinct key's bit planes from its positive per-document counts. Expects rows sorted by key, slot."""
    run_offsets = find_run_offsets(keys)
    _, n_planes = np.frexp(np.maximum.reduceat(counts, run_offsets[:-1]))
    plane_offsets = counts_to_offsets(n_planes)
    row_planes = np.repeat(plane_offsets[:-1], np.diff(run_offsets))
    plane_ids = []
    bitmaps = []
    for bit in range(n_planes.max(initial=1)):
        is_set = (counts & 1).astype(bool)
        plane_ids.append(plane_offsets[:-1][n_planes > bit] + bit)
        bounds = np.searchsorted(
            row_planes[is_set], np.append(plane_ids[-1], plane_offsets[-1])
        )
        bitmaps.append(_encode_bitmaps(slots[is_set], bounds))
        remaining = np.flatnonzero(counts > 1)
        row_planes = row_planes[remaining] + 1
        slots = slots[remaining]
        counts = counts[remaining] >> 1
    return pa.ListArray.from_arrays(
        plane_offsets,
        pa.concat_arrays(bitmaps).take(np.argsort(np.concatenate(plane_ids))),
    )


def sum_count_planes(planes: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's document count (the popcount of the OR of its planes) and the sum of its counts."""
    n_planes = planes.value_lengths().to_numpy()
    bitsets = _to_bitsets(planes.flatten()).view(np.uint64)
    starts = counts_to_offsets(n_planes)[:-1]
    n_documents = np.bitwise_count(np.bitwise_or.reduceat(bitsets, starts)).sum(
        axis=1, dtype=np.int64
    )
    weighted_popcounts = (
        np.bitwise_count(bitsets).sum(axis=1, dtype=np.int64)
        << ragged_range(n_planes)[1]
    )
    return n_documents, np.add.reduceat(weighted_popcounts, starts)


def weighted_sums(planes: pa.ListArray, weights: np.ndarray) -> np.ndarray:
    """Compute each document's sum of count * weight for every row of ``weights``, which has one column per key."""
    keys, shifts = ragged_range(planes.value_lengths().to_numpy())
    bitmap_ids, slots = _find_set_bits(planes.flatten())
    sums = np.zeros((len(weights), DOCS_PER_BLOCK), np.int64)
    for doc_sums, key_weights in zip(sums, weights):
        np.add.at(doc_sums, slots, (key_weights[keys] << shifts)[bitmap_ids])
    return sums


def _encode_bitmaps(slots: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each segment of slots as a sparse or dense bitmap."""
    sizes = np.diff(offsets)
    word_offsets = counts_to_offsets(np.minimum(sizes, _BITSET_WORDS))
    is_dense = sizes >= _BITSET_WORDS
    words = np.empty(word_offsets[-1], np.uint16)
    is_dense_word = np.repeat(is_dense, np.diff(word_offsets))
    is_dense_slot = np.repeat(is_dense, sizes)
    bits = np.zeros((np.count_nonzero(is_dense), DOCS_PER_BLOCK), bool)
    bits[np.repeat(np.arange(len(bits)), sizes[is_dense]), slots[is_dense_slot]] = True
    words[is_dense_word], words[~is_dense_word] = (
        np.packbits(bits, bitorder="little").view(np.uint16),
        slots[~is_dense_slot],
    )
    return records_to_binary(words, word_offsets)


def _decode_bitmaps(
    bitmaps: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the bitmap index and slot of every sparse entry, then the indices and bitsets of the dense bitmaps."""
    words, offsets = binary_to_records(bitmaps, np.uint16)
    sizes = np.diff(offsets)
    is_dense = sizes == _BITSET_WORDS
    is_dense_word = np.repeat(is_dense, sizes)
    sparse_ids = np.repeat(np.flatnonzero(~is_dense), sizes[~is_dense])
    return (
        sparse_ids,
        words[~is_dense_word],
        np.flatnonzero(is_dense),
        words[is_dense_word].reshape(-1, _BITSET_WORDS),
    )


def _to_bitsets(bitmaps: pa.Array) -> np.ndarray:
    sparse_ids, slots, dense_ids, dense_bitsets = _decode_bitmaps(bitmaps)
    bitsets = np.zeros((len(bitmaps), _BITSET_WORDS), np.uint16)
    np.add.at(
        bitsets.reshape(-1),
        sparse_ids * _BITSET_WORDS + (slots >> 4),
        np.uint16(1) << (slots & 15),
    )
    bitsets[dense_ids] = dense_bitsets
    return bitsets


def _find_set_bits(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    sparse_ids, sparse_slots, dense_ids, dense_bitsets = _decode_bitmaps(bitmaps)
    rows, dense_slots = np.divmod(
        np.flatnonzero(np.unpackbits(dense_bitsets.view(np.uint8), bitorder="little")),
        DOCS_PER_BLOCK,
    )
    return np.concatenate([sparse_ids, dense_ids[rows]]), np.concatenate(
        [sparse_slots, dense_slots]
    )
