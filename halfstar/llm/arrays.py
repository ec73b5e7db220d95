"""Small NumPy and Arrow helpers for ragged data inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task works on about this much text at a time, which bounds its memory whatever the size of an Arrow batch.
SLICE_BYTES = 1 << 19


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_range(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (i, step) with ``step < counts[i]``, as two arrays."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - counts_to_offsets(counts)[owners]


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that are equal in all keys."""
    is_edge = np.ones(len(keys[0]) + 1, bool)
    is_edge[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_edge)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of 64-bit integers. Runs may be empty, and sums wrap around."""
    return np.diff(
        np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])[offsets]
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive ranges whose sizes, but for that of the first row, add up to less than ``limit``."""
    for start, stop in pairwise(
        find_run_offsets(np.cumsum(sizes, dtype=np.int64) // limit).tolist()
    ):
        yield slice(start, stop)


def slice_texts_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Ranges of whole texts that hold about ``limit`` bytes."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, limit)


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of ``text``."""
    for batch in batches:
        for part in slice_texts_by_bytes(batch["text"], limit):
            yield batch[part]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by a key so that no group is split. Groups must be of bounded size."""
    waiting = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*waiting, batch])
        last = find_run_offsets(rows[key].to_numpy())[-2]
        waiting = [rows[last:]]
        if last:
            yield rows[:last]
    yield from waiting


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers. The constants are those of the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def compute_simhash(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The SimHash of each run of hashes: the bits that are set in more than half of them. An empty run gives 0."""
    sizes = np.diff(offsets)
    fingerprints = np.zeros(len(sizes), np.uint64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        # Each byte of a sum counts one bit position, and so can take 255 votes.
        cuts = np.union1d(offsets[filled], np.arange(0, len(hashes), 255))
        sums = np.stack(
            [
                np.add.reduceat(hashes >> bit & 0x0101010101010101, cuts)
                for bit in range(8)
            ],
            axis=1,
        )
        votes = np.add.reduceat(
            sums.view(np.uint8).astype(np.int64), np.searchsorted(cuts, offsets[filled])
        )
        won = (2 * votes > sizes[filled, None]).reshape(-1, 8, 8).transpose(0, 2, 1)
        fingerprints[filled] = np.packbits(won.ravel(), bitorder="little").view(
            np.uint64
        )
    return fingerprints


def run_ends(*keys: np.ndarray) -> np.ndarray:
    """For each row, the end of its run of rows that are equal in all keys."""
    offsets = find_run_offsets(*keys)
    return np.repeat(offsets[1:], np.diff(offsets))


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """So many consecutive numbers from each start, all in one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def records_to_binary(
    records: np.ndarray, offsets: np.ndarray | None = None
) -> pa.BinaryArray:
    """The bytes of each record, or of each run of records, without a copy."""
    offsets = np.arange(len(records) + 1) if offsets is None else offsets
    bounds = pa.array(offsets * records[:1].nbytes, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(records).reshape(-1).view(np.uint8))
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds.buffers()[1], data]
    )


def binary_to_records(
    rows: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """The records in a binary or string column without nulls, and the offsets of each row's."""
    rows = rows.cast(pa.large_binary())
    size = np.dtype(dtype).itemsize
    _, bounds, data = rows.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(rows) + 1, 8 * rows.offset)
    return (
        np.frombuffer(data or b"", dtype, (bounds[-1] - bounds[0]) // size, bounds[0]),
        (bounds - bounds[0]) // size,
    )
