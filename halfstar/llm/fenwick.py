"""A Fenwick tree over fixed-size text blocks that maps unit counts to byte and code point offsets (Fenwick 1994).

Queries are vectorized: all queries in a call traverse the tree together, one level per NumPy step.
"""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 128
UNITS, CODE_POINTS = range(2)


class FenwickTree:
    """Column-wise prefix sums of counts. Node ``i`` stores the sum of the ``i & -i`` rows ending at row ``i``."""

    def __init__(self, counts: np.ndarray):
        self._nodes = np.pad(counts.astype(np.int64), ((1, 0), (0, 0)))
        self._steps = [1 << level for level in range(len(counts).bit_length())]
        for step in self._steps:
            parents = self._nodes[2 * step :: 2 * step]
            parents += self._nodes[step :: 2 * step][: len(parents)]

    def sums(self, n_rows: np.ndarray) -> np.ndarray:
        """Return the column sums of the first ``n_rows`` rows for each query."""
        totals = self._nodes[n_rows]
        while (n_rows := n_rows & n_rows - 1).any():
            totals += self._nodes[n_rows]
        return totals

    def descend(self, column: int, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest prefix whose sum in ``column`` is at most each limit, using binary lifting.

        Returns the prefix lengths and their sums for all columns.
        """
        n_rows = np.zeros_like(limits)
        totals = np.zeros((len(limits), self._nodes.shape[1]), np.int64)
        for step in reversed(self._steps):
            next_totals = totals + self._nodes.take(n_rows + step, axis=0, mode="clip")
            within_limit = (n_rows + step < len(self._nodes)) & (
                next_totals[:, column] <= limits
            )
            n_rows[within_limit] += step
            totals[within_limit] = next_totals[within_limit]
        return n_rows, totals


class BlockedText:
    """Block index over UTF-8 ``data`` with units starting at the flagged bytes. Its end counts as one more start."""

    def __init__(
        self,
        data: np.ndarray,
        is_unit_start: np.ndarray,
        block_bytes: int = BLOCK_BYTES,
    ):
        flags = np.zeros((2, (len(data) // block_bytes + 1) * block_bytes), bool)
        flags[UNITS, : len(data)], flags[UNITS, len(data)] = is_unit_start, True
        flags[CODE_POINTS, : len(data)] = is_code_point_start(data)
        self._blocks = flags.reshape(2, -1, block_bytes)
        self._block_bytes = block_bytes
        self._tree = FenwickTree(np.count_nonzero(self._blocks, axis=2).T)

    def count_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Count the units (first row) and code points (second row) that start before each byte offset."""
        block_indices, offsets_in_block = np.divmod(byte_offsets, self._block_bytes)
        return self._tree.sums(block_indices).T + self._count_within(
            block_indices, offsets_in_block
        )

    def locate(self, n_units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte and code point offsets at which the first ``n_units`` units end."""
        block_indices, prefix_sums = self._tree.descend(UNITS, n_units)
        running_counts = np.cumsum(
            self._blocks[UNITS, block_indices], axis=1, dtype=np.int32
        )
        offsets_in_block = np.argmax(
            running_counts > (n_units - prefix_sums[:, UNITS])[:, None], axis=1
        )
        code_point_offsets = (
            prefix_sums[:, CODE_POINTS]
            + self._count_within(block_indices, offsets_in_block)[CODE_POINTS]
        )
        return block_indices * self._block_bytes + offsets_in_block, code_point_offsets

    def _count_within(
        self, block_indices: np.ndarray, offsets_in_block: np.ndarray
    ) -> np.ndarray:
        return np.count_nonzero(
            self._blocks[:, block_indices]
            & (np.arange(self._block_bytes) < offsets_in_block[:, None]),
            axis=2,
        )


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
