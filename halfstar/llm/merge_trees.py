"""Byte-pair merging with a segment tree over byte positions.

Each leaf stores the rank of the pair starting at its position, with the position in the low bits, and each internal
node stores the minimum of its children. The root is therefore the leftmost lowest-ranked pair. A merge updates only
three leaves, so a piece of n bytes takes O(n log n) time, compared with O(n^2) for rescanning after each merge.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import slice_by_size, counts_to_offsets

# Sentinel for both the token at an unused position and the rank of a pair that cannot be merged.
NO_MERGE_RANK = (1 << 31) - 1
POSITIONS_PER_FOREST = 1 << 17
# With fewer active trees than this, the overhead of vectorisation outweighs its benefit.
MIN_VECTORISED_TREES = 12

_LOW_32_MASK = (1 << 32) - 1

Positions = int | np.ndarray


class PairRanks:
    """Maps a token pair, packed as ``left << 32 | right``, to the rank of the merged token."""

    def __init__(self, pairs: np.ndarray, ranks: np.ndarray):
        self._pairs = pd.Index(pairs)
        self._ranks = np.append(ranks, NO_MERGE_RANK)

    def of_many(self, pairs: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(pairs)]

    def of_one(self, pair: int) -> int:
        return self._by_pair.get(pair, NO_MERGE_RANK)

    @cached_property
    def _by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))


def merge_pieces(
    pieces: pa.Array, byte_ranks: np.ndarray, pair_ranks: PairRanks
) -> pa.ListArray:
    """Tokenise the bytes of each piece by merging the lowest-ranked pair until no mergeable pair remains."""
    lengths = pc.binary_length(pieces).to_numpy()
    depths = np.frexp(lengths)[1]
    merged = [pa.array([], pa.list_(pa.int32()))]
    for depth in np.unique(depths).tolist():
        indices = np.flatnonzero(depths == depth)
        for batch in slice_by_size(
            np.full(len(indices), 1 << depth), POSITIONS_PER_FOREST
        ):
            byte_mask = np.arange(1 << depth) < lengths[indices[batch], None]
            tokens = np.full(byte_mask.shape, NO_MERGE_RANK)
            tokens[byte_mask] = byte_ranks[
                np.frombuffer(
                    b"".join(pieces.take(indices[batch]).to_pylist()), np.uint8
                )
            ]
            _merge_rows(tokens, depth, pair_ranks)
            token_mask = tokens != NO_MERGE_RANK
            merged.append(
                pa.ListArray.from_arrays(
                    counts_to_offsets(token_mask.sum(axis=1)),
                    tokens[token_mask].astype(np.int32),
                )
            )
    return pa.concat_arrays(merged).take(np.argsort(np.argsort(depths, kind="stable")))


def _merge_rows(rows: np.ndarray, depth: int, pair_ranks: PairRanks) -> None:
    """Merge each row in place. A row has ``2 ** depth`` positions, of which at least the last is unused.

    All trees share one array in heap layout, with their roots starting at index ``len(rows)``.
    """
    tokens = rows.ravel()
    positions = np.arange(rows.size)
    next_pos = np.roll(positions, -1)
    prev_pos = np.roll(positions, 1)
    tree = np.empty(2 * rows.size, np.int64)
    tree[rows.size :] = (
        pair_ranks.of_many(tokens << 32 | tokens[next_pos]) << 32 | positions
    )
    for start in (rows.size >> level for level in range(1, depth + 1)):
        tree[start : 2 * start] = np.minimum(
            tree[2 * start : 4 * start : 2], tree[2 * start + 1 : 4 * start : 2]
        )

    arrays = (tree, tokens, next_pos, prev_pos)
    roots = np.arange(len(rows), 2 * len(rows))
    vectorised_forest = _SegmentForest(*arrays, depth, np.minimum, pair_ranks.of_many)
    while (
        len(roots := roots[tree[roots] >> 32 != NO_MERGE_RANK]) >= MIN_VECTORISED_TREES
    ):
        vectorised_forest.merge_best(roots)
    scalar_forest = _SegmentForest(
        *map(memoryview, arrays), depth, min, pair_ranks.of_one
    )
    for root in roots.tolist():
        while scalar_forest.tree[root] >> 32 != NO_MERGE_RANK:
            scalar_forest.merge_best(root)


@dataclass(frozen=True)
class _SegmentForest:
    """Segment trees over a doubly linked list of active positions. Methods operate on one tree or an array of trees."""

    tree: np.ndarray | memoryview
    tokens: np.ndarray | memoryview
    following: np.ndarray | memoryview
    preceding: np.ndarray | memoryview
    depth: int
    minimum: Callable[[Positions, Positions], Positions]
    rank_of: Callable[[Positions], Positions]

    def merge_best(self, root: Positions) -> None:
        min_key = self.tree[root]
        token = min_key >> 32
        left = min_key & _LOW_32_MASK
        right = self.following[left]
        prev_pos = self.preceding[left]
        next_pos = self.following[right]
        self.tokens[left], self.tokens[right] = token, NO_MERGE_RANK
        self.following[left], self.preceding[next_pos] = next_pos, left
        self._set_rank(right, NO_MERGE_RANK)
        self._set_rank(left, self.rank_of(token << 32 | self.tokens[next_pos]))
        self._set_rank(prev_pos, self.rank_of(self.tokens[prev_pos] << 32 | token))

    def _set_rank(self, position: Positions, rank: Positions) -> None:
        tree, minimum = self.tree, self.minimum
        node = position + len(self.tokens)
        min_key = rank << 32 | position
        for _ in range(self.depth):
            tree[node] = min_key
            node, min_key = node >> 1, minimum(min_key, tree[node ^ 1])
        tree[node] = min_key
