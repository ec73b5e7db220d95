"""Verify candidate lines and merge matches into connected components, minimising edit distance computations."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    SLICE_BYTES,
    find_run_offsets,
    rebatch_by_text_bytes,
    rebatch_by_key,
)
from halfstar.llm.corpus import materialize_and_free_shuffle
from halfstar.llm.edit_distance import are_similar, quick_similarity_check
from halfstar.llm.line_search import SMALL_PAIR_COUNT, LineMatchConfig, PairFinder
from halfstar.llm.line_sketches import (
    SKETCH_DTYPE,
    LineNormaliser,
    LineSketcher,
    hamming_distances,
    may_be_similar,
)
from halfstar.llm.parcels import map_groups
from halfstar.operators.components import merge_roots

_PAIRS_PER_STEP = 1 << 12


def connect_clusters(members: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Find the connected components of similar lines within each cluster.

    Returns (cluster, id, band, label, root) per member, where ``root`` is the representative label of its component.
    ``members`` must also have ``text`` and ``home`` columns. Members with the same label are known to be connected, and
    members with the same ``home`` have already been compared. Cluster sizes must be bounded.
    """
    passthrough_columns = ["cluster", "id", "band", "label"]

    def connect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normaliser = LineNormaliser()
        for batch in rebatch_by_key(
            rebatch_by_text_bytes(batches, 16 * SLICE_BYTES), "cluster"
        ):
            texts = [
                line
                for chunk in rebatch_by_text_bytes([batch])
                for line in normaliser.lines(chunk["text"].to_pylist())
            ]
            roots = _ClusterBatch(batch, texts, match).roots()
            yield batch.select(passthrough_columns).append_column(
                "root", batch["label"].take(roots)
            )

    partitioned_df = members.select(*passthrough_columns, "home", "text").repartition(
        "cluster"
    )
    # Use a total ordering so that a retried task picks the same roots.
    sorted_df = partitioned_df.sortWithinPartitions("cluster", "label", "id")
    return materialize_and_free_shuffle(
        sorted_df.mapInArrow(
            connect_partition,
            "cluster bigint, id bigint, band int, label bigint, root bigint",
        )
    )


def connect_cells(
    cells_df: DataFrame, find_pairs: PairFinder, match: LineMatchConfig
) -> DataFrame:
    """Return (label, root) edges for the similar pairs in each cell. ``cells_df`` must also have a ``text`` column.

    Pairs are generated and verified in the same task, so a cell outputs fewer rows than it has lines. Pairs already
    connected by earlier matches are skipped.
    """

    def connect_cell(cell: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        normaliser = LineNormaliser()
        lines = [
            line
            for chunk in rebatch_by_text_bytes([cell])
            for line in normaliser.lines(chunk["text"].to_pylist())
        ]
        sketches = LineSketcher(match.min_similarity).in_bands(
            lines, cell["band"].to_numpy()
        )
        labels, label_indices = np.unique(cell["label"].to_numpy(), return_inverse=True)
        roots = np.arange(len(labels))
        for candidates in find_pairs(
            cell, sketches, np.fromiter(map(len, lines), np.int64)
        ):
            for pair_batch in np.split(
                candidates,
                range(_PAIRS_PER_STEP, candidates.shape[1], _PAIRS_PER_STEP),
                axis=1,
            ):
                pairs = pair_batch[:, np.not_equal(*roots[label_indices[pair_batch]])]
                text_pairs = [
                    (lines[left], lines[right]) for left, right in pairs.T.tolist()
                ]
                roots = merge_roots(
                    roots,
                    *label_indices[
                        pairs[:, are_similar(text_pairs, match.min_similarity)]
                    ],
                )
        yield pa.record_batch({"label": labels, "root": labels[roots]}).filter(
            labels != labels[roots]
        )

    return materialize_and_free_shuffle(
        map_groups(cells_df, "cell", connect_cell, "label bigint, root bigint")
    )


class _ClusterBatch:
    """A batch of complete clusters, each sorted by label, with their normalised ``texts``."""

    def __init__(
        self, members: pa.RecordBatch, texts: list[str], match: LineMatchConfig
    ):
        clusters, labels, self._homes = (
            members[name].to_numpy() for name in ("cluster", "label", "home")
        )
        self._texts = texts
        self._match = match
        self._offsets = find_run_offsets(clusters)
        self._lengths = np.fromiter(map(len, texts), np.int64)
        label_offsets = find_run_offsets(clusters, labels)
        self._groups = np.repeat(label_offsets[:-1], np.diff(label_offsets))

        # A two-line cluster is a single candidate pair. Only larger clusters need sketches to select pairs.
        sizes = np.diff(self._offsets)
        self._sketches = np.zeros(len(texts), SKETCH_DTYPE)
        rows = np.flatnonzero(np.repeat(sizes > 2, sizes))
        bands = members["band"].take(rows).to_numpy()
        self._sketches[rows] = LineSketcher(match.min_similarity).in_bands(
            [texts[row] for row in rows], bands
        )
        self._words, self._max_bits = self._sketches[
            "words"
        ].copy(), match.candidate_bits(self._lengths)

    def roots(self) -> np.ndarray:
        """Return the lowest row index in each row's connected component."""
        roots = rows = np.arange(len(self._texts))
        for unresolved_pairs in batched(self._doubtful_pairs(), _PAIRS_PER_STEP):
            roots = merge_roots(roots, rows, self._groups)
            pairs = np.array(unresolved_pairs)[
                np.not_equal(*roots[np.transpose(unresolved_pairs)])
            ]
            text_pairs = [
                (self._texts[left], self._texts[right])
                for left, right in pairs.tolist()
            ]
            roots = merge_roots(
                roots, *pairs[are_similar(text_pairs, self._match.min_similarity)].T
            )
        return merge_roots(roots, rows, self._groups)

    def _doubtful_pairs(self) -> Iterator[tuple[int, int]]:
        """Merge components whose lines pass the quick similarity check, and yield the inconclusive pairs."""
        for start, end in pairwise(self._offsets.tolist()):
            if end - start > 2:
                yield from self._flood(np.arange(start, end))
            elif end - start == 2:
                if is_similar := self._verdict(start, start + 1):
                    self._groups[start + 1] = start
                elif is_similar is None:
                    yield start, start + 1

    def _flood(self, unvisited: np.ndarray) -> Iterator[tuple[int, int]]:
        """Flood-fill a cluster, skipping visited lines so that each near-duplicate costs about one comparison."""
        components = self._groups
        while len(unvisited) > 1:
            root = components[unvisited[0]]
            stack = [unvisited[0]]
            unvisited = unvisited[1:]
            while stack and len(unvisited):
                row, connected = stack.pop(), {root}
                for candidate in self._candidates(row, unvisited).tolist():
                    if is_match := components[candidate] in connected or self._verdict(
                        row, candidate
                    ):
                        connected.add(components[candidate])
                    elif is_match is None:
                        yield row, candidate
                is_connected = np.isin(
                    components[unvisited], list(connected), kind="sort"
                )
                components[unvisited[is_connected]] = root
                stack.extend(unvisited[is_connected].tolist())
                unvisited = unvisited[~is_connected]

    def _verdict(self, left: int, right: int) -> bool | None:
        return quick_similarity_check(
            self._texts[left], self._texts[right], self._match.min_similarity
        )

    def _candidates(self, row: int, others: np.ndarray) -> np.ndarray:
        others = others[self._homes[others] != self._homes[row]]
        candidates = others[
            hamming_distances(self._words.take(others, axis=0), self._words[row])
            <= self._max_bits[row]
        ]
        if len(candidates) <= SMALL_PAIR_COUNT:
            return candidates
        pairs = np.stack([candidates, np.full_like(candidates, row)])
        return candidates[
            may_be_similar(
                pairs, self._lengths, self._sketches["head"], self._match.min_similarity
            )
        ]
