"""Exact Jaccard self-join of documents on word shingles, computed as a blocked sparse matrix product.

Pairwise overlaps are the cells of A times its transpose, where A is the document-by-shingle incidence matrix (see
``incidence``). Each task multiplies two blocks of rows and keeps the cells that reach the minimum overlap required for
the two set sizes. Bounds derived from the sizes prune nearly all of the product:

- Rows with too few shared columns to match anything are dropped.
- Prefix filtering: two matching rows must share a column among the rarest of each, their *prefixes*. A block is
  therefore only multiplied with rows whose prefixes overlap its own (Chaudhuri, Ganti and Kaushik 2006).
- Positional filtering: the later that column appears in a row, the smaller the other row must be (Xiao, Wang, Lin and
  Yu 2008). This avoids comparing texts that mostly share a template but have too much unique content to match.

Similar rows are assigned to the same block, and the diagonal blocks are processed first. They connect most of any large
cluster of near-duplicates, whose remaining cells then cannot change a component. Pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import slice_by_size, spans
from halfstar.llm.corpus import doc_id, materialize_and_free_shuffle, sanitize_text
from halfstar.llm.incidence import build_incidence_matrix
from halfstar.llm.parcels import map_groups
from halfstar.operators.components import (
    find_component_roots,
    merge_roots,
    replace_nodes,
)
from halfstar.operators.lookup import Lookup
from halfstar.runtime import stash

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
# Target number of rows per block. A long row counts as one row per ENTRIES_PER_ROW entries.
BLOCK_ROWS = 1024
ENTRIES_PER_ROW = 512

# Dense multiplication is cheaper for a column that contributes to more than 1 / _DENSE_INVERSE_FREQUENCY of the cells.
_DENSE_INVERSE_FREQUENCY = 256
_CELLS_PER_STEP = 1 << 21


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row, including duplicates.

    Words are split on ASCII whitespace, and A to Z are lowercased. A document's set is its distinct shingles, or its
    whole word sequence if it is shorter than one shingle; shingles are compared by 57-bit hashes. Documents match if
    the Jaccard similarity of their sets is at least ``threshold`` (inclusive), with no false negatives. A null, empty
    or blank text has no shingles and matches nothing. ``component_id`` is the minimum ``doc_id`` in the component, and
    is null only if all of its IDs are null. Long texts are not truncated; their blocks hold fewer rows instead.
    """
    if not (0 < threshold <= 1 and shingle_words > 0):
        raise ValueError(
            "threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    bound = Fraction(str(threshold)).limit_denominator()
    hashed_docs = docs.select(doc_id(), sanitize_text().alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    deduplicated = hashed_docs.groupBy("digest").agg(
        F.any_value("text").alias("text"), F.min("doc_id").alias("lowest")
    )
    texts = materialize_and_free_shuffle(
        deduplicated.withColumn("id", F.monotonically_increasing_id())
    )

    sizes, rows = build_incidence_matrix(
        texts.select("id", "text"), shingle_words, bound
    )
    with_sizes = texts.drop("text").join(sizes, "id").withColumnRenamed("id", "root")
    with_roots = stash(
        replace_nodes(with_sizes, _find_row_components(rows, bound, block_rows), "root")
    )
    component_ids = Lookup(
        stash(with_roots.groupBy("root").agg(F.min("lowest").alias("name"))), "root"
    )
    components_by_digest = Lookup(
        stash(component_ids.join(with_roots).select("digest", "size", "name")), "digest"
    )
    return components_by_digest.join(stash(hashed_docs.drop("text"))).selectExpr(
        "doc_id", "size AS n_shingles", "IF(size > 0, name, doc_id) AS component_id"
    )


def _find_row_components(
    rows: DataFrame, bound: Fraction, block_rows: int
) -> DataFrame:
    """Return (node, root) for the IDs of rows with at least one match."""
    # Block by MinHash: two rows share their minimum column hash with a probability close to their similarity.
    min_hash = F.array_min(
        F.transform("columns", lambda column: F.xxhash64(column))
    ).alias("anchor")
    weighted = stash(
        rows.select(
            "id", min_hash, F.ceil(F.size("columns") / ENTRIES_PER_ROW).alias("weight")
        )
    )
    # Split large clusters with two different seeds so that the diagonal blocks connect the splits.
    block_ids = F.array(
        *(F.xxhash64("anchor", _split_index(seed), F.lit(seed)) for seed in range(2))
    )
    blocks = F.slice(block_ids, 1, F.least("n_pieces", F.lit(2)).cast("int")).alias(
        "blocks"
    )
    block_assignments = stash(
        _add_split_count(weighted, "anchor", block_rows).select("id", "weight", blocks)
    )

    diagonal_tiles = block_assignments.selectExpr(
        "id", "explode(blocks) AS tile", "true AS is_left", "true AS is_right"
    )
    components = find_component_roots(_tile_links(diagonal_tiles, rows, bound))
    labelled = replace_nodes(
        block_assignments.selectExpr(
            "id", "weight", "blocks[0] AS block", "id AS label"
        ),
        components,
        "label",
    )
    remaining_tiles = _build_remaining_tiles(
        rows.join(labelled.hint("merge"), "id"), bound, block_rows
    )
    return find_component_roots(
        components.union(_tile_links(remaining_tiles, rows, bound))
    )


def _build_remaining_tiles(
    rows: DataFrame, bound: Fraction, block_rows: int
) -> DataFrame:
    """Build tiles covering every cross-component pair that could match with a prefix column as its first shared column.

    At least one row of such a pair is outside that column's largest component. Those rows form the left sides, grouped
    by block. Rows that share one of their prefix columns and pass the size filter form the right sides.
    """
    entries = materialize_and_free_shuffle(_build_prefix_entries(rows, bound))
    labels_by_column = (
        entries.groupBy("column", "label")
        .agg(F.count("*").alias("count"), *_size_range_aggregates())
        .groupBy("column")
    )
    column_stats = labels_by_column.agg(
        F.count("*").alias("n"),
        F.max_by("label", "count").alias("main"),
        *_size_range_aggregates(),
    )
    entries = materialize_and_free_shuffle(
        _join_with_size_filter(
            entries, column_stats.filter("n > 1 AND size <= largest_partner").drop("n")
        )
    )

    probes = entries.filter("label != main")
    # First drop rows that cannot match any probe of a column, to avoid joining each of them with every block.
    candidates = _join_with_size_filter(
        entries.drop("block", "label", "main"),
        probes.groupBy("column").agg(*_size_range_aggregates()),
    )
    block_candidates = _join_with_size_filter(
        candidates,
        probes.groupBy("column", "block").agg(*_size_range_aggregates()),
        keys_of=entries,
    )
    distinct_candidates = materialize_and_free_shuffle(
        block_candidates.select("id", "weight", "block").distinct()
    )
    right = stash(
        _add_split_count(distinct_candidates, "block", block_rows).withColumn(
            "tile", F.xxhash64("block", _split_index(0))
        )
    )
    tiles = Lookup(stash(right.select("block", "tile").distinct()), "block")
    left = tiles.join(stash(probes.select("block", "id").distinct()), "inner")
    sides = left.selectExpr("id", "tile", "true AS is_left").union(
        right.selectExpr("id", "tile", "false")
    )
    return sides.withColumn("is_right", ~F.col("is_left"))


def _build_prefix_entries(rows: DataFrame, bound: Fraction) -> DataFrame:
    """Explode each row into its prefix columns, each with a ``largest_partner`` size bound.

    The bound is the maximum size of a matching row whose first shared column is this one, since such a row can only
    share the columns from that position onward.
    """
    numerator, denominator = bound.as_integer_ratio()
    min_overlap = f"int((size * {numerator} + {denominator - 1}) DIV {denominator})"
    prefix = f"slice(columns, 1, size(columns) - {min_overlap} + 1) AS prefix"
    passthrough_cols = ["id", "weight", "block", "label", "size"]
    prefixes = rows.selectExpr(
        *passthrough_cols, "bigint(size(columns)) AS n_columns", prefix
    )
    return prefixes.selectExpr(
        *passthrough_cols, "n_columns", "posexplode(prefix) AS (place, column)"
    ).selectExpr(
        *passthrough_cols,
        "column",
        f"(n_columns - place) * {numerator + denominator} DIV {numerator} - size AS largest_partner",
    )


def _size_range_aggregates() -> list[Column]:
    return [
        F.min("size").alias("size"),
        F.max("largest_partner").alias("largest_partner"),
    ]


def _join_with_size_filter(
    entries: DataFrame, partner_stats: DataFrame, keys_of: DataFrame | None = None
) -> DataFrame:
    """Join entries to ``partner_stats`` on ``column``, where the :func:`_size_range_aggregates` bounds allow a match."""
    renames = {"size": "at_least", "largest_partner": "at_most"}
    joined = Lookup(
        materialize_and_free_shuffle(partner_stats.withColumnsRenamed(renames)),
        "column",
    ).join(entries, "inner", keys_of)
    return joined.filter("largest_partner >= at_least AND size <= at_most").drop(
        *renames.values()
    )


def _add_split_count(rows: DataFrame, key: str, block_rows: int) -> DataFrame:
    """Add ``n_pieces``, the number of blocks needed for each key based on the total ``weight`` of its rows."""
    split_counts = rows.groupBy(key).agg(
        F.ceil(F.sum("weight") / block_rows).alias("n_pieces")
    )
    return (
        Lookup(stash(split_counts.filter("n_pieces > 1")), key)
        .join(rows)
        .fillna(1, "n_pieces")
    )


def _split_index(seed: int) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(seed)), "n_pieces")


def _tile_links(tiles: DataFrame, rows: DataFrame, bound: Fraction) -> DataFrame:
    """Return a spanning set of (a, b) edges that connects the matching rows within each tile."""
    # Join each row once, and only then replicate it to its tiles.
    tile_assignments = tiles.groupBy("id").agg(
        F.collect_list(F.struct("tile", "is_left", "is_right")).alias("places")
    )
    tile_rows = rows.join(tile_assignments.hint("merge"), "id").select(
        "id", "size", "columns", F.inline("places")
    )
    return materialize_and_free_shuffle(
        map_groups(
            tile_rows, "tile", partial(_find_tile_edges, bound), "a bigint, b bigint"
        )
    )


def _find_tile_edges(bound: Fraction, tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    left, right = (
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("is_left", "is_right")
    )
    overlaps = count_overlaps(tile["columns"].take(left), tile["columns"].take(right))
    sizes = tile["size"].to_numpy()
    numerator, denominator = bound.as_integer_ratio()
    left_matches, right_matches = np.nonzero(
        overlaps * (numerator + denominator)
        >= np.add.outer(sizes[left], sizes[right]) * numerator
    )

    ids, nodes = np.unique(tile["id"].to_numpy(), return_inverse=True)
    roots = ids[
        merge_roots(
            np.arange(len(ids)), nodes[left[left_matches]], nodes[right[right_matches]]
        )
    ]
    if (is_non_root := ids != roots).any():
        yield pa.record_batch({"a": ids[is_non_root], "b": roots[is_non_root]})


def count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Multiply one block of sparse rows by the transpose of another. Each row is a list of distinct column IDs."""
    overlaps = np.zeros((len(left), len(right)), np.int64)
    left_index = _InvertedIndex(left)
    right_index = _InvertedIndex(right)
    _, *shared = np.intersect1d(
        left_index.columns, right_index.columns, assume_unique=True, return_indices=True
    )
    shared = np.stack(shared)
    pair_counts = left_index.counts[shared[0]] * right_index.counts[shared[1]]
    is_dense = pair_counts * _DENSE_INVERSE_FREQUENCY > overlaps.size

    dense = shared[:, is_dense]
    chunk_size = max(_CELLS_PER_STEP // max(*overlaps.shape, 1), 1)
    for start in range(0, dense.shape[1], chunk_size):
        left_cols, right_cols = dense[:, start : start + chunk_size]
        overlaps += (
            left_index.dense(left_cols).T @ right_index.dense(right_cols)
        ).astype(np.int64)

    sparse = shared[:, ~is_dense]
    for chunk in slice_by_size(pair_counts[~is_dense], _CELLS_PER_STEP):
        left_cols, right_cols = sparse[:, chunk]
        repeated_cols = np.repeat(right_cols, left_index.counts[left_cols])
        cells = np.repeat(
            left_index.rows_of(left_cols), right_index.counts[repeated_cols]
        ) * len(right) + right_index.rows_of(repeated_cols)
        np.add.at(overlaps.reshape(-1), cells, 1)
    return overlaps


class _InvertedIndex:
    """Inverted index over a block of rows, mapping each of its ``columns`` to the rows that contain it."""

    def __init__(self, rows: pa.ListArray):
        entries = rows.flatten().to_numpy()
        order = np.argsort(entries)
        self._n_rows = len(rows)
        self._rows = rows.value_parent_indices().to_numpy()[order]
        self.columns, self._starts, self.counts = np.unique(
            entries[order], return_index=True, return_counts=True
        )

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[spans(self._starts[columns], self.counts[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(columns), self._n_rows), np.float32)
        matrix[
            np.repeat(np.arange(len(columns)), self.counts[columns]),
            self.rows_of(columns),
        ] = 1
        return matrix
