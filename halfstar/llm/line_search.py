"""Generate candidates for edit distance verification by self-joining line sketches on pigeonhole blocks.

A sketch consists of eight 64-bit fingerprints. The join has two levels, because a hash table is far cheaper to join
within a task than through a shuffle:

- The leading fingerprints have pigeonhole tables that cover the full Hamming radius. Tables with the same leading
  blocks share a *route*. Spark shuffles each line once per route, using the bits of those blocks as the bucket key.
- Each task joins a bucket's lines on the route's tables and on the blocks of the other fingerprints. These blocks
  find most similar lines outside the radius without an extra shuffle.

On both levels, key length grows with the corpus, so bucket sizes and comparisons per line stay roughly constant.
Longer keys are combined with more routes and fingerprints to maintain recall.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, combinations, count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    binary_to_records,
    records_to_binary,
    slice_by_size,
    mix64,
    run_ends,
    spans,
)
from halfstar.llm.block_tables import BlockTables
from halfstar.llm.corpus import materialize_and_free_shuffle
from halfstar.llm.edit_distance import PREFIX_CHARACTERS
from halfstar.llm.hamming_groups import build_outlier_tiles
from halfstar.llm.line_sketches import (
    SKETCH_DTYPE,
    SKETCH_BITS,
    SKETCH_WORDS,
    hamming_distances,
    may_be_similar,
)
from halfstar.llm.parcels import map_groups, pack_records
from halfstar.operators.components import merge_roots, replace_nodes
from halfstar.operators.lookup import Lookup
from halfstar.runtime import stash

TILE_ROWS = 1 << 16
# Split a bucket only above this multiple of the target size, estimated from about this many sampled rows per tile.
SKEW_FACTOR = 4
SAMPLED_ROWS_PER_TILE = 256

# Approximate limits on lines and characters for each cell in which distant pairs are verified.
CELL_ROWS = 1 << 13
CHARACTERS_PER_CELL = 1 << 25

# Each pass shuffles this many routes, or more if they fit the row budget. Bounds disk usage without affecting results.
_ROUTES_PER_PASS = 4
_ROWS_PER_PASS = 1 << 21
_PAIRS_PER_STEP = 1 << 13
_MAX_PENDING_PAIRS = 1 << 12
# Hash-based pruning stops once a table has at most this many rows to sort, or a pass retains at least this fraction.
_SORTED_ROWS, _STAYING_SHARE = 1 << 11, 0.75
# Up to this many pairs, verifying each one is cheaper than prefiltering on sketch heads.
SMALL_PAIR_COUNT = 32
_MIN_KEY_BITS = 8
# Each bucket key bit separates some similar lines. Add a fingerprint at each of these key widths to restore recall.
_EXTRA_FINGERPRINT_BITS = (6, 18)
# Wide-key routes replace a larger set of routes, and match its recall with an extra fingerprint and this many splits.
_WIDE_SPLIT_COUNT = 2
# Tables are sorted on one packed 64-bit word per line: join key, length in steps of 1/64 of an octave, then row index.
_ROW_BITS = 24
_LENGTH_BITS = 12
_STEPS_PER_OCTAVE = 64
_ROW_MASK = (1 << _ROW_BITS) - 1

_POINT_DTYPE = np.dtype(
    [("id", np.int64), ("length", np.int32), ("sketch", SKETCH_DTYPE)]
)
_PACKED_SCHEMA = "route int, band int, bucket bigint, points binary"
_SEARCH_RESULT_SCHEMA = (
    "cluster bigint, size bigint, id bigint, band int, distance bigint, closest bigint,"
    " tile bigint, route int, n_rows bigint, length int"
)

PairFinder = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Iterator[np.ndarray]]


@dataclass(frozen=True)
class LineMatchConfig:
    """Matching thresholds. Two distinct normalised lines match if they are candidates with enough edit similarity.

    Lines are guaranteed to collide if any of their first ``n_fingerprints`` fingerprints differ by at most
    ``max_distance`` bits, and more distant lines are likely to. The full sketches then estimate their overlap, the
    Jaccard similarity of their n-grams. All colliding lines with at least ``min_overlap`` are candidates. Lower
    ``min_overlap`` together with ``min_similarity``.

    Changing a fifth of a line's words can push the overlap below ``near_overlap``, but dissimilar lines that share a
    passage fall in the same range. These *distant* pairs are therefore verified last, and only if still unconnected.
    """

    max_distance: int = 6
    min_similarity: float = 0.8
    near_overlap: float = 0.68
    min_overlap: float = 0.3
    n_fingerprints: int = 1

    def __post_init__(self) -> None:
        if not (
            0 < self.min_similarity <= 1
            and 0 <= self.min_overlap <= self.near_overlap <= 1
        ):
            raise ValueError(
                f"The thresholds of {self} must lie in order between 0 and 1"
            )
        if not 0 < self.n_fingerprints <= SKETCH_WORDS:
            raise ValueError(
                f"A sketch has 1 to {SKETCH_WORDS} fingerprints, not {self.n_fingerprints}"
            )

    @property
    def far_bits(self) -> int:
        """The maximum Hamming distance between the sketches of a candidate pair."""
        return _expected_hamming_distance(self.min_overlap)

    def candidate_bits(self, lengths: np.ndarray | int) -> np.ndarray:
        """Return the maximum Hamming distance for clustering lines of each length. Pairs beyond it are distant."""
        return np.where(
            lengths <= PREFIX_CHARACTERS,
            self.far_bits,
            _expected_hamming_distance(self.near_overlap),
        )


def _expected_hamming_distance(overlap: float) -> int:
    return int(SKETCH_BITS * math.acos(2 * overlap / (1 + overlap)) / math.pi)


@dataclass(frozen=True)
class SearchRoute:
    """The pigeonhole ``tables`` of one fingerprint that share the blocks in ``shared``, all stored as bit masks.

    The other fingerprints are split into blocks in ``n_cuts`` different ways.
    """

    word: int
    shared: int
    tables: tuple[int, ...]
    n_cuts: int = 1

    def bucket_mask(self, n_bits: int) -> int:
        """Return a mask of ``n_bits`` shared bits, spread evenly across their blocks."""
        bits = [1 << position for position in range(64) if self.shared >> position & 1]
        return sum(bits[i * len(bits) // n_bits] for i in range(n_bits))

    def keys(self, n_rows: int) -> list[tuple[int, int]]:
        """Return each table's (word, mask) for a bucket of ``n_rows``. Routes split the other words differently."""
        n_bits = max(n_rows.bit_length() + 1, _MIN_KEY_BITS)
        blocks = []
        for start in range(64 * self.word, SKETCH_BITS * self.n_cuts, SKETCH_BITS):
            positions = np.argsort(
                mix64(np.arange(start, start + 64, dtype=np.uint64) + self.shared)
            )
            blocks += [
                sum(1 << position for position in block)
                for block in batched(positions[64 % n_bits :].tolist(), n_bits)
            ]
        secondary_keys = [
            (word, block)
            for word in range(SKETCH_WORDS)
            if word != self.word
            for block in blocks
        ]
        return [(self.word, table) for table in self.tables] + secondary_keys


@dataclass(frozen=True)
class SearchLayout:
    """The routes of a search and the bucket key width, in bits, for each length band."""

    routes: Sequence[SearchRoute]
    bucket_bits: Mapping[int, int]

    @classmethod
    def plan(
        cls,
        band_sizes: Mapping[int, int],
        match: LineMatchConfig,
        tile_rows: int = TILE_ROWS,
    ) -> SearchLayout:
        """Choose the shortest keys, and hence the fewest routes, that give about ``tile_rows`` lines per bucket."""
        bucket_bits = {
            band: ((n - 1) // tile_rows).bit_length() for band, n in band_sizes.items()
        }
        max_bucket_bits = max(bucket_bits.values(), default=0)
        n_words = match.n_fingerprints + bisect(
            _EXTRA_FINGERPRINT_BITS, max_bucket_bits
        )
        for table_groups, n_splits in _generate_table_groups(match.max_distance):
            if min(map(int.bit_count, table_groups)) >= max_bucket_bits:
                words = range(SKETCH_WORDS)[: n_words + (n_splits > 1)]
                return cls(
                    [
                        SearchRoute(word, *group, n_splits)
                        for word in words
                        for group in table_groups.items()
                    ],
                    bucket_bits,
                )


def _generate_table_groups(
    radius: int,
) -> Iterator[tuple[dict[int, tuple[int, ...]], int]]:
    """Yield table sets that cover ``radius``, grouped by increasingly wide shared masks, each with its ``n_cuts``."""
    for n_shared in count(1):
        # Two extra blocks distinguish the lines within a bucket.
        tables = BlockTables(radius, n_shared + 2)
        keys_by_prefix = groupby(
            combinations(tables.blocks, tables.key_blocks),
            lambda blocks: sum(blocks[:n_shared]),
        )
        yield {
            shared_mask: tuple(map(sum, keys)) for shared_mask, keys in keys_by_prefix
        }, 1
        # Re-splitting the remaining bits per route allows wider shared masks with the same number of routes. This
        # needs more tables but no extra shuffle.
        yield {
            shared_mask: _build_covering_tables(shared_mask, radius)
            for shared_mask in BlockTables(radius, n_shared).masks
        }, _WIDE_SPLIT_COUNT


def _build_covering_tables(shared_mask: int, radius: int) -> tuple[int, ...]:
    """Return table masks that cover ``radius`` for fingerprints that agree on the bits in ``shared_mask``."""
    remaining_bits = [
        1 << position for position in range(64) if not shared_mask >> position & 1
    ]
    blocks = [sum(remaining_bits[offset :: radius + 2]) for offset in range(radius + 2)]
    return tuple(shared_mask + left + right for left, right in combinations(blocks, 2))


class LineSearch:
    """Finds candidate clusters in ``points_df``, which holds sketches as (id, length, band, sketch).

    A cluster is a connected component of candidate pairs within one tile. It is stored as (cluster, size, id, band),
    so pairs are never materialised as rows. A tile is a whole bucket unless the bucket is skewed by many
    near-duplicates. Skewed buckets are salted into several tiles, differently on each route, and
    :meth:`stray_clusters` recovers the candidates missed as a result.

    Of a line's distant candidates, the clusters include only the nearest, which is the most likely match. Once the
    clusters are verified, :meth:`distant_cells` groups the line with all others that could still merge components.
    """

    def __init__(
        self, points_df: DataFrame, match: LineMatchConfig, tile_rows: int = TILE_ROWS
    ):
        self._points = points_df
        self._match = match
        self._tile_rows = tile_rows
        self._band_sizes = dict(points_df.groupBy("band").count().collect())
        self._layout = SearchLayout.plan(self._band_sizes, match, tile_rows)
        self._routes = range(len(self._layout.routes))
        self._findings: list[DataFrame] = []

        sample_modulus = max(tile_rows // SAMPLED_ROWS_PER_TILE, 1)
        sample_df = self._parcels(
            points_df.filter(f"pmod(hash(id), {sample_modulus}) = 0"), self._routes
        )
        n_splits = F.ceil(
            F.sum(F.length("points"))
            * (sample_modulus / _POINT_DTYPE.itemsize / tile_rows)
        )
        bucket_sizes_df = sample_df.groupBy("bucket").agg(n_splits.alias("n_pieces"))
        self._crowded = Lookup(
            stash(bucket_sizes_df.filter(f"n_pieces > {SKEW_FACTOR}")), "bucket"
        )

    @property
    def cuts_buckets(self) -> bool:
        return self._crowded.size.n_rows > 0

    def clusters(self) -> DataFrame:
        """Return the distinct clusters across all tiles."""
        n_routes_in_budget = _ROWS_PER_PASS // max(sum(self._band_sizes.values()), 1)
        result_dfs = []
        for routes in batched(self._routes, max(_ROUTES_PER_PASS, n_routes_in_budget)):
            packed_df = self._crowded.join(self._parcels(self._points, routes))
            salt_expr = (
                "IF(n_pieces IS NULL, 0, pmod(xxhash64(bucket, points), n_pieces))"
            )
            result_dfs.append(
                self._search(
                    packed_df.selectExpr("*", f"xxhash64(bucket, {salt_expr}) AS tile")
                )
            )
        return materialize_and_free_shuffle(
            _results_to_clusters(reduce(DataFrame.union, result_dfs))
        )

    def stray_clusters(self, groups: DataFrame) -> DataFrame:
        """Return the clusters from joining each skewed bucket with its outliers (lines outside its main component)."""
        packed_df = self._crowded.join(
            self._parcels(self._points, self._routes), "inner"
        )
        unpacked_df = packed_df.mapInArrow(
            _unpack_points, packed_df.withColumn("id", F.lit(0).cast("bigint")).schema
        ).selectExpr(
            "*", "id AS label", "pmod(xxhash64(bucket, id), n_pieces) AS piece"
        )
        members = materialize_and_free_shuffle(
            replace_nodes(materialize_and_free_shuffle(unpacked_df), groups, "label")
        )
        return _results_to_clusters(
            self._search(build_outlier_tiles(members, self._tile_rows))
        )

    def distant_cells(self, members: DataFrame, groups: DataFrame) -> DataFrame:
        """Assign lines to cells covering every distant pair that collided in a tile and spans two ``groups``.

        Both lines of such a pair recorded a distant candidate, unless they shared a cluster that split during
        verification, so only those lines are joined again. A tile with many of them is split into pieces, with one
        ``cell`` per pair of pieces. Rows have the line's ``id``, ``band`` and ``label``, plus the columns required by
        :meth:`distant_pairs`.
        """
        labels_df = replace_nodes(
            members.selectExpr("cluster", "id AS label"), groups, "label"
        )
        split_clusters_df = (
            labels_df.groupBy("cluster")
            .agg(F.expr("min(label) != max(label) AS is_split"))
            .filter("is_split")
        )
        results_df = Lookup(
            materialize_and_free_shuffle(split_clusters_df), "cluster"
        ).join(reduce(DataFrame.union, self._findings))
        unresolved_df = results_df.filter(
            f"is_split OR distance < {SKETCH_BITS}"
        ).selectExpr("tile", "route", "n_rows", "band", "length", "id", "id AS label")
        labelled_df = materialize_and_free_shuffle(
            replace_nodes(unresolved_df, groups, "label")
        )
        load_expr = (
            f"greatest(count(*) / {CELL_ROWS}, sum(length) / {CHARACTERS_PER_CELL})"
        )
        n_splits_expr = f"CASE WHEN min(label) = max(label) THEN 0 WHEN {load_expr} <= 1 THEN 1 ELSE ceil(2 * {load_expr}) END"
        tile_lookup = Lookup.of(
            labelled_df.groupBy("tile")
            .agg(F.expr(f"{n_splits_expr} AS n_pieces"))
            .filter("n_pieces > 0"),
            "tile",
        )
        replicated_df = tile_lookup.join(labelled_df, "inner").selectExpr(
            "*",
            "pmod(xxhash64(id), n_pieces) AS piece",
            "explode(sequence(0L, n_pieces - 1)) AS partner",
        )
        cell_expr = (
            "xxhash64(tile, least(piece, partner), greatest(piece, partner)) AS cell"
        )
        return replicated_df.selectExpr(
            cell_expr,
            "int(sign(piece - partner)) AS side",
            "route",
            "n_rows",
            "band",
            "id",
            "label",
        )

    @property
    def distant_pairs(self) -> PairFinder:
        """An executor-side function that maps a cell and its lines' sketches and lengths to distant row pairs."""
        return partial(_find_distant_pairs_in_cell, self._layout, self._match)

    def _parcels(self, points_df: DataFrame, routes: Sequence[int]) -> DataFrame:
        return points_df.mapInArrow(
            partial(_pack_points, self._layout, routes, self._tile_rows), _PACKED_SCHEMA
        )

    def _search(self, tiles_df: DataFrame) -> DataFrame:
        search_fn = partial(_search_tile, self._layout, self._match)
        results_df = materialize_and_free_shuffle(
            map_groups(
                tiles_df.select("tile", "route", "band", "points"),
                "tile",
                search_fn,
                _SEARCH_RESULT_SCHEMA,
            )
        )
        self._findings.append(results_df)
        return results_df


def _results_to_clusters(results_df: DataFrame) -> DataFrame:
    """Return the distinct clusters, plus one (size 0, null band) for each line and its nearest distant candidate."""
    nearest_df = (
        results_df.filter("closest IS NOT NULL")
        .groupBy("id")
        .agg(F.min(F.struct("distance", "closest")).closest)
    )
    pairs_df = nearest_df.toDF("one", "other").selectExpr(
        "xxhash64(least(one, other), greatest(one, other))",
        "0L",
        "explode(array(one, other))",
        "int(NULL)",
    )
    return (
        results_df.filter("size > 1")
        .select("cluster", "size", "id", "band")
        .union(pairs_df)
        .distinct()
    )


def _pack_points(
    layout: SearchLayout,
    routes: Sequence[int],
    tile_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        points, bands = np.empty(len(batch), _POINT_DTYPE), batch["band"].to_numpy()
        points["id"], points["length"] = (
            batch["id"].to_numpy(),
            batch["length"].to_numpy(),
        )
        points["sketch"] = binary_to_records(batch["sketch"], SKETCH_DTYPE)[0]
        for route_id in routes:
            route, band_route_hashes = layout.routes[route_id], mix64(
                bands.astype(np.uint64) << 32 | route_id
            )
            masks = [
                route.bucket_mask(layout.bucket_bits.get(band, 0))
                for band in range(bands.max() + 1)
            ]
            keys = (
                points["sketch"]["words"][:, route.word]
                & np.array(masks, np.uint64)[bands]
            )
            buckets = (band_route_hashes ^ keys).view(np.int64)
            first_rows, packed_points = pack_records(buckets, points, tile_rows)
            columns = [
                np.full(len(first_rows), route_id, np.int32),
                bands[first_rows],
                buckets[first_rows],
                packed_points,
            ]
            yield pa.record_batch(columns, ["route", "band", "bucket", "points"])


def _unpack_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points, offsets = binary_to_records(batch["points"], _POINT_DTYPE)
        exploded = batch.drop_columns("points").take(
            np.repeat(np.arange(len(batch)), np.diff(offsets))
        )
        exploded = exploded.add_column(
            batch.schema.names.index("points"), "points", records_to_binary(points)
        )
        yield exploded.append_column("id", pa.array(points["id"]))


def _search_tile(
    layout: SearchLayout, match: LineMatchConfig, tile: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Find a tile's clusters. Ids hash the band and members, so a cluster found on several routes deduplicates."""
    points = binary_to_records(tile["points"], _POINT_DTYPE)[0]
    ids, first_rows = np.unique(points["id"], return_index=True)
    points = points.take(first_rows)
    join = NeighbourJoin(points["sketch"], points["length"], match)
    join.search(layout.routes[tile["route"][0].as_py()].keys(len(ids)))

    sizes = np.bincount(join.roots)[join.roots]
    has_external_neighbour = join.roots != join.roots[join.closest]
    rows = np.flatnonzero((sizes > 1) | has_external_neighbour)
    band = tile["band"][0].as_py()
    cluster_ids = np.full(len(ids), band, np.uint64)
    np.add.at(cluster_ids, join.roots[rows], mix64(~ids[rows].view(np.uint64)))
    yield pa.record_batch(
        {
            "cluster": cluster_ids[join.roots[rows]].view(np.int64),
            "size": sizes[rows],
            "id": ids[rows],
            "band": np.full(len(rows), band, np.int32),
            "distance": join.distances[rows],
            "closest": pa.array(
                ids[join.closest[rows]], mask=~has_external_neighbour[rows]
            ),
            "tile": pa.repeat(tile["tile"][0], len(rows)),
            "route": pa.repeat(tile["route"][0], len(rows)),
            "n_rows": np.full(len(rows), len(ids)),
            "length": points["length"][rows],
        }
    )


def _find_distant_pairs_in_cell(
    layout: SearchLayout,
    match: LineMatchConfig,
    cell: pa.RecordBatch,
    sketches: np.ndarray,
    lengths: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield batches of distinct distant pairs that have different labels and collide in the cell's tile tables."""
    label_indices = np.unique(cell["label"].to_numpy(), return_inverse=True)[1]
    sides = cell["side"].to_numpy()
    words = np.ascontiguousarray(sketches["words"])
    n = len(cell)
    keys = layout.routes[cell["route"][0].as_py()].keys(cell["n_rows"][0].as_py())
    rows, positions = zip(
        *(_runs(table, match) for table in _build_table_keys(words, lengths, keys))
    )
    positions = np.concatenate(
        [table_positions + i * n for i, table_positions in enumerate(positions)]
    )
    seen = np.zeros(n * n, bool)
    for left, right in (
        _find_unconnected_pairs(np.concatenate(rows), positions, label_indices, 2)
        if len(positions)
        else ()
    ):
        distances = hamming_distances(
            words.take(left, axis=0), words.take(right, axis=0)
        ).view(np.int64)
        is_distant = distances > match.candidate_bits(
            np.maximum(lengths[left], lengths[right])
        )
        # A two-piece cell only handles cross-piece pairs. Each piece has its own cell, with side 0, for the rest.
        is_candidate = (
            is_distant & (distances <= match.far_bits) & (sides[left] == -sides[right])
        )
        pair_ids = np.unique(
            (np.minimum(left, right) * n + np.maximum(left, right))[is_candidate]
        )
        pairs = np.stack(np.divmod(pair_ids[~seen[pair_ids]], n))
        seen[pair_ids] = True
        if pairs.shape[1] > SMALL_PAIR_COUNT:
            pairs = pairs[
                :,
                may_be_similar(pairs, lengths, sketches["head"], match.min_similarity),
            ]
        if pairs.size:
            yield pairs


class NeighbourJoin:
    """Self-joins a tile's lines on each table, comparing pairs with an equal key and a similar length.

    ``roots`` holds the lowest row index in each row's component of candidate pairs. ``closest`` and ``distances`` hold
    each row's nearest distant candidate and its Hamming distance. A row without one is its own ``closest``.
    """

    def __init__(
        self, sketches: np.ndarray, lengths: np.ndarray, match: LineMatchConfig
    ):
        self.roots = np.arange(len(sketches))
        self._words = np.ascontiguousarray(sketches["words"])
        self._heads = sketches["head"]
        self._lengths = lengths.astype(np.int64)
        self._match = match
        self._best = SKETCH_BITS << _ROW_BITS | self.roots
        # Buffer pairs so that their sketch heads can be compared in bulk.
        self._waiting = np.zeros((3, 0), np.int64)

    @property
    def closest(self) -> np.ndarray:
        return self._best & _ROW_MASK

    @property
    def distances(self) -> np.ndarray:
        return self._best >> _ROW_BITS

    def search(self, keys: Sequence[tuple[int, int]]) -> None:
        for table in _build_table_keys(self._words, self._lengths, keys):
            rows, positions = _runs(self._thin(table), self._match)
            # Compare adjacent rows first. This connects most of a large duplicate set, so its other pairs are skipped.
            self._compare_in_steps(rows[positions], rows[positions + 1])
            for pairs in _find_unconnected_pairs(rows, positions, self.roots, 3):
                self._compare(*pairs)
        self._settle_waiting()

    def _thin(self, table: np.ndarray) -> np.ndarray:
        """Compare one row per hash slot with the others in that slot and drop it, repeating while cheaper than sorting.

        Rows with equal keys share a slot, so any two of them are either compared or both retained.
        """
        max_steps = _max_length_steps(self._match)
        n_bits = len(table).bit_length()
        hash_table = np.empty(1 << n_bits, np.uint64)
        previous_size = math.inf
        while _SORTED_ROWS < len(table) < _STAYING_SHARE * previous_size:
            slots = (table >> 64 - n_bits).view(np.int64)
            previous_size = len(table)
            hash_table[slots] = table
            pivots = hash_table[slots]
            remaining = np.flatnonzero(pivots != table)
            table, pivots = table[remaining], pivots[remaining]
            collisions = np.flatnonzero(
                (table >> _ROW_BITS) + max_steps - (pivots >> _ROW_BITS)
                <= 2 * max_steps
            )
            self._compare_in_steps(
                *(
                    entries[collisions].view(np.int64) & _ROW_MASK
                    for entries in (table, pivots)
                )
            )
        return table

    def _compare_in_steps(self, left: np.ndarray, right: np.ndarray) -> None:
        for start in range(0, len(left), _PAIRS_PER_STEP):
            self._compare(
                left[start : start + _PAIRS_PER_STEP],
                right[start : start + _PAIRS_PER_STEP],
            )

    def _compare(self, left: np.ndarray, right: np.ndarray) -> None:
        distances = hamming_distances(
            self._words.take(left, axis=0), self._words.take(right, axis=0)
        ).view(np.int64)
        candidates = np.flatnonzero(distances <= self._match.far_bits)
        candidates = candidates[
            self.roots[left[candidates]] != self.roots[right[candidates]]
        ]
        self._waiting = np.hstack(
            [
                self._waiting,
                [left[candidates], right[candidates], distances[candidates]],
            ]
        )
        if self._waiting.shape[1] > _MAX_PENDING_PAIRS:
            self._settle_waiting()

    def _settle_waiting(self) -> None:
        pairs, distances, self._waiting = (
            self._waiting[:2],
            self._waiting[2],
            self._waiting[:, :0],
        )
        is_candidate = may_be_similar(
            pairs, self._lengths, self._heads, self._match.min_similarity
        )
        is_near = distances <= self._match.candidate_bits(
            self._lengths[pairs].max(axis=0)
        )
        self.roots = merge_roots(self.roots, *pairs[:, is_candidate & is_near])
        is_distant = is_candidate & ~is_near
        np.minimum.at(
            self._best,
            pairs[:, is_distant].ravel(),
            (distances[is_distant] << _ROW_BITS | pairs[::-1, is_distant]).ravel(),
        )


def _build_table_keys(
    words: np.ndarray, lengths: np.ndarray, keys: Sequence[tuple[int, int]]
) -> Iterator[np.ndarray]:
    """Yield one array per table, packing each row's hashed key, quantised length and index into a 64-bit word."""
    words = words.T.copy()
    low_bits = (_STEPS_PER_OCTAVE * np.log2(lengths)).astype(
        np.int64
    ) << _ROW_BITS | np.arange(len(lengths))
    for word, mask in keys:
        table = words[word] & mask
        table *= 0x9E3779B97F4A7C15
        table &= (1 << 64) - (1 << _LENGTH_BITS + _ROW_BITS)
        table |= low_bits.view(np.uint64)
        yield table


def _runs(table: np.ndarray, match: LineMatchConfig) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices in sort order and the positions where the next row has an equal key and a similar length."""
    table = np.sort(table)
    return table.view(np.int64) & _ROW_MASK, np.flatnonzero(
        np.diff(table >> _ROW_BITS) <= _max_length_steps(match)
    )


def _max_length_steps(match: LineMatchConfig) -> int:
    """Return the maximum difference in quantised length between two similar lines."""
    return 1 + int(-_STEPS_PER_OCTAVE * math.log2(match.min_similarity))


def _find_unconnected_pairs(
    rows: np.ndarray, positions: np.ndarray, roots: np.ndarray, min_run_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs with different roots from each run of at least ``min_run_length`` rows.

    ``positions`` identifies the rows that are in the same run as the next row.
    """
    run_offsets = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
    sizes = np.diff(run_offsets, append=len(positions)) + 1
    starts = positions[run_offsets[sizes >= min_run_length]]
    sizes = sizes[sizes >= min_run_length]
    members = rows[spans(starts, sizes)]
    ends = np.repeat(np.cumsum(sizes), sizes)
    group_keys = ends * len(roots) + roots[members]
    order = np.argsort(group_keys)
    members = members[order]
    group_ends = run_ends(group_keys[order])
    for chunk in slice_by_size(ends - group_ends, _PAIRS_PER_STEP):
        counts = ends[chunk] - group_ends[chunk]
        yield np.repeat(members[chunk], counts), members[
            spans(group_ends[chunk], counts)
        ]
