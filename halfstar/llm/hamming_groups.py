"""Exact connected components of fingerprints within a Hamming radius, without materializing pairs as rows.

Fingerprints are bucketed using pigeonhole tables. Each task compares the rows of a tile, normally one whole bucket,
and emits only enough edges to describe their connectivity.

A skewed bucket, such as one caused by a large cluster of near-duplicates, is split randomly into tiles. The split
differs between tables, so the first pass already connects most of the cluster. A second pass then compares the rows
outside their bucket's largest component with all rows of that bucket, so no edge that could merge components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import run_ends, find_run_offsets, rebatch_by_key
from halfstar.llm.bit_slices import find_pairs_within_radius
from halfstar.llm.block_tables import BlockTables
from halfstar.llm.corpus import materialize_and_free_shuffle
from halfstar.operators.components import (
    find_component_roots,
    merge_roots,
    replace_nodes,
)
from halfstar.operators.lookup import Lookup
from halfstar.runtime import stash

TILE_ROWS = 1024
# Approximate sample size per tile for estimating bucket sizes. The estimates only affect how work is partitioned.
SAMPLED_ROWS_PER_TILE = 32


def find_hamming_components(
    points: DataFrame, tables: BlockTables, radius: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return (node, root) for the (id, fingerprint) rows of ``points`` that have at least one edge.

    Two points have an edge if they share a bucket and are within Hamming distance ``radius``.
    """
    # Scale the tile size with the corpus so that average-sized buckets are never split.
    tile_rows = max(tile_rows, 4 * points.count() >> tables.key_bits)
    buckets = tables.buckets("fingerprint")
    skewed_buckets = Lookup(
        stash(_find_skewed_buckets(points, buckets, tile_rows)), "bucket"
    )
    bucketed = points.select(
        "id",
        F.col("id").alias("label"),
        "fingerprint",
        F.explode(buckets).alias("bucket"),
    )
    entries = skewed_buckets.join(bucketed).selectExpr(
        "*", "pmod(xxhash64(bucket, id), coalesce(n_pieces, 1)) AS piece"
    )

    components = find_component_roots(
        _find_tile_edges(
            entries.withColumn("tile", F.xxhash64("bucket", "piece")), radius
        )
    )
    if not skewed_buckets.size.n_rows:
        return components
    members = stash(
        replace_nodes(entries.filter("n_pieces IS NOT NULL"), components, "label")
    )
    return find_component_roots(
        components.union(
            _find_tile_edges(build_outlier_tiles(members, tile_rows), radius)
        )
    )


def build_outlier_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate the rows of split buckets so that each ``tile`` pairs one split with one batch of the bucket's outliers.

    ``members`` has a ``bucket``, an ``id``, a component ``label`` and a split index ``piece`` out of ``n_pieces``.
    Outliers are the rows outside their bucket's largest component.
    """
    component_sizes = members.groupBy("bucket", "label").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max_by("label", "count").alias("main"),
        F.expr(f"ceil((sum(count) - max(count)) / {tile_rows}) AS n_lots"),
    )
    multi_component_rows = Lookup(
        stash(bucket_stats.filter("n_lots > 0")), "bucket"
    ).join(members, "inner")
    passthrough_cols = [name for name in members.columns if name != "piece"]
    all_rows = multi_component_rows.selectExpr(
        *passthrough_cols, "piece", "explode(sequence(0L, n_lots - 1)) AS lot"
    )
    outliers = multi_component_rows.filter("label != main").selectExpr(
        *passthrough_cols,
        "explode(sequence(0L, n_pieces - 1)) AS piece",
        "pmod(xxhash64(id), n_lots) AS lot",
    )
    return all_rows.union(outliers).withColumn(
        "tile", F.xxhash64("bucket", "piece", "lot")
    )


def _find_skewed_buckets(
    points: DataFrame, buckets: Column, tile_rows: int
) -> DataFrame:
    sample_modulus = max(tile_rows // SAMPLED_ROWS_PER_TILE, 1)
    sampled = points.filter(f"pmod(hash(id), {sample_modulus}) = 0")
    counts = (
        sampled.select(F.explode(buckets).alias("bucket")).groupBy("bucket").count()
    )
    return counts.selectExpr(
        "bucket", f"ceil(count * {sample_modulus} / {tile_rows}) AS n_pieces"
    ).filter("n_pieces > 1")


def _find_tile_edges(tiles: DataFrame, radius: int) -> DataFrame:
    """Return (label, anchor) edges from each label to the lowest label connected to it in a tile, without self-loops."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            sizes = np.diff(find_run_offsets(batch["tile"].to_numpy()))
            rows = batch.filter(np.repeat(sizes > 1, sizes)).sort_by(
                [("tile", "ascending"), ("label", "ascending")]
            )
            tile_ids, labels, fingerprints = (
                column.to_numpy() for column in rows.columns
            )
            roots = np.arange(len(rows))
            for pairs in find_pairs_within_radius(
                fingerprints.view(np.uint64),
                run_ends(tile_ids, labels),
                run_ends(tile_ids),
                radius,
            ):
                roots = merge_roots(roots, *pairs)
            yield pa.record_batch({"label": labels, "anchor": labels[roots]}).filter(
                labels != labels[roots]
            )

    partitioned = tiles.select("tile", "label", "fingerprint").repartition("tile")
    # Spark uses a much faster radix sort for a single integer key, so sort by tile here and by label in the UDF.
    return materialize_and_free_shuffle(
        partitioned.sortWithinPartitions("tile").mapInArrow(
            emit_edges, "label bigint, anchor bigint"
        )
    )
