"""Corpus-wide deduplication of exact and near-duplicate lines.

Each line is normalised to its lower-cased words. Exact duplicates are reduced to their first occurrence before the
shuffle. Near-duplicate candidates are found from the SimHashes of their character n-grams (see ``line_sketches``),
joined on pigeonhole blocks (see ``line_search``). Text is fetched once, for candidates only, and edit similarity
determines which candidate pairs match (see ``line_links``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import binary_to_records, ragged_range, rebatch_by_text_bytes
from halfstar.llm.corpus import (
    DOC_KEY_COLUMNS,
    bind_once,
    doc_sort_key,
    select_keyed_rows,
    select_keyed_texts,
    materialize_and_free_shuffle,
    sanitize_text,
)
from halfstar.llm.line_links import connect_cells, connect_clusters
from halfstar.llm.line_search import TILE_ROWS, LineMatchConfig, LineSearch
from halfstar.llm.line_sketches import (
    SKETCH_DTYPE,
    LineNormaliser,
    LineSketcher,
    get_length_band,
)
from halfstar.operators.components import find_component_roots, replace_nodes
from halfstar.operators.lookup import Lookup

_LINES_PER_BATCH = 1 << 14
_SKETCH_SCHEMA = (
    "doc_id bigint, text_hash bigint, line_no int, length int, band int, digest bigint, fingerprint bigint,"
    " sketches array<binary>"
)


def sketch_lines(
    docs_df: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Compute SimHash sketches for every line of every document.

    Each row has ``DOC_KEY_COLUMNS``, a zero-based ``line_no``, and the normalised line's ``length``, ``band``,
    ``digest`` and ``sketches``. ``fingerprint`` is the first 64 bits of the first sketch. A line without words has no
    sketches and a null digest and fingerprint.
    """
    return select_keyed_texts(docs_df).mapInArrow(
        partial(_sketch_batches, match), _SKETCH_SCHEMA
    )


def dedup_lines(
    docs_df: DataFrame,
    match: LineMatchConfig = LineMatchConfig(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` and record the count in ``n_removed_lines``.

    In each connected component of matching lines, the occurrence with the lowest document id, then the lowest line
    number, is kept verbatim. Lines are split on line feeds, and lines without words are always kept. A document that
    loses all its lines gets an empty text, a null text stays null, and duplicate rows all keep the same lines. Very
    long lines are compared in full; dissimilar ones are almost always ruled out by their sketches, and otherwise the
    comparison exits early.
    """
    keyed_df = select_keyed_rows(docs_df)
    dedup_key = F.coalesce("digest", F.xxhash64(*DOC_KEY_COLUMNS, "line_no"))
    first_occurrence = F.min(
        doc_sort_key("line_no", "length", "band", "sketches")
    ).alias("first")
    distinct_df = sketch_lines(docs_df, match).groupBy(dedup_key).agg(first_occurrence)
    lines_df = materialize_and_free_shuffle(
        distinct_df.select(F.monotonically_increasing_id().alias("id"), "first.*")
    )
    components_df = _find_line_components(lines_df, keyed_df, match, tile_rows)

    labelled_df = lines_df.join(components_df.toDF("id", "root"), "id", "left")
    canonical_df = (
        labelled_df.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(F.min(doc_sort_key("line_no")).alias("first"))
    )
    retained_df = (
        labelled_df.filter("root IS NULL")
        .select(doc_sort_key("line_no").alias("first"))
        .union(canonical_df.select("first"))
    )
    retained_by_doc_df = (
        retained_df.select("first.*")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list("line_no")).alias("kept"))
    )

    retained_line_nos = F.coalesce("kept", F.array())
    deduped_row = bind_once(
        F.split("row.text", "\n"),
        lambda lines: F.col("row")
        .withField(
            "text",
            F.when(
                lines.isNotNull(),
                F.array_join(F.transform(retained_line_nos, lambda i: lines[i]), "\n"),
            ),
        )
        .withField(
            "n_removed_lines",
            F.coalesce(F.array_size(lines) - F.size(retained_line_nos), F.lit(0)),
        ),
    )
    return (
        Lookup(materialize_and_free_shuffle(retained_by_doc_df), *DOC_KEY_COLUMNS)
        .join(keyed_df)
        .select(F.inline(F.array(deduped_row)))
    )


def _sketch_batches(
    match: LineMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    normaliser = LineNormaliser()
    sketcher = LineSketcher(match.min_similarity)
    for batch in rebatch_by_text_bytes(batches):
        normalised_lines = normaliser.lines(batch["text"].to_pylist())
        text_bytes, offsets = binary_to_records(batch["text"], np.uint8)
        doc_indices, line_nos = ragged_range(
            np.diff(np.flatnonzero(text_bytes == ord("\n")).searchsorted(offsets)) + 1
        )
        for start in range(0, len(normalised_lines), _LINES_PER_BATCH):
            chunk = slice(start, start + _LINES_PER_BATCH)
            lines = normalised_lines[chunk]
            lengths = np.fromiter(map(len, lines), np.int32)
            sketches = sketcher.sketches(lines)
            digests = np.fromiter(
                map(xxhash.xxh3_64_intdigest, map(str.encode, lines)), np.uint64
            )
            fingerprints = np.append(
                binary_to_records(sketches.values, SKETCH_DTYPE)[0]["words"][:, 0].view(
                    np.int64
                ),
                0,
            )
            line_columns = {
                "line_no": line_nos[chunk].astype(np.int32),
                "length": lengths,
                "band": get_length_band(lengths).astype(np.int32),
                "digest": pa.array(digests.view(np.int64), mask=lengths == 0),
                "fingerprint": pa.array(
                    fingerprints[sketches.offsets.to_numpy()[:-1]], mask=lengths == 0
                ),
                "sketches": sketches,
            }
            yield pa.record_batch(
                {name: batch[name].take(doc_indices[chunk]) for name in DOC_KEY_COLUMNS}
                | line_columns
            )


def _find_line_components(
    lines_df: DataFrame, keyed_df: DataFrame, match: LineMatchConfig, tile_rows: int
) -> DataFrame:
    """Return connected components as (node, root) for the ids of lines that match another line."""
    sketches_df = lines_df.selectExpr(
        "id", "length", "band", "posexplode(sketches) AS (step, sketch)"
    )
    search = LineSearch(
        sketches_df.selectExpr("id", "length", "band - step AS band", "sketch"),
        match,
        tile_rows,
    )
    members = search.clusters()

    # Near-duplicates share a cluster on most routes, so compare each line within its largest ("home") cluster first.
    # The other clusters then only need to merge the resulting components.
    largest_cluster_df = members.groupBy("id").agg(
        F.max(F.struct("size", "cluster", "band")).alias("home")
    )
    texts_df = _join_line_texts(
        largest_cluster_df.select("id", "home.cluster", "home.band"), lines_df, keyed_df
    )
    first_pass_df = connect_clusters(
        texts_df.selectExpr("*", "id AS label", "id AS home"), match
    )
    labels_df = first_pass_df.selectExpr(
        "id", "root AS label", "cluster AS home", "band AS home_band"
    )
    labelled_df = members.join(labels_df, "id").withColumn(
        "home", F.expr("IF(band <=> home_band, home, id)")
    )
    unresolved_df = _filter_mixed_clusters(labelled_df, "label", "home")
    second_pass_df = connect_clusters(
        unresolved_df.join(texts_df.select("id", "text").hint("merge"), "id"), match
    )
    components_df = find_component_roots(
        _select_edges(first_pass_df.union(second_pass_df))
    )
    if search.cuts_buckets:
        outliers_df = search.stray_clusters(components_df)
        members = members.union(outliers_df)
        components_df = _merge_outlier_edges(
            components_df, outliers_df, lines_df, keyed_df, match
        )

    cells_df = search.distant_cells(members, components_df)
    if search.cuts_buckets:
        texts_df = _join_line_texts(
            cells_df.select("id").distinct(), lines_df, keyed_df
        )
    edges_df = connect_cells(
        cells_df.join(texts_df.select("id", "text").hint("merge"), "id"),
        search.distant_pairs,
        match,
    )
    return (
        components_df
        if edges_df.isEmpty()
        else find_component_roots(components_df.union(edges_df))
    )


def _merge_outlier_edges(
    components_df: DataFrame,
    outliers_df: DataFrame,
    lines_df: DataFrame,
    keyed_df: DataFrame,
    match: LineMatchConfig,
) -> DataFrame:
    """Merge components using the edges in outlier clusters, which were missed when skewed buckets were split."""
    labelled_df = replace_nodes(
        outliers_df.selectExpr("*", "id AS label", "id AS home"), components_df, "label"
    )
    unresolved_df = materialize_and_free_shuffle(
        _filter_mixed_clusters(labelled_df, "label")
    )
    texts_df = _join_line_texts(
        unresolved_df.select("id").distinct(), lines_df, keyed_df
    )
    return find_component_roots(
        components_df.union(
            _select_edges(
                connect_clusters(
                    unresolved_df.join(texts_df.hint("merge"), "id"), match
                )
            )
        )
    )


def _filter_mixed_clusters(members: DataFrame, *exprs: str) -> DataFrame:
    """Keep the members of clusters in which every given expression has more than one distinct value."""
    window = "OVER (PARTITION BY cluster)"
    is_mixed = F.expr(
        " AND ".join(f"min({expr}) {window} != max({expr}) {window}" for expr in exprs)
    )
    return members.withColumn("is_mixed", is_mixed).filter("is_mixed").drop("is_mixed")


def _select_edges(verified_df: DataFrame) -> DataFrame:
    return verified_df.filter("label != root").select("label", "root")


def _join_line_texts(
    requested_df: DataFrame, lines_df: DataFrame, keyed_df: DataFrame
) -> DataFrame:
    """Add each line's ``text`` to ``requested_df`` in a single scan of the corpus. Its ids must be unique."""
    request = F.struct("line_no", F.struct(*requested_df.columns).alias("line"))
    locations_df = requested_df.join(
        lines_df.select("id", *DOC_KEY_COLUMNS, "line_no"), "id"
    )
    requests_by_doc_df = materialize_and_free_shuffle(
        locations_df.groupBy(*DOC_KEY_COLUMNS).agg(
            F.collect_list(request).alias("requests")
        )
    )
    lines_with_text = bind_once(
        F.split(sanitize_text("row.text"), "\n"),
        lambda texts: F.transform(
            "requests", lambda req: req.line.withField("text", texts[req.line_no])
        ),
    )
    return materialize_and_free_shuffle(
        Lookup(requests_by_doc_df, *DOC_KEY_COLUMNS)
        .join(keyed_df, "inner")
        .select(F.inline(lines_with_text))
        .distinct()
    )
