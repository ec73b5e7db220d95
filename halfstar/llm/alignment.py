"""Token alignment between two tokenizers on a corpus, for distillation or embedding transfer across vocabularies.

Both tokenizers encode the text with a leading space. Their shared token boundaries (byte offsets) split the tokens
into *groups*, and a token of A is *linked* to every token of B whose byte span it overlaps.

Link counts are stored in an inverted index. Documents are split into blocks, and a document's *slot* is its position
in its block. For each id pair and block, the per-document link counts are stored as compressed bitmaps, one bit plane
per bit of the count (see ``bitmaps``). Corpus-wide counts are computed with popcounts, and the same postings map pair
scores back to documents. As a result, the corpus is tokenized only once, and neither texts nor links are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.llm.arrays import (
    slice_by_size,
    find_run_offsets,
    segment_sums,
    spans,
    slice_texts_by_bytes,
)
from halfstar.llm.bitmaps import (
    DOCS_PER_BLOCK,
    build_count_planes,
    sum_count_planes,
    weighted_sums,
)
from halfstar.llm.corpus import doc_id, materialize_and_free_shuffle, sanitize_text
from halfstar.llm.parcels import map_groups
from halfstar.llm.tokenizer_pair import (
    ChunkEncoder,
    TokenizerPair,
    Tokens,
    split_chunks,
)
from halfstar.operators.lookup import Lookup
from halfstar.runtime import stash

# Approximate maximum text size per block of documents.
BLOCK_BYTES = 8 << 20
COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")

_ALIGNMENT_SCHEMA = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string"
_INDEX_SCHEMA = (
    f"block bigint, slot int, {_ALIGNMENT_SCHEMA}, a int, b int, planes array<binary>"
)


def align_documents(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return ``doc_id``, the token, group and link counts (``COUNT_COLUMNS``), and ``groups`` for each input row.

    Duplicate rows are preserved. Groups are formatted as 'a1,a2|b1;a3|b2,b3', with A's ids before the pipe. Special
    token strings are treated as ordinary text, and texts are never truncated. A text that is null or empty, or that
    either tokenizer cannot encode losslessly, has no tokens: its counts are 0 and its groups are empty.
    """
    bc_tokenizers = docs.sparkSession.sparkContext.broadcast(
        (tokenizers.a, tokenizers.b)
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(bc_tokenizers, batches):
            yield from (batch.drop_columns("slot") for batch in block.documents())

    return docs.select(doc_id(), sanitize_text().alias("text")).mapInArrow(
        align_partition, _ALIGNMENT_SCHEMA
    )


@dataclass(frozen=True)
class PairIndex:
    """Materialized inverted index, with ``documents`` keyed by (block, slot) and (block, a, b, planes) ``postings``."""

    documents: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, tokenizers: TokenizerPair, *keep: Column | str
    ) -> PairIndex:
        """Align every row as in :func:`align_documents` and index the result. Duplicate rows are counted separately.

        ``groups`` is four times the size of the text, so only the ``keep`` expressions derived from it are stored.
        """
        bc_tokenizers = docs.sparkSession.sparkContext.broadcast(
            (tokenizers.a, tokenizers.b)
        )
        texts = docs.select(doc_id(), sanitize_text().alias("text"))
        schema = StructType.fromDDL(_INDEX_SCHEMA)
        index_df = texts.mapInArrow(
            partial(_index, bc_tokenizers, to_arrow_schema(schema)), schema
        )
        # A single task writes both the documents and the postings of a block, so they stay consistent across retries.
        is_posting = F.isnotnull("planes").cast("int").alias("is_posting")
        stored_df = stash(
            index_df.select(
                "block",
                "slot",
                "doc_id",
                *COUNT_COLUMNS,
                *keep,
                "a",
                "b",
                "planes",
                is_posting,
            ),
            "is_posting",
        )
        documents = stored_df.where("is_posting = 0").drop(
            "a", "b", "planes", "is_posting"
        )
        return cls(
            documents,
            stored_df.where("is_posting = 1").select("block", "a", "b", "planes"),
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """Return ``n_documents``, ``n_links`` and ``is_best`` for each linked pair (a, b).

        ``is_best`` is true if no other A id has more links to that B id.
        """

        def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                n_documents, n_links = sum_count_planes(batch["planes"])
                yield pa.record_batch(
                    {
                        "a": batch["a"],
                        "b": batch["b"],
                        "docs": n_documents,
                        "links": n_links,
                    }
                )

        block_counts = self.postings.drop("block").mapInArrow(
            count_links, "a int, b int, docs bigint, links bigint"
        )
        totals = block_counts.groupBy("a", "b").agg(
            F.sum("docs").alias("n_documents"), F.sum("links").alias("n_links")
        )
        # The size of each window partition is bounded by A's vocabulary size.
        return materialize_and_free_shuffle(
            totals.withColumn(
                "is_best",
                F.col("n_links") == F.max("n_links").over(Window.partitionBy("b")),
            )
        )

    def score(self, scores: DataFrame) -> DataFrame:
        """Return the documents with each integer column of ``scores`` summed over the document's links.

        ``scores`` is keyed by (a, b). Pairs with a missing or null score contribute 0.
        """
        score_cols = [name for name in scores.columns if name not in ("a", "b")]

        def sum_block_scores(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            sums = weighted_sums(
                block["planes"],
                np.array([block[name].fill_null(0) for name in score_cols], np.int64),
            )
            slots = np.flatnonzero(sums.any(axis=0)).astype(np.int32)
            columns = [
                np.full(len(slots), block["block"][0].as_py()),
                slots,
                *sums[:, slots],
            ]
            yield pa.record_batch(columns, ["block", "slot", *score_cols])

        schema = ", ".join(
            ["block bigint, slot int", *(f"`{name}` bigint" for name in score_cols)]
        )
        sums = map_groups(
            Lookup(scores, "a", "b").join(self.postings, "inner"),
            "block",
            sum_block_scores,
            schema,
        )
        scored_df = self.documents.join(sums.hint("merge"), ["block", "slot"], "left")
        return scored_df.fillna(0, score_cols).drop("block", "slot")

    def agreement(self) -> DataFrame:
        """Return the documents with metrics for how common their links are across the corpus.

        ``n_best`` counts the links whose pair is the most frequent for its B id, including ties. ``count_sum`` is the
        sum of the corpus-wide counts of all the document's links.
        """
        return self.score(
            self.pairs.selectExpr(
                "a", "b", "int(is_best) AS n_best", "n_links AS count_sum"
            )
        )


class _BlockAlignment:
    """Aligns each distinct chunk in a block once, then assembles document alignments from the results."""

    def __init__(self, docs: pa.RecordBatch, encoder: ChunkEncoder):
        chunks, self._doc_offsets = split_chunks(docs["text"])
        self._docs = docs
        self._chunks = chunks.indices.to_numpy()
        bounds, (a, b) = encoder.encode(chunks.dictionary)

        end_counts = np.bincount(np.concatenate([a.ends, b.ends]))
        link_ends = np.flatnonzero(end_counts)
        group_ends = np.flatnonzero(end_counts == 2)
        offsets = [
            np.searchsorted(ends, bounds, side="right")
            for ends in (a.ends, b.ends, group_ends, link_ends)
        ]
        self._counts = np.diff(offsets)
        self._first_links = offsets[3]

        a_ids, b_ids = (
            tokens.ids[np.searchsorted(tokens.ends, link_ends)].astype(np.int64)
            for tokens in (a, b)
        )
        self._pairs, self._link_pairs = np.unique(
            a_ids << 32 | b_ids, return_inverse=True
        )
        groups = pc.binary_join_element_wise(
            _format_id_groups(a, group_ends), _format_id_groups(b, group_ends), "|"
        )
        self._groups = pc.binary_join(pa.ListArray.from_arrays(offsets[2], groups), ";")

    def documents(self) -> Iterator[pa.RecordBatch]:
        for slots, chunks, offsets in self._slices():
            counts = {
                name: segment_sums(chunk_counts[chunks], offsets)
                for name, chunk_counts in zip(COUNT_COLUMNS, self._counts)
            }
            groups = pc.binary_join(
                pa.ListArray.from_arrays(offsets, self._groups.take(chunks)), ";"
            )
            doc_ids = self._docs["doc_id"].take(slots)
            yield pa.record_batch(
                {
                    "slot": slots.astype(np.int32),
                    "doc_id": doc_ids,
                    **counts,
                    "groups": groups,
                }
            )

    def postings(self) -> pa.RecordBatch:
        links = []
        for slots, chunks, offsets in self._slices():
            n_links = self._counts[-1][chunks]
            pairs = self._link_pairs[spans(self._first_links[chunks], n_links)]
            links.append(
                pairs * DOCS_PER_BLOCK
                + np.repeat(slots, segment_sums(n_links, offsets))
            )
        links = np.concatenate(links)
        links.sort()
        run_offsets = find_run_offsets(links)
        pairs, slots = np.divmod(links[run_offsets[:-1]], DOCS_PER_BLOCK)
        a, b = np.divmod(self._pairs[pairs[find_run_offsets(pairs)[:-1]]], 1 << 32)
        planes = build_count_planes(pairs, slots, np.diff(run_offsets))
        return pa.record_batch(
            {"a": a.astype(np.int32), "b": b.astype(np.int32), "planes": planes}
        )

    def _slices(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (slots, chunks, offsets) per slice of documents. Documents not encoded losslessly get no chunks."""
        for doc_slice in slice_texts_by_bytes(self._docs["text"]):
            offsets = self._doc_offsets[doc_slice.start : doc_slice.stop + 1]
            chunks = self._chunks[offsets[0] : offsets[-1]]
            sizes = np.diff(offsets)
            is_lossless = (
                segment_sums(
                    (self._counts[0][chunks] == 0).astype(np.int64),
                    offsets - offsets[0],
                )
                == 0
            )
            valid_chunks = chunks[np.repeat(is_lossless, sizes)].astype(np.int64)
            yield np.arange(doc_slice.start, doc_slice.stop), valid_chunks, np.append(
                0, np.cumsum(sizes * is_lossless)
            )


def _format_id_groups(tokens: Tokens, group_ends: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.searchsorted(tokens.ends, group_ends, side="right"))
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, pa.array(tokens.ids).cast(pa.string())), ","
    )


def _blocks(
    tokenizers: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[_BlockAlignment]:
    encoder = None
    for batch in batches:
        encoder = encoder or ChunkEncoder(TokenizerPair(*tokenizers.value))
        sizes = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), BLOCK_BYTES // DOCS_PER_BLOCK
        )
        for block_slice in slice_by_size(sizes, BLOCK_BYTES):
            yield _BlockAlignment(batch[block_slice], encoder)


def _index(
    tokenizers: Broadcast, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def pad_to_schema(batch: pa.RecordBatch, block_id: int) -> pa.RecordBatch:
        columns = dict(
            zip(batch.column_names, batch.columns), block=np.full(len(batch), block_id)
        )
        return pa.record_batch(
            [
                columns.get(field.name, pa.nulls(len(batch), field.type))
                for field in schema
            ],
            schema,
        )

    for block_id, block in enumerate(
        _blocks(tokenizers, batches), TaskContext.get().partitionId() << 32
    ):
        yield from (pad_to_schema(batch, block_id) for batch in block.documents())
        yield pad_to_schema(block.postings(), block_id)
