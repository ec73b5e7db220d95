"""An inverted index from trigrams to documents, using only built-in Spark functions.

Each posting is a bitmap over a block of 64 consecutive document IDs. This avoids skew even for a trigram that occurs in
every document, and reduces posting list intersection and union to a bitwise AND or OR per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.trigram_queries import AndQuery, Query, trigrams_in

# Texts are split into segments of this many bytes to bound the size of the exploded position arrays.
SEGMENT_BYTES = 1024

# Null IDs map to the bit for ID 0, and duplicate IDs share a bit. Such collisions can only add false positives.
_BLOCK_EXPR = "shiftright(coalesce(bigint(doc_id), 0), 6)"
_BIT_EXPR = "shiftleft(1L, int(coalesce(doc_id, 0) & 63))"


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build (trigram, block, docs) postings from the lower-cased texts, with non-ASCII characters replaced by DEL.

    Persist the result to scan for new rules later. If it is queried directly, Spark builds only the required postings.
    """
    normalised = F.lower(F.regexp_replace("text", r"[^\x00-\x7F]", "\x7f")).cast(
        "binary"
    )
    texts = docs.filter("octet_length(text) >= 3").select(
        *posting_position_columns(), normalised.alias("bytes")
    )
    segments = texts.selectExpr(
        "*",
        f"explode(sequence(1, greatest(length(bytes) - 2, 1), {SEGMENT_BYTES})) AS start",
    ).selectExpr(
        "block", "bit", f"substring(bytes, start, {SEGMENT_BYTES + 2}) AS bytes"
    )
    trigrams = segments.selectExpr(
        "*", "explode(sequence(1, greatest(length(bytes) - 2, 1))) AS start"
    ).selectExpr("string(substring(bytes, start, 3)) AS trigram", "block", "bit")
    return trigrams.groupBy("trigram", "block").agg(F.bit_or("bit").alias("docs"))


def posting_position_columns() -> list[Column]:
    """Return the ``block`` and ``bit`` columns that locate a document in the posting bitmaps."""
    return [F.expr(_BLOCK_EXPR).alias("block"), F.expr(_BIT_EXPR).alias("bit")]


def find_candidate_blocks(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` that has a match, with a ``candidates`` array holding one document bitmap per query."""
    postings = index.filter(
        F.col("trigram").isin(sorted(set().union(*map(trigrams_in, queries))))
    )
    # An index that has been appended to may contain multiple postings for the same trigram and block.
    merged = postings.groupBy("trigram", "block").agg(F.bit_or("docs").alias("docs"))
    blocks = merged.groupBy("block").agg(
        F.map_from_entries(F.collect_list(F.struct("trigram", "docs"))).alias("of")
    )
    bitmaps = F.array(*map(_evaluate_query, queries)).cast("array<bigint>")
    return blocks.select("block", bitmaps.alias("candidates")).filter(
        "exists(candidates, docs -> docs != 0)"
    )


def _evaluate_query(query: Query) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.col("of")[query], F.lit(0))
    bitwise_op = Column.bitwiseAND if isinstance(query, AndQuery) else Column.bitwiseOR
    return reduce(bitwise_op, map(_evaluate_query, query.parts))
