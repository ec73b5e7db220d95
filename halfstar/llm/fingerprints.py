"""Weighted SimHash fingerprints (Charikar 2002) and exact Hamming search, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.block_tables import BlockTables
from halfstar.llm.corpus import (
    DOC_KEY_COLUMNS,
    bind_once,
    doc_key_columns,
    sanitize_text,
)
from halfstar.operators.lookup import Lookup, salted_many_to_many_join
from halfstar.runtime import stash

# A term's weight is its length times its frequency, each capped at these limits. Length is a proxy for rarity, which
# keeps fingerprints independent of the corpus, and the caps prevent any single term from dominating the result.
FULL_WEIGHT_LENGTH = 16
FULL_WEIGHT_FREQUENCY = 2


def fingerprint_documents(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS``, ``passthrough_cols`` and a 64-bit ``fingerprint`` per row, including duplicates.

    Terms are the lowercased runs of letters, marks and digits. Each term adds its weight to the bits that are set in
    its hash and subtracts it from the others, and bits with a positive sum are set in the fingerprint. A tie gives 0,
    as do all bits of a text without terms. Weights are aggregated map-side, so only one row per document is shuffled.
    """
    terms = F.sort_array(
        F.regexp_extract_all(F.lower(sanitize_text()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    capped_terms = bind_once(
        terms,
        lambda ts: F.filter(
            ts, lambda t, i: ~t.eqNullSafe(F.get(ts, i - FULL_WEIGHT_FREQUENCY))
        ),
    )
    keys = [*DOC_KEY_COLUMNS, *(f"carried_{i}" for i in range(len(passthrough_cols)))]
    # Project the key first: in the same select as the explode, it would be recomputed from the full text for each term.
    tokenized = docs.select(
        *doc_key_columns(), *passthrough_cols, F.spark_partition_id(), capped_terms
    ).toDF(*keys, "part", "terms")
    exploded = tokenized.select(*keys, "part", F.posexplode_outer("terms"))
    weight = f"least(coalesce(length(col), 0), {FULL_WEIGHT_LENGTH}) AS weight"
    weighted = exploded.selectExpr(
        *keys,
        "part",
        "xxhash64(col) AS hash",
        weight,
        "coalesce(pos, 0) = 0 AS is_first",
    )

    # Each sum packs the counters for bits i and i + 32 into its two halves, which holds up to 2^31 characters. To avoid
    # overflow, duplicate rows are aggregated together only within the same input partition.
    bit_sums = [
        F.expr(
            f"sum((shiftrightunsigned(hash, {i}) & {1 << 32 | 1}L) * weight) AS ayes_{i}"
        )
        for i in range(32)
    ]
    totals = F.count_if("is_first").alias("n_copies"), F.sum("weight").alias("total")
    aggregated = weighted.groupBy(*keys, "part").agg(*totals, *bit_sums)
    bit_exprs = (
        f"shiftleft(bigint(2 * (ayes_{i} & {(1 << 32) - 1}L) > total)"
        f" | shiftleft(bigint(2 * shiftright(ayes_{i}, 32) > total), 32), {i})"
        for i in range(32)
    )
    fingerprint_per_row = F.explode(
        F.array_repeat(F.expr(" | ".join(bit_exprs)), F.col("n_copies").cast("int"))
    )
    return aggregated.select(*keys, fingerprint_per_row).toDF(
        *DOC_KEY_COLUMNS, *passthrough_cols, "fingerprint"
    )


def fingerprint_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    return F.expr(f"1 - bit_count({left_col} ^ {right_col}) / 64")


def search_fingerprints(
    queries: DataFrame, corpus: DataFrame, radius: int = 3, key_blocks: int = 3
) -> DataFrame:
    """Find all ``corpus`` fingerprints within Hamming distance ``radius`` of each fingerprint in ``queries``.

    Returns (query, fingerprint, distance, n_docs, first_doc_id), with the number of corpus rows that have the matched
    fingerprint and their minimum ``doc_id``. Both sides are deduplicated, so duplicates do not multiply the output.
    Null fingerprints never match. ``key_blocks`` only affects performance: the default gives 20 tables with keys of
    about 32 bits.
    """
    tables = BlockTables(radius, key_blocks)
    not_null = "fingerprint IS NOT NULL"
    aggregates = F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc_id")
    corpus_stats = stash(
        corpus.filter(not_null).groupBy("fingerprint").agg(*aggregates)
    )
    distinct_queries = stash(
        queries.filter(not_null).selectExpr("fingerprint AS query").distinct()
    )

    entries = corpus_stats.select(
        "fingerprint",
        F.posexplode(tables.buckets("fingerprint")).alias("table_no", "bucket"),
    )
    probes = distinct_queries.select(
        "query", F.posexplode(tables.buckets("query")).alias("table_no", "bucket")
    )
    candidates = salted_many_to_many_join(
        probes, entries, ["table_no", "bucket"], "query", "fingerprint"
    )
    distance = F.expr("bit_count(query ^ fingerprint)")
    matches = candidates.filter(
        (distance <= radius)
        & (F.col("table_no") == tables.first_shared("query", "fingerprint"))
    )
    pairs = stash(matches.select("query", "fingerprint", distance.alias("distance")))
    return Lookup(corpus_stats, "fingerprint").join(pairs, "inner")
