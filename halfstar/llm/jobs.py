"""Batch jobs that run the corpus operators over full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.alignment import COUNT_COLUMNS, PairIndex
from halfstar.llm.block_tables import fingerprint_to_hex
from halfstar.llm.bpe import Vocabulary, round_trip_documents
from halfstar.llm.corpus import read_table
from halfstar.llm.decontamination import CONTAINMENT_THRESHOLD, find_leaks
from halfstar.llm.fill_in_middle import InfillingConfig, fill_in_middle, restore_text
from halfstar.llm.fingerprints import fingerprint_documents
from halfstar.llm.jaccard_join import find_jaccard_components
from halfstar.llm.line_dedup import dedup_lines
from halfstar.llm.near_duplicates import MAX_DISTANCE, find_near_duplicate_groups
from halfstar.llm.quality import resample_documents
from halfstar.llm.secret_scan import BASE_RULES, scan_secrets
from halfstar.llm.sharding import assign_shards
from halfstar.llm.token_counts import TokenRollup, count_tokens, build_insert_deltas
from halfstar.llm.tokenizer_pair import TokenizerPair
from halfstar.llm.warc import WarcArchive
from halfstar.sources.published import OutputFolder


def tokenize_documents(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and the digests of both forms."""
    docs = read_table(spark, data_dir, "documents")
    return build_token_report(
        round_trip_documents(docs, Vocabulary.load(vocabulary_path))
    ).drop("token_ids")


def build_token_report(round_trips: DataFrame) -> DataFrame:
    """Return the token IDs with their count and digest, plus the decoded text's digest for round-trip validation."""
    return round_trips.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def select_quality_documents(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Weight each document by its similarity to those labelled high quality, and flag a weighted sample to keep."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return resample_documents(docs, labels, seed=seed).drop("text_hash")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in every document as kind:start:end, with counts and a digest of the base kinds."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def add_to_token_totals(
    spark: SparkSession,
    data_dir: str,
    batch: str,
    output_dir: str | None = None,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Idempotently add a named batch of documents to the stored token totals, and return the totals."""
    rollup = TokenRollup(OutputFolder(spark, output_dir).table("token_totals"))
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), Vocabulary.load(vocabulary_path)
    )
    rollup.commit(build_insert_deltas(counts), batch)
    return rollup.totals()


def remove_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return recount_chars(dedup_lines(read_table(spark, data_dir, "documents")))


def recount_chars(deduplicated_docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` for documents that had lines removed."""
    return deduplicated_docs.withColumn(
        "n_chars", F.expr("IF(n_removed_lines > 0, length(text), n_chars)")
    )


def shard_documents(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    return assign_shards(read_table(spark, data_dir, "documents"), n_shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def fingerprint_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted SimHash of each document's terms."""
    fingerprints = fingerprint_documents(read_table(spark, data_dir, "documents"))
    return fingerprints.select(
        "doc_id", fingerprint_to_hex("fingerprint").alias("fingerprint")
    )


def find_benchmark_leaks(
    spark: SparkSession, data_dir: str, threshold: float = CONTAINMENT_THRESHOLD
) -> DataFrame:
    """List the documents that contain a benchmark item, with the matched item and its containment score."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_leaks(docs, benchmark, threshold=threshold).drop("text_hash")


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a seekable WARC archive with deduplicated payloads, and list its readable records."""
    archive = WarcArchive(spark, f"{OutputFolder(spark, output_dir).path}/warc")
    archive.write(read_table(spark, data_dir, "pages"))
    return archive.inventory()


def group_near_duplicates(
    spark: SparkSession, data_dir: str, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each document's shingle SimHash and the minimum ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), max_distance=max_distance
    )
    return groups.withColumn("fingerprint", fingerprint_to_hex("fingerprint"))


def make_infilling_examples(
    spark: SparkSession, data_dir: str, seed: int = InfillingConfig.seed
) -> DataFrame:
    """Build a line-level fill-in-the-middle example per document, with digests of the example and the restored text."""
    return fill_in_middle(
        read_table(spark, data_dir, "documents"), InfillingConfig(seed=seed)
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(), 256).alias("restored_sha256"),
    )


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum ID in its connected component of similar documents."""
    return find_jaccard_components(read_table(spark, data_dir, "documents"))


def align_tokenizers(
    spark: SparkSession,
    data_dir: str,
    a_path: str | None = None,
    b_path: str | None = None,
) -> DataFrame:
    """Align two tokenizers on each document, and report how frequent its aligned token pairs are in the corpus."""
    digest = F.expr("IF(groups = '', '', sha2(groups, 256)) AS groups_sha256")
    index = PairIndex.build(
        read_table(spark, data_dir, "documents"),
        TokenizerPair.load(a_path, b_path),
        digest,
    )
    return index.agreement().select(
        "doc_id", *COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256"
    )
