"""Corpus pipeline: quality filtering, line deduplication, near-duplicate removal, decontamination and tokenization.

Each stage takes a session, the previous stage's output, and the directory containing the labels and benchmark tables.
All stages except the last return the ``documents`` columns and drop any others. The first stage filters out null and
blank texts. Documents emptied by the second stage are near duplicates of each other, so the third keeps only one of
them; it also removes duplicate rows. Nulls in other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.llm.bpe import Vocabulary, round_trip_documents
from halfstar.llm.corpus import read_table, materialize_and_free_shuffle
from halfstar.llm.decontamination import drop_contaminated
from halfstar.llm.jobs import recount_chars, build_token_report
from halfstar.llm.line_dedup import dedup_lines
from halfstar.llm.near_duplicates import drop_near_duplicates
from halfstar.llm.quality import filter_resampled_documents

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents similar to those labelled high quality, or keep all documents if there are no labels.

    Null, empty and blank texts are dropped. Duplicate rows are kept or dropped together, and all ties at the cutoff
    are kept.
    """
    return filter_resampled_documents(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "labels")
    )


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical or similar lines, keeping the first occurrence in the document with the lowest id.

    Every row is kept, even if its text becomes empty. Null and blank texts are unchanged, and duplicate rows remain
    identical. Very long lines are compared without truncation, with an early exit for dissimilar lines.
    """
    return recount_chars(dedup_lines(docs.select(*COLUMNS))).select(*COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id (nulls last) in each cluster of similar SimHash fingerprints.

    Texts that are null, empty or only ASCII whitespace form a single cluster. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text.

    Null, empty and blank texts are kept, and null, empty and blank items never match. Duplicate rows are kept or
    dropped together. Runtime is linear in the text length, regardless of how many items the text contains.
    """
    return drop_contaminated(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents, then decode them to compute a digest that verifies the round trip is lossless.

    Returns one row per input row, including duplicates. A null or empty text has no tokens.
    """
    return build_token_report(round_trip_documents(docs, Vocabulary.load()))


STAGES = [
    ("quality_classifier", select_by_quality),
    ("line_dedup", remove_recurring_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
    return docs
