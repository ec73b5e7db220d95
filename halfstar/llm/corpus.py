"""Corpus table schemas, the document key, and helpers for joining results back to their source rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup
from halfstar.runtime import shuffle_cleanup, stash
from halfstar.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

DOC_KEY_COLUMNS = ("doc_id", "text_hash")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from a single Parquet file or a directory of files."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def sanitize_text(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(col_name, F.lit("")))


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def doc_key_columns() -> list[Column]:
    """Return the expressions that compute ``DOC_KEY_COLUMNS`` from a document row."""
    return [doc_id(), F.xxhash64("text").alias("text_hash")]


def doc_sort_key(*tiebreakers: str) -> Column:
    """Return a sort key that orders by ``DOC_KEY_COLUMNS``, then ``tiebreakers``, with null ids last."""
    return F.struct(
        F.isnull("doc_id").alias("has_no_id"), *DOC_KEY_COLUMNS, *tiebreakers
    )


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``DOC_KEY_COLUMNS`` and the sanitized ``text`` of every row."""
    return docs_df.select(*doc_key_columns(), sanitize_text().alias("text"))


def select_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Select ``DOC_KEY_COLUMNS`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs_df.select(*doc_key_columns(), F.struct("*").alias("row"))


def filter_documents(
    docs_df: DataFrame, keys_df: DataFrame, how: str, keys_of: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose document key is in ``keys_df`` ('left_semi') or is not ('left_anti').

    ``keys_of`` is an optional materialized table with every row's key, used to detect hot keys without scanning text.
    """
    return (
        Lookup(keys_df.select(*DOC_KEY_COLUMNS), *DOC_KEY_COLUMNS)
        .join(select_keyed_rows(docs_df), how, keys_of)
        .select("row.*")
    )


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files, so corpus-sized shuffles do not accumulate on disk.

    This temporarily changes a session-wide setting. With concurrent calls, the last one to finish restores it.
    """
    with shuffle_cleanup(df.sparkSession):
        return stash(df)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every lambda call."""
    return F.transform(F.array(value), func)[0]
