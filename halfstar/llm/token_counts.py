"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Counts have ``GROUP_COLUMNS`` and ``n_tokens``, with one row per document and tokenizer. Deltas have ``GROUP_COLUMNS``
and the amounts to add to ``n_docs`` and ``n_tokens``. Totals are sums of deltas, so batches can be applied in any
order, and the cost of a commit scales with the batch and the totals table rather than with the corpus.

A null source or language forms its own group, a null count is treated as 0, and duplicate rows are each counted.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.bpe import Vocabulary, encode_documents
from halfstar.runtime import create_small_dataframe
from halfstar.sources.files import Folder
from halfstar.sources.published import PublishedTable

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")

_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_docs bigint, n_tokens bigint"


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``GROUP_COLUMNS`` and ``n_tokens`` for every row. Null and empty texts have zero tokens."""
    encoded = encode_documents(docs, vocabulary, "source", "lang")
    versioned = encoded.withColumn("tokenizer_version", F.lit(vocabulary.version))
    return versioned.select(
        "doc_id", *GROUP_COLUMNS, F.size("token_ids").cast("bigint").alias("n_tokens")
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for inserted documents."""
    return _build_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for deleted documents, given the counts they were inserted with."""
    return _build_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for documents whose token count, source or language has changed."""
    return build_delete_deltas(before).union(build_insert_deltas(after))


def _build_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.selectExpr(
        *GROUP_COLUMNS,
        f"{sign}L AS n_docs",
        f"{sign}L * coalesce(n_tokens, 0) AS n_tokens",
    )


class TokenRollup:
    """Maintains totals in a published table, applying each batch of deltas exactly once by batch id.

    New totals are published atomically with their batch id. Before they are replaced, that id is saved to its own
    marker file, so the idempotency check is a single file lookup regardless of how many batches have been committed.
    """

    def __init__(self, table: PublishedTable):
        self._table = table
        self._earlier_batches = Folder(table.spark, f"{table.path}/_batches")

    def totals(self) -> DataFrame:
        """Return ``GROUP_COLUMNS``, ``n_docs`` and ``n_tokens``, omitting groups whose totals are both zero."""
        return (
            self._table.read()
            if self._table.exists()
            else create_small_dataframe(self._table.spark, [], _TOTALS_SCHEMA)
        )

    def has(self, batch_id: str | int) -> bool:
        """Return whether the batch has been committed."""
        return self._table.note("batch") == str(batch_id) or self._earlier_batches.has(
            _batch_file_name(batch_id)
        )

    def commit(self, deltas: DataFrame, batch_id: str | int) -> None:
        """Apply a batch to the totals unless it is already committed. Can be passed to ``foreachBatch``."""
        if self.has(batch_id):
            return
        last_batch_id = self._table.note("batch")
        if last_batch_id is not None and not self._earlier_batches.has(
            _batch_file_name(last_batch_id)
        ):
            self._earlier_batches.create_text(
                _batch_file_name(last_batch_id), last_batch_id
            )
        current = self.totals()
        updated = (
            current.union(deltas.select(*current.columns))
            .groupBy(*GROUP_COLUMNS)
            .sum("n_docs", "n_tokens")
        )
        self._table.replace(
            updated.toDF(*current.columns).filter("n_docs != 0 OR n_tokens != 0"),
            batch=str(batch_id),
        )


def _batch_file_name(batch_id: str | int) -> str:
    return hashlib.sha256(str(batch_id).encode()).hexdigest()
