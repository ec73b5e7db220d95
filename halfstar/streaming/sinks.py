"""Exactly-once micro-batch writes to published tables. Each table records its last committed batch ID.

Sinks are append-only and never read the target table's rows. All streaming state lives in Spark's state store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.relational import latest_per_key
from halfstar.sources.published import PublishedTable


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class AppendSink:
    """Sink that applies ``transform`` to each micro-batch and appends the result to a table.

    Writes are idempotent: a batch replayed after a restart is skipped. If ``keys`` is set, rows are treated as
    updates to an aggregate and stored with their ``batch_id``.
    """

    table: PublishedTable
    transform: Callable[[DataFrame], DataFrame] = _identity
    keys: Sequence[str] = ()

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = self.table.note("batch_id")
        if last_batch_id is None or batch_id > last_batch_id:
            metadata_columns = (
                {"batch_id": F.lit(batch_id).cast("bigint")} if self.keys else {}
            )
            self.table.append(
                self.transform(batch_df).withColumns(metadata_columns),
                batch_id=batch_id,
                keys=list(self.keys),
            )
        elif batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.table.path} is ahead of the stream's checkpoint, which must have been lost"
            )

    def read(self) -> DataFrame:
        return read_current_rows(self.table)


def read_current_rows(table: PublishedTable) -> DataFrame:
    """Read a streaming sink table. For aggregates, return only the latest row per key."""
    return _read_latest_per_key(table).drop("batch_id")


def compact_table(table: PublishedTable) -> None:
    """Compact a sink table into one directory of its current rows. Run periodically, while the stream is stopped."""
    table.replace(_read_latest_per_key(table), **table.manifest().notes)


def _read_latest_per_key(table: PublishedTable) -> DataFrame:
    keys = table.note("keys")
    return latest_per_key(table.read(), keys, ["batch_id"]) if keys else table.read()
