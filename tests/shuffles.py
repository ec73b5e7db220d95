"""Helpers for testing shuffle behaviour when tables are too large to broadcast."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.lookup import Lookup
from tests.support import session_settings

N_RATINGS = 4000


def make_dense_history(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Return three years of ratings with nullable user and item IDs, and an age lookup covering most items."""
    ratings = spark.range(0, N_RATINGS, numPartitions=2).selectExpr(
        "id AS rating_id",
        "nullif(id % 200, 1) AS user_id",
        "nullif(pmod(xxhash64(id), 150), 0) AS item_id",
        "pmod(hash(id), 10) / 2 AS rating",
        "1000000000 + id % 3 * 31536000 AS ts",
    )
    return ratings, spark.range(0, 140, numPartitions=1).selectExpr(
        "id AS item_id", "int(id % 3) AS item_age"
    )


@contextmanager
def shuffled_facts(spark: SparkSession) -> Iterator[list[int]]:
    """Lower the broadcast threshold and record the number of fact rows shuffled by each salted lookup join."""
    row_counts, original_salted = [], Lookup._salted

    def salted_spy(
        lookup: Lookup, facts: DataFrame, *args
    ) -> tuple[DataFrame, DataFrame]:
        row_counts.append(facts.count())
        return original_salted(lookup, facts, *args)

    settings = {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    with session_settings(spark, settings), mock.patch.object(
        Lookup, "_salted", salted_spy
    ):
        yield row_counts
