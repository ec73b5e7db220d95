"""Small test corpora and pure-Python reference implementations for validating the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.corpus import SCHEMAS
from halfstar.runtime import create_small_dataframe
from halfstar.sources.tables import table_path

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "text_hash",
        "id",
        "root",
        "first",
        "count",
        "fingerprint",
        "keep",
        "kept",
        "size",
        "group",
        "shard",
    ),
    *(
        "rank",
        "block",
        "bit",
        "spans",
        "token_ids",
        "hash",
        "term",
        "item",
        "payload",
        "record_id",
        "_salt",
        "a.b",
    ),
)

# Spark config that splits small inputs across multiple tasks and Arrow batches, as happens at scale.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    "spark.sql.shuffle.partitions": "3",
}


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of random words. Texts from different seeds have almost no words in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 10)))
        for _ in range(n_words)
    )


# Covers nulls, empty and whitespace-only texts, non-Latin scripts, a very long text, and duplicate texts, IDs and rows.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n \n"),
    (4, "Word"),
    (5, "ÉCOLE Straße İstanbul 数据处理 🙂🙂 é\x00\x1f it's 12345 !!"),
    (6, generate_text(6, 40_000)),
    (7, generate_text(7, 60)),
    (8, generate_text(7, 60)),
    (8, generate_text(8, 60)),
    (9, generate_text(9, 60)),
    (9, generate_text(9, 60)),
    (None, generate_text(9, 60)),
    (None, generate_text(10, 60)),
    (-(2**63), generate_text(11, 60)),
    (2**63 - 1, generate_text(12, 60)),
]


def documents(spark: SparkSession, texts: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns designed to expose column name collisions."""
    df = create_small_dataframe(spark, texts, "doc_id bigint, text string").coalesce(2)
    return add_conflicting_columns(df)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_with_passthrough_check(df: DataFrame) -> list[tuple]:
    """Collect (doc_id, text) tuples, asserting that all other columns passed through unchanged."""
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    rows = df.collect()
    assert all(tuple(row[2:]) == CONFLICTING_COLUMN_NAMES for row in rows)
    return [tuple(row[:2]) for row in rows]


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table_name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def write_corpus(
    spark: SparkSession, data_dir: Path, **tables: Iterable[Sequence]
) -> str:
    """Write the given tables to ``data_dir`` as Parquet and return the directory path."""
    for table_name, rows in tables.items():
        pq.write_table(
            create_small_dataframe(spark, rows, SCHEMAS[table_name]).toArrow(),
            table_path(str(data_dir), table_name),
        )
    return str(data_dir)


def normal_words(text: str | None) -> list[str]:
    return regex.findall(
        r"[\p{L}\p{M}\p{N}]+", "".join(char.lower()[0] for char in text or "")
    )


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components
