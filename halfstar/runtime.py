"""Spark session helpers, shared scratch storage and lineage truncation that tolerates executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_STEPS = 8
OBSERVATION_WAIT_SECONDS = 1

# Maps (session, config key) to (original value, reference count) for each active override.
_CONF_OVERRIDES: dict[tuple[SparkSession, str], tuple[str, int]] = {}
_CONF_OVERRIDES_LOCK = threading.Lock()


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the CLI. Library functions work with any session."""
    builder = SparkSession.builder.appName("halfstar").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(extra_conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or posixpath.normpath(urlparse(configured_dir).path) not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(_get_temp_dir().name)
    return sc.getCheckpointDir()


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="halfstar-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared scratch storage."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint so that downstream steps reuse the result."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, Row]:
    """Like :func:`materialize`, but also compute aggregate ``metrics`` in the same pass.

    Observed metrics arrive as a listener event, which a busy application may delay or drop. On timeout, they are
    computed with a separate aggregation.
    """
    observation = Observation()
    checkpointed = materialize(df.observe(observation, *metrics))
    observed = []
    wait_thread = threading.Thread(
        target=lambda: observed.append(observation.get), daemon=True
    )
    wait_thread.start()
    wait_thread.join(OBSERVATION_WAIT_SECONDS)
    return checkpointed, (
        Row(**observed[0]) if observed else checkpointed.agg(*metrics).first()
    )


def stash(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table.

    This has more overhead than a checkpoint, but gives readers column pruning and accurate size statistics. Use it
    for tables with one row per rating, and in loops, where the size estimates inherited by checkpoints would compound.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stash")
    df.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def stash_in_buckets(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Like :func:`stash`, but bucketed so that joins and aggregations on ``key`` avoid a shuffle.

    ``df`` should already be partitioned by ``key``, because each task writes one file per bucket it has rows for.
    Bucketing requires a catalog table. The table is external, so it is dropped immediately without losing its files.
    """
    spark = df.sparkSession
    table_name = f"halfstar_stash_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(n_buckets, key)
    writer.saveAsTable(
        table_name, "parquet", path=new_scratch_path(spark, "stash"), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def borrowed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session-wide config value, restoring it when the last concurrent caller exits."""
    with _CONF_OVERRIDES_LOCK:
        original_value, ref_count = _CONF_OVERRIDES.get((spark, name)) or (
            spark.conf.get(name),
            0,
        )
        spark.conf.set(name, value)
        _CONF_OVERRIDES[spark, name] = original_value, ref_count + 1
    try:
        yield
    finally:
        with _CONF_OVERRIDES_LOCK:
            original_value, ref_count = _CONF_OVERRIDES.pop((spark, name))
            if ref_count > 1:
                _CONF_OVERRIDES[spark, name] = original_value, ref_count - 1
            else:
                spark.conf.set(name, original_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each query in this context to limit disk usage."""
    return borrowed_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of driver-side rows, such as one score per grid point."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark steps in a thread pool to improve cluster utilisation, returning results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
