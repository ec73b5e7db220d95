"""Versioned tables with atomic commits, so that jobs can safely be interrupted and rerun.

Each write goes to a new Parquet folder and is then committed by a small numbered manifest listing the table's data
folders. Readers use the latest manifest, so they never see a partial write, and nothing is ever overwritten or
deleted. Each table assumes a single writer at a time and requires all of its manifests to be retained.
"""

from __future__ import annotations

import bisect
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.runtime import run_concurrently, new_scratch_path
from halfstar.sources.files import Folder


@dataclass(frozen=True)
class Manifest:
    """One version of a table. ``notes`` holds writer-defined commit metadata, such as the last batch id."""

    version: int
    folders: list[str]
    schema: dict[str, Any]
    partitioned: bool
    notes: dict[str, Any]


class PublishedTable:
    """A versioned table under ``path`` that supports atomic replace and append."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._manifests = Folder(spark, f"{path}/_versions")

    def manifest(self, version: int | None = None) -> Manifest | None:
        """Return the manifest of ``version`` (default: latest), or None if nothing has been published."""
        version = version or self._newest_version()
        return (
            Manifest(**json.loads(self._manifests.read_text(_manifest_name(version))))
            if version
            else None
        )

    def exists(self, version: int = 1) -> bool:
        return self._manifests.has(_manifest_name(version))

    def note(self, name: str, default: Any = None) -> Any:
        """Return the commit metadata value stored under ``name`` in the latest manifest."""
        manifest = self.manifest()
        return manifest.notes.get(name, default) if manifest else default

    def read(self, version: int | None = None, after: int = 0) -> DataFrame:
        """Read ``version`` (default: latest). With ``after``, read only the rows appended since that version."""
        return self._scan(
            self._published(version), skip=self.manifest(after).folders if after else ()
        )

    def read_stream(self, version: int) -> DataFrame:
        """Read a version written by :meth:`replace` as a stream that emits each row once."""
        manifest = self._published(version)
        (folder,) = manifest.folders
        return self.spark.readStream.schema(
            StructType.fromJson(manifest.schema)
        ).parquet(f"{self.path}/{folder}")

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        **notes: Any,
    ) -> DataFrame:
        """Replace the table with ``df`` and return the written rows. ``check`` runs before the commit and may raise."""
        manifest = self._write(df, self._newest_version() + 1, [], notes, partition_by)
        written_df = self._scan(manifest)
        if check:
            check(written_df)
        self._commit(manifest)
        return written_df

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append rows to the table."""
        previous = self.manifest() or Manifest(0, [], df.schema.jsonValue(), False, {})
        table_schema = StructType.fromJson(previous.schema).simpleString()
        new_schema = df.schema.simpleString()
        if table_schema != new_schema or previous.partitioned:
            raise ValueError(
                f"Cannot append {new_schema} to {self.path}, which is partitioned or holds {table_schema}"
            )
        self._commit(
            self._write(
                df, previous.version + 1, previous.folders, previous.notes | notes
            )
        )

    def append_once(self, df: DataFrame, delivery_id: str) -> DataFrame:
        """Append ``df`` idempotently, skipping it if ``delivery_id`` is already committed, and return the table."""
        committed_ids = self.note("deliveries", [])
        if delivery_id not in committed_ids:
            self.append(df, deliveries=[*committed_ids, delivery_id])
        return self.read()

    def initialise(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the table, building its first version if it does not exist."""
        return self.read() if self.exists() else self.replace(build())

    def resume(
        self,
        run_id: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return the table if ``run_id`` published its latest version; otherwise build and publish it."""
        return (
            self.read()
            if self.note("run") == run_id
            else self.replace(build(), partition_by, run=run_id)
        )

    def replace_parts(self, parts: dict[str, DataFrame], **notes: Any) -> None:
        """Publish several related DataFrames, such as a model's tables, atomically as one version."""
        combined_df = self.spark.range(0, 0).select(F.lit("").alias("part"))
        for name, part in parts.items():
            combined_df = combined_df.unionByName(
                part.withColumn("part", F.lit(name)), allowMissingColumns=True
            )
        self.replace(
            combined_df,
            ["part"] if parts else [],
            parts={name: part.columns for name, part in parts.items()},
            **notes,
        )

    def read_parts(
        self, version: int | None = None
    ) -> tuple[dict[str, DataFrame], dict[str, Any]]:
        """Return the DataFrames and commit metadata of a version written by :meth:`replace_parts`."""
        manifest = self._published(version)
        df = self._scan(manifest)
        part_cols = manifest.notes["parts"]
        return {
            name: df.filter(F.col("part") == name).select(*part_cols[name])
            for name in part_cols
        }, manifest.notes

    def superseded_folders(self, keep: int = 2) -> list[str]:
        """List the data folders not referenced by the latest ``keep`` versions, for retention cleanup."""
        version_folders = [
            self.manifest(version).folders
            for version in range(self._newest_version(), 0, -1)
        ]
        retained = set().union(*version_folders[: max(keep, 1)])
        return sorted(
            f"{self.path}/{folder}"
            for folder in set().union(*version_folders) - retained
        )

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so a few existence checks replace a listing that would grow with every micro-batch.
        """
        upper = 1
        while self.exists(upper):
            upper *= 2
        return bisect.bisect_left(
            range(1, upper),
            True,
            lo=upper // 2,
            key=lambda version: not self.exists(version),
        )

    def _published(self, version: int | None) -> Manifest:
        manifest = self.manifest(version)
        if manifest is None:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return manifest

    def _write(
        self,
        df: DataFrame,
        version: int,
        base_folders: list[str],
        notes: dict[str, Any],
        partition_by: Sequence[str] = (),
    ) -> Manifest:
        folder = f"v{version}-{uuid.uuid4().hex}"
        df.write.parquet(
            f"{self.path}/{folder}", partitionBy=list(partition_by), compression="zstd"
        )
        return Manifest(
            version,
            [*base_folders, folder],
            df.schema.jsonValue(),
            bool(partition_by),
            notes,
        )

    def _commit(self, manifest: Manifest) -> None:
        self._manifests.create_text(
            _manifest_name(manifest.version), json.dumps(asdict(manifest))
        )

    def _scan(self, manifest: Manifest, skip: Sequence[str] = ()) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        paths = [
            f"{self.path}/{folder}"
            for folder in sorted(set(manifest.folders) - set(skip))
        ]
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


class OutputFolder:
    """The folder a job publishes its tables to. Defaults to a new folder in shared scratch space.

    ``prefix`` is prepended to table names to avoid collisions with tables that other jobs build from different data.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, prefix: str = ""):
        self.spark = spark
        self.path = path or new_scratch_path(spark, "output")
        self.prefix = prefix

    def table(self, name: str) -> PublishedTable:
        return PublishedTable(self.spark, f"{self.path}/{self.prefix}{name}")

    def publish(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables concurrently and return the written DataFrames by name."""
        write_tasks = [
            partial(self.table(name).replace, df) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, write_tasks)))
