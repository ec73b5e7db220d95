"""Web archives stored as seekable Zstandard bundles, with an index for random access by record ID.

Records are grouped into independently compressed frames, large enough to compress well but small enough to keep
single-record reads cheap. Each bundle ends with a seek table and decompresses to a plain WARC file with any decoder.

Tasks write bundles directly to the archive directory under unique names. Readers go through the index, which is
published last and references only the output of successful tasks, so failed or retried tasks are harmless.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.arrays import slice_by_size
from halfstar.llm.seekable_zstd import FrameReader, FrameWriter
from halfstar.llm.warc_records import (
    hex_to_base32,
    format_record,
    parse_record,
    record_id,
)
from halfstar.operators.lookup import Lookup
from halfstar.runtime import get_shuffle_partitions, stash
from halfstar.sources.files import Folder
from halfstar.sources.published import PublishedTable

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 1 << 30

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "target_uri": pa.string(),
        "payload_digest": pa.string(),
        "original_id": pa.string(),
        "payload": pa.binary(),
    }
)


class WarcArchive:
    """A WARC archive in a directory that executors can access through Arrow, such as HDFS, S3 or a shared mount."""

    def __init__(self, spark: SparkSession, path: str):
        self._bundles = Folder(spark, f"{path}/bundles").uri
        self._index = PublishedTable(spark, f"{path}/index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        frame_bytes: int = FRAME_BYTES,
        bundle_bytes: int = BUNDLE_BYTES,
    ) -> None:
        """Overwrite the archive with one record per (``page_id``, ``url``, ``html``) row. Empty input clears it.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is written as
        a response and the rest as revisits. Null IDs sort last, and ties go to the lowest record ID. Null ``html`` is
        treated as an empty payload. Duplicate rows produce identical records, and other columns are ignored.
        """
        payload = F.coalesce("html", F.lit("")).cast("binary")
        hashed = pages.select(
            F.col("page_id").cast("bigint"),
            "url",
            payload.alias("payload"),
            F.length(payload).alias("payload_bytes"),
            F.sha1(payload).alias("sha1"),
        )
        captures = hashed.withColumn("record_id", record_id("page_id", "url", "sha1"))
        original = F.min(
            F.struct(
                F.isnull("page_id").alias("has_no_id"), "page_id", "record_id", "url"
            )
        )
        by_digest = captures.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy(
            "sha1"
        )
        duplicates = (
            by_digest.agg(original.alias("original"), F.count("*").alias("n"))
            .where("n > 1")
            .drop("n")
        )

        with_original = Lookup(stash(duplicates), "sha1").join(captures)
        records = with_original.withColumns(
            {
                "original": F.expr(
                    "IF(original.record_id != record_id, original, NULL)"
                ),
                "payload_digest": hex_to_base32("sha1"),
            }
        )
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_partition = partial(
            _write_bundles, self._bundles, date, frame_bytes, bundle_bytes
        )
        self._index.replace(
            records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
        )

    def index(self) -> DataFrame:
        """Return (record_id, page_id, bundle, frame, offset, length), with offsets into the decompressed frame."""
        return self._index.read()

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the records for the given index entries, or all records. Only their frames are read, once per task.

        Revisit records have a null ``payload`` and reference their response record through ``original_id``.
        """
        locations = (self.index() if entries is None else entries).select(
            "bundle", "frame", "offset", "length"
        )
        # Set the partition count explicitly: the index is far smaller than the data, so Spark must not size tasks by it.
        n_partitions = get_shuffle_partitions(locations.sparkSession)
        ordered = locations.repartitionByRange(
            n_partitions, "bundle", "frame"
        ).sortWithinPartitions("bundle", "frame")
        return ordered.mapInArrow(
            partial(_read_bundles, self._bundles), from_arrow_schema(_RECORD_SCHEMA)
        )

    def inventory(self) -> DataFrame:
        """Scan the whole archive and return (page_id, payload_bytes, payload_digest, record_type, refers_to).

        Sizes and digests are recomputed from the stored payloads. A revisit uses the payload of its response, whose
        page ID is ``refers_to``. The query fails if a payload is missing or does not match the record header's digest.
        """
        hashed = self.read().withColumns(
            {"payload_bytes": F.length("payload"), "sha1": F.sha1("payload")}
        )
        records = stash(hashed.drop("payload", "target_uri"))
        responses = records.where("record_type = 'response'").selectExpr(
            "record_id AS holder",
            "page_id AS holder_page",
            "bigint(payload_bytes) AS payload_bytes",
            "sha1",
        )
        headers = records.selectExpr(
            "page_id",
            "record_type",
            "payload_digest",
            "nvl(original_id, record_id) AS holder",
        )
        digest_matches = hex_to_base32("sha1") == F.col("payload_digest")
        integrity_error = F.raise_error(
            F.concat(F.lit("Missing or damaged payload in "), "holder")
        )
        return (
            Lookup(stash(responses.distinct()), "holder")
            .join(headers)
            .select(
                "page_id",
                "payload_bytes",
                F.when(digest_matches, F.col("payload_digest"))
                .otherwise(integrity_error)
                .alias("payload_digest"),
                "record_type",
                F.expr("IF(record_type = 'revisit', holder_page, NULL) AS refers_to"),
            )
        )


def _build_frames(
    batches: Iterator[pa.RecordBatch], date: str, frame_bytes: int
) -> Iterator[tuple[bytearray, list[dict]]]:
    """Yield the uncompressed content and index entries of each frame. Records never span frames."""
    content, entries = bytearray(), []
    for batch in batches:
        for row_slice in slice_by_size(batch["payload_bytes"].to_numpy(), FRAME_BYTES):
            for page in batch[row_slice].to_pylist():
                record = format_record(page, date)
                ids = {"record_id": page["record_id"], "page_id": page["page_id"]}
                entries.append(ids | {"offset": len(content), "length": len(record)})
                content += record
                if len(content) >= frame_bytes:
                    yield content, entries
                    content, entries = bytearray(), []
    if entries:
        yield content, entries


def _write_bundles(
    uri: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, directory = FileSystem.from_uri(uri)
    frames = _build_frames(batches, date, frame_bytes)
    for first_frame in frames:
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        fs.create_dir(directory)
        with fs.open_output_stream(
            f"{directory}/{bundle_name}", compression=None
        ) as stream:
            writer = FrameWriter(stream)
            for content, entries in chain([first_frame], frames):
                location = {"bundle": bundle_name, "frame": writer.write(content)}
                yield pa.RecordBatch.from_pylist(
                    [entry | location for entry in entries], _INDEX_SCHEMA
                )
                if stream.tell() >= bundle_bytes:
                    break
            writer.finish()


def _read_bundles(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, directory = FileSystem.from_uri(uri)
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
        with fs.open_input_file(f"{directory}/{bundle}") as file:
            reader = FrameReader(file)
            for frame, frame_entries in groupby(bundle_entries, itemgetter("frame")):
                content = reader.read(frame)
                records = (
                    content[entry["offset"] : entry["offset"] + entry["length"]]
                    for entry in frame_entries
                )
                yield pa.RecordBatch.from_pylist(
                    list(map(parse_record, records)), _RECORD_SCHEMA
                )
