"""Read zip exports that contain a ratings member and a movies member.

Zip files are not splittable, so the task that reads one only decompresses it and cuts the text into chunks of
whole lines. The chunks are repartitioned across the cluster before they are split and parsed.
"""

from __future__ import annotations

import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup
from halfstar.operators.ranking import with_global_rank
from halfstar.operators.relational import latest_per_key
from halfstar.runtime import materialize
from halfstar.sources.files import Folder, list_file_paths
from halfstar.sources.text import (
    ITEM_FIELDS,
    parse_item_lines,
    parse_rating_lines,
    rejected_rating_lines,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_CHARACTERS = 1 << 18
BATCH_CHARACTERS = 1 << 24

_CHUNK_DDL = "archive_id bigint, path string, status string, member string, first_line bigint, text string"
_CHUNK_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "path": pa.string(),
        "status": pa.string(),
        "member": pa.string(),
        "first_line": pa.int64(),
        "text": pa.string(),
    }
)
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


@dataclass(frozen=True)
class ArchiveLayout:
    """The zip members to read, and the regex that extracts an archive's sequence number from its path."""

    ratings_member: str = "export/ratings.dat"
    movies_member: str = "export/movies.dat"
    id_pattern: str = r"([0-9]+)[^0-9/]*\z"


@dataclass(frozen=True)
class UnpackedArchives:
    """Extracted archives: ``statuses`` is (archive_id, path, status); ``lines`` is (archive_id, member, line_no, line).

    The status is 'unreadable' (invalid or truncated zip, or a required member fails its checksum), 'incomplete' (a
    required member is missing) or 'ok'. Unreadable archives yield no lines.
    """

    statuses: DataFrame
    lines: DataFrame
    layout: ArchiveLayout

    @property
    def unreadable(self) -> DataFrame:
        return self.statuses.filter(F.col("status") == "unreadable").select(
            "archive_id", "path"
        )

    @property
    def ratings(self) -> DataFrame:
        """The accepted rating lines as (archive_id, line_no, user_id, item_id, rating, ts)."""
        return parse_rating_lines(self._lines_of(self.layout.ratings_member)).drop(
            "line"
        )

    @property
    def rejected_lines(self) -> DataFrame:
        return rejected_rating_lines(self._lines_of(self.layout.ratings_member))

    @property
    def movies(self) -> DataFrame:
        """The movie catalogue across all archives, deduplicated to the latest line per movie in arrival order."""
        items = (
            parse_item_lines(self._lines_of(self.layout.movies_member))
            .filter("item_id IS NOT NULL")
            .drop("line")
        )
        return latest_per_key(items, ["item_id"], ["archive_id", "line_no"]).select(
            *ITEM_FIELDS
        )

    def _lines_of(self, member: str) -> DataFrame:
        return self.lines.filter(F.col("member") == member).drop("member")


def read_archives(
    spark: SparkSession, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Read one zip file, or the ``*.zip`` files under a folder, as (archive_id, path, content).

    An archive's id is the number in its file name. If any id is missing or duplicated, all archives are renumbered
    from 1, ordered by that number (nulls last) and then by path.
    """
    pattern = "*" if Folder(spark, folder).is_file else "*.[zZ][iI][pP]"
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    parsed_id = F.regexp_extract("path", layout.id_pattern, 1).try_cast("bigint")
    listing = list_file_paths(files).select(parsed_id.alias("archive_id"), "path")
    if listing.selectExpr("count(DISTINCT archive_id) < count(*)").first()[0]:
        ranked, _ = with_global_rank(listing, [F.asc_nulls_last("archive_id"), "path"])
        listing = ranked.selectExpr("rank + 1 AS archive_id", "path")

    # The scan skips empty files, but they must still be reported, so recover them from the file listing.
    non_empty = Lookup(listing, "path").join(files.select("path", "content"))
    empty = listing.join(files.select("path"), "path", "left_anti").withColumn(
        "content", F.lit(b"")
    )
    return non_empty.unionByName(empty).select("archive_id", "path", "content")


def unpack_archives(
    archives: DataFrame, layout: ArchiveLayout = ArchiveLayout()
) -> UnpackedArchives:
    """Decompress (archive_id, path, content) rows once. Corrupt archives are reported without failing the job."""
    decompress = partial(
        _decompress_batches, members=(layout.ratings_member, layout.movies_member)
    )
    decompressed = archives.select("archive_id", "path", "content").mapInArrow(
        decompress, _CHUNK_DDL
    )
    chunks = materialize(decompressed.repartition("archive_id", "member", "first_line"))
    lines = chunks.select(
        "archive_id", "member", "first_line", F.posexplode(F.split("text", "\n"))
    )
    return UnpackedArchives(
        statuses=chunks.filter(F.isnotnull("status")).select(
            "archive_id", "path", "status"
        ),
        lines=lines.selectExpr(
            "archive_id", "member", "first_line + pos AS line_no", "col AS line"
        ),
        layout=layout,
    )


def _decompress_batches(
    batches: Iterator[pa.RecordBatch], members: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, char_count = [], 0
        for archive_id, path, content in zip(*batch.columns):
            for row in _iter_archive_rows(path.as_py(), content.as_py(), members):
                rows.append({"archive_id": archive_id.as_py(), **row})
                char_count += len(row.get("text", ""))
                if char_count >= BATCH_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
                    rows, char_count = [], 0
        yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)


def _iter_archive_rows(
    path: str, content: bytes, members: Sequence[str]
) -> Iterator[dict]:
    """Yield one status row for the archive, followed by one row per text chunk."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        found_members = [member for member in members if member in archive.namelist()]
        # Validate first: a checksum is only verified at the end of a member, and corrupt archives must emit no text.
        for member in found_members:
            with archive.open(member) as stream:
                while stream.read(CHUNK_CHARACTERS):
                    pass
    except _CORRUPT_ARCHIVE_ERRORS:
        yield {"path": path, "status": "unreadable"}
        return

    yield {
        "path": path,
        "status": "ok" if len(found_members) == len(members) else "incomplete",
    }
    for member in found_members:
        with io.TextIOWrapper(
            archive.open(member), encoding="utf-8", errors="replace"
        ) as stream:
            first_line = 1
            while chunk := stream.read(CHUNK_CHARACTERS):
                text = (chunk + stream.readline()).removesuffix("\n")
                yield {"member": member, "first_line": first_line, "text": text}
                first_line += text.count("\n") + 1
