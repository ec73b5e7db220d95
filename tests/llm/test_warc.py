from __future__ import annotations

import base64
import hashlib
import io
import struct
from datetime import UTC, datetime
from http.client import parse_headers

import pytest
import zstandard

from halfstar.llm import jobs
from halfstar.llm.warc import WarcArchive
from halfstar.runtime import create_small_dataframe
from tests.llm.support import (
    id_order,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, stop_before_publishing

# The URL and page body that mimic WARC syntax are synthetic test data.
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (
        3,
        "https://example.org/ü ö\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00🙂",
    ),
    (4, "https://example.org/long", generate_text(4, 100_000)),
    (6, "https://example.org/copy", "<p>same</p>"),
    (6, "https://example.org/copy", "<p>same</p>"),
    (5, "https://example.org/first", "<p>same</p>"),
    (None, "https://example.org/unnumbered", "<p>same</p>"),
    (None, None, "<p>alone</p>"),
    (5, "https://example.org/first", "<p>changed</p>"),
]
REGULAR_PAGES = [
    (n, f"https://example.org/{n}", generate_text(n % 150, 100)) for n in range(200)
]


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        create_small_dataframe(
            spark, rows, "page_id bigint, url string, html string"
        ).coalesce(2)
    )


def expected_inventory(rows, min_revisit_bytes=0):
    page_id_by_payload, inventory = {}, []
    for page_id, _, html in sorted(rows, key=lambda row: id_order(row[0])):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", page_id_by_payload[payload])
            if payload in page_id_by_payload
            else ("response", None)
        )
        if len(payload) >= min_revisit_bytes:
            page_id_by_payload.setdefault(payload, page_id)
        inventory.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return inventory


@pytest.fixture
def archive(spark, tmp_path):
    warc_archive = WarcArchive(spark, str(tmp_path / "my archive"))
    warc_archive.write(
        make_pages_df(spark, REGULAR_PAGES),
        datetime(2020, 2, 3, tzinfo=UTC),
        frame_bytes=5000,
        bundle_bytes=20_000,
    )
    return warc_archive


def test_archive_pages_inventory_matches_input(spark, sample_dir):
    rows = read_table_rows(sample_dir, "pages", "page_id", "url", "html")
    assert_rows_equal(jobs.archive_pages(spark, sample_dir), expected_inventory(rows))


@pytest.mark.parametrize("min_revisit_bytes", [0, 11])
def test_edge_case_pages_round_trip(spark, tmp_path, no_broadcasts, min_revisit_bytes):
    warc_archive = WarcArchive(spark, str(tmp_path))
    warc_archive.write(
        make_pages_df(spark, EDGE_CASE_PAGES), min_revisit_bytes=min_revisit_bytes
    )
    assert_rows_equal(
        warc_archive.inventory(), expected_inventory(EDGE_CASE_PAGES, min_revisit_bytes)
    )
    records = warc_archive.read().collect()
    assert {record.payload for record in records} == {
        None,
        *((html or "").encode() for *_, html in EDGE_CASE_PAGES),
    }
    assert "https://example.org/%C3%BC%20%C3%B6%0D%0AWARC-Type:%20revisit" in {
        record.target_uri for record in records
    }


def test_duplicate_page_id_and_payload_yield_one_response_record(spark, tmp_path):
    warc_archive = WarcArchive(spark, str(tmp_path))
    rows = [(1, "https://example.org/a", "same"), (1, "https://example.org/b", "same")]
    warc_archive.write(make_pages_df(spark, rows))
    assert_rows_equal(warc_archive.inventory(), expected_inventory(rows))


def test_bundles_decompress_to_standard_warc(archive, tmp_path):
    headers = []
    for bundle_path in tmp_path.rglob("*.warc.zst"):
        stream = io.BytesIO(
            zstandard.ZstdDecompressor()
            .stream_reader(bundle_path.read_bytes())
            .readall()
        )
        while version := stream.readline():
            headers.append(parse_headers(stream))
            block = stream.read(int(headers[-1]["Content-Length"]))
            assert (version, block[:15], stream.read(4)) == (
                b"WARC/1.1\r\n",
                b"HTTP/1.1 200 OK",
                b"\r\n\r\n",
            )
    headers_by_id = {header["WARC-Record-ID"]: header for header in headers}
    revisits = [header for header in headers if header["WARC-Type"] == "revisit"]
    assert (len(headers), len(headers_by_id), len(revisits)) == (200, 200, 50)
    assert {header["WARC-Date"] for header in headers} == {"2020-02-03T00:00:00Z"}
    assert all(
        headers_by_id[revisit["WARC-Refers-To"]]["WARC-Payload-Digest"]
        == revisit["WARC-Payload-Digest"]
        for revisit in revisits
    )


def test_seek_table_and_index_locate_every_record(archive, tmp_path):
    entries = archive.index().collect()
    assert len({entry.bundle for entry in entries}) > 2 and any(
        entry.frame and entry.offset for entry in entries
    )
    for entry in entries:
        data = next(tmp_path.rglob(entry.bundle)).read_bytes()
        n_frames, flags, magic = struct.unpack("<IBI", data[-9:])
        header, *frame_sizes = struct.iter_unpack("<II", data[-17 - 8 * n_frames : -9])
        assert (header, flags, magic) == ((0x184D2A5E, 8 * n_frames + 9), 0, 0x8F92EAB1)
        start, (compressed_size, decompressed_size) = (
            sum(size for size, _ in frame_sizes[: entry.frame]),
            frame_sizes[entry.frame],
        )
        frame = zstandard.decompress(data[start : start + compressed_size])
        assert len(frame) == decompressed_size and frame.startswith(
            b"WARC/1.1\r\n", entry.offset
        )
        assert (
            f"WARC-Record-ID: <{entry.record_id}>".encode()
            in frame[entry.offset : entry.offset + entry.length]
        )


def test_indexed_read_skips_other_frames_and_full_scan_detects_corruption(
    archive, tmp_path
):
    entry = archive.index().filter("frame = 2 AND page_id < 150").first()
    bundle_path = next(tmp_path.rglob(entry.bundle))
    data = bundle_path.read_bytes()
    # Deliberately corrupt the first frame.
    bundle_path.write_bytes(data[:100] + bytes(20) + data[120:])
    (record,) = archive.read(
        archive.index().filter(f"record_id = '{entry.record_id}'")
    ).collect()
    assert (
        record.page_id,
        record.target_uri,
        record.payload.decode(),
    ) == REGULAR_PAGES[entry.page_id]
    with pytest.raises(Exception, match="decompression error"):
        archive.inventory()
    bundle_path.write_bytes(data[:-3])
    with pytest.raises(Exception, match="cut short"):
        archive.inventory()


def test_bundles_from_unpublished_write_are_ignored(spark, archive):
    with stop_before_publishing("index"):
        archive.write(make_pages_df(spark, EDGE_CASE_PAGES))
    assert_rows_equal(archive.inventory(), expected_inventory(REGULAR_PAGES))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    empty_archive = WarcArchive(spark, str(tmp_path))
    empty_archive.write(make_pages_df(spark, []))
    assert empty_archive.inventory().collect() == []
