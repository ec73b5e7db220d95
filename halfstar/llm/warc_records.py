"""WARC 1.1 response and revisit records for web pages."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql import functions as F

# From the WARC spec: the version line, the revisit profile for duplicate payloads, and the header/record terminator.
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"

# The base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# RFC 3986 reserved characters, plus the percent sign.
_URI_PUNCTUATION = ":/?#[]@!$&'()*+,;=%"


def hex_to_base32(hex_col: str) -> Column:
    """Convert a 40-character SHA-1 hex digest to the base32 encoding used for WARC digests."""
    parts = (
        F.lpad(F.conv(F.substring(hex_col, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(F.concat(*parts), _SPARK_DIGITS, _BASE32_DIGITS)


def record_id(*cols: str) -> Column:
    """Derive a deterministic, name-based UUID from the given columns, so record IDs are stable across writes."""
    digest = F.sha1(F.to_json(F.struct(*cols)))
    return F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "urn:uuid:$1-$2-5$3-8$4-$5"
    )


def format_record(page: dict, date: str) -> bytes:
    """Serialise a page as a WARC record. A page with an ``original`` becomes a revisit with only the HTTP header."""
    original = page["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    block = http_header.encode() + BLANK_LINE + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            VERSION,
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def parse_record(record: bytes) -> dict:
    """Parse exactly one WARC record into its fields and payload. The payload is ``None`` for a revisit."""
    header, _, body = record.partition(BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if version != VERSION or body[int(fields["Content-Length"]) :] != BLANK_LINE:
        raise ValueError(f"Not one whole WARC record: {record[:80]!r}")
    is_revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "target_uri": fields["WARC-Target-URI"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "original_id": fields["WARC-Refers-To"].strip("<>") if is_revisit else None,
        "payload": (
            None if is_revisit else body[: -len(BLANK_LINE)].partition(BLANK_LINE)[2]
        ),
    }


def _encode_target_uri(page: dict) -> str:
    """Percent-encode the URL so it is safe in a header, falling back to the record ID if the URL is missing."""
    return quote(page["url"], _URI_PUNCTUATION) if page["url"] else page["record_id"]
