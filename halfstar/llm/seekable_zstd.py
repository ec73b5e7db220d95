"""The Zstandard seekable format: independent frames followed by a seek table of their sizes in a skippable frame."""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers, and struct formats for the seek table's header, entries and footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"


class FrameWriter:
    """Writes frames to a stream. The output is seekable once :meth:`finish` has been called."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._entries: list[bytes] = []

    def write(self, content: bytes) -> int:
        """Compress ``content`` into a new frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY_FORMAT, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER_FORMAT, len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER_FORMAT, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Reads individual frames from a file finalised by a :class:`FrameWriter`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer = file.read_at(footer_size, max(file.size() - footer_size, 0))
        n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, footer.ljust(footer_size)
        )
        if (flags, magic) != (0, SEEKABLE_MAGIC):
            raise ValueError(
                "The file does not end with a plain seek table; it may have been cut short"
            )
        table_size = n_frames * struct.calcsize(_ENTRY_FORMAT)
        entries = struct.iter_unpack(
            _ENTRY_FORMAT,
            file.read_at(table_size, file.size() - footer_size - table_size),
        )
        self._starts = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )

    def read(self, frame_index: int) -> bytes:
        """Decompress one frame, verify its checksum and return its content."""
        start, end = self._starts[frame_index : frame_index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
