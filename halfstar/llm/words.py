"""Vectorised word splitting and hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import mix64, counts_to_offsets, ragged_range

_SPACE, _SYMBOL, _LETTER = range(3)


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    return _LETTER if unicodedata.category(character)[0] in "LMN" else _SYMBOL


_BYTE_CLASSES = bytes(_classify_character(chr(code)) for code in range(256))
_WHITESPACE_BYTE_CLASSES = bytes(
    _SPACE if bytes([code]).isspace() else _LETTER for code in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Words as byte ranges in the UTF-8 buffer ``data``. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    in_word: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def normalised(cls, texts: pa.Array) -> WordSpans:
        """Split texts into lower-cased runs of letters, marks and digits."""
        return cls._split(pc.utf8_lower(texts), _classify_bytes, _LETTER)

    @classmethod
    def with_symbols(cls, texts: pa.Array) -> WordSpans:
        """Split texts into case-preserved runs of letters, marks and digits, and runs of other non-space characters."""
        return cls._split(texts, _classify_bytes, _SYMBOL)

    @classmethod
    def spaced(cls, texts: pa.Array) -> WordSpans:
        """Split texts on ASCII whitespace, lower-casing only ASCII letters."""
        return cls._split(
            pc.ascii_lower(texts),
            lambda data: np.frombuffer(
                data.translate(_WHITESPACE_BYTE_CLASSES), np.uint8
            ),
            _LETTER,
        )

    @classmethod
    def _split(
        cls,
        texts: pa.Array,
        classify: Callable[[bytes], np.ndarray],
        min_word_class: int,
    ) -> WordSpans:
        text_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
        data = b"".join(texts.cast(pa.large_binary()).to_pylist())
        classes = classify(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[text_offsets] = True
        in_word = classes >= min_word_class
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        inclusive_ends = np.flatnonzero(is_boundary[1:] & in_word)
        return cls(
            data,
            in_word,
            starts,
            inclusive_ends + 1 - starts,
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, covering all of its bytes."""
        hashes = mix64(_load_uint64(self.data, self.starts, self.lengths))
        long_words = np.flatnonzero(self.lengths > 8)
        parent_indices, block_indices = ragged_range(
            (self.lengths[long_words] - 1) // 8
        )
        word_indices = long_words[parent_indices]
        byte_offsets = 8 * (block_indices + 1)
        blocks = _load_uint64(
            self.data,
            self.starts[word_indices] + byte_offsets,
            self.lengths[word_indices] - byte_offsets,
        )
        np.add.at(
            hashes, word_indices, mix64(mix64(blocks) + byte_offsets.view(np.uint64))
        )
        return hashes

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self.in_word]
        buffers = pa.py_buffer(
            counts_to_offsets(self.lengths).astype(np.int32)
        ), pa.py_buffer(word_bytes)
        words = pa.StringArray.from_buffers(len(self.starts), *buffers)
        return pc.binary_join(pa.ListArray.from_arrays(self.offsets, words), " ")


def _load_uint64(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian integer."""
    sliding_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    return sliding_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def _classify_bytes(data: bytes) -> np.ndarray:
    """Return the character class of each byte. Each distinct non-ASCII character is classified only once."""
    byte_values = np.frombuffer(data, np.uint8)
    classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8).copy()
    non_ascii = np.flatnonzero(byte_values >= 0x80)
    lead_indices = np.flatnonzero(byte_values[non_ascii] >= 0xC0)
    widths = np.diff(lead_indices, append=len(non_ascii))
    characters = pc.dictionary_encode(
        _load_uint64(data, non_ascii[lead_indices], widths)
    )
    char_classes = [
        _classify_character(packed.to_bytes(4, "little").decode()[0])
        for packed in characters.dictionary.to_pylist()
    ]
    classes[non_ascii] = np.repeat(
        np.array(char_classes, np.uint8)[characters.indices.to_numpy()], widths
    )
    return classes
