"""A pair of tokenizers to align: A is a byte-level BPE in JSON format, and B is a SentencePiece BPE.

Neither emits a token that spans a non-whitespace character and a following space. Text can therefore be split at those
boundaries into *chunks*, typically a space plus a word, and each distinct chunk in a batch is encoded only once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from halfstar.llm.arrays import (
    binary_to_records,
    records_to_binary,
    counts_to_offsets,
    find_run_offsets,
)
from halfstar.llm.bpe import MAX_VOCABULARY_BYTES

DEFAULT_TOKENIZER_A = "byte_bpe_50k.json"
DEFAULT_TOKENIZER_B = "piece_bpe_32k.model"

# SentencePiece represents a space with this character.
_SPACE_MARK = "▁"
# Bytes that a byte-level vocabulary maps to the same code point. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_WHITE_SPACE = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
# Chunks are concatenated into strings of roughly this size, which maximises tokenizer throughput.
_STRING_BYTES = 1 << 9


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of both tokenizer files, size-checked so that they can be broadcast."""

    a: str
    b: bytes

    @classmethod
    def load(
        cls, a_path: str | None = None, b_path: str | None = None
    ) -> TokenizerPair:
        """Load local files, by default ``DEFAULT_TOKENIZER_A`` and ``DEFAULT_TOKENIZER_B`` in ``$TOKENIZER_DIR``."""
        paths = (a_path, DEFAULT_TOKENIZER_A), (b_path, DEFAULT_TOKENIZER_B)
        a_file, b_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], name)
            for path, name in paths
        )
        if max(a_file.stat().st_size, b_file.stat().st_size) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"A vocabulary may have at most {MAX_VOCABULARY_BYTES} bytes"
            )
        pair = cls(a_file.read_text("utf-8"), b_file.read_bytes())

        config = json.loads(pair.a)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(f"{a_file} is not a plain byte-level tokenizer")
        if any(
            b" " in token.lstrip(b" ")
            for token in _SentencePieceTokenizer(pair.b).tokens.to_pylist()
        ):
            raise ValueError(f"{b_file} has pieces that span words")
        return pair


@dataclass(frozen=True)
class Tokens:
    """Token IDs (``ids``) and the end byte offset of each token (``ends``)."""

    ids: np.ndarray
    ends: np.ndarray


class _ByteLevelBpeTokenizer:
    def __init__(self, config_json: str):
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        to_latin1 = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        vocab = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self._tokenizer.get_vocab_size())
        )
        self.tokens = pa.array(
            [token.translate(to_latin1).encode("latin-1", "replace") for token in vocab]
        )

    def encode(self, strings: list[str]) -> list[list[int]]:
        # Single-string batches avoid spawning threads that would compete with the executor's other tasks.
        return [
            self._tokenizer.encode_batch_fast([string], add_special_tokens=False)[0].ids
            for string in strings
        ]


class _SentencePieceTokenizer:
    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self.tokens = pa.array(
            map(self._bytes_of, range(len(self._processor))), pa.binary()
        )

    def encode(self, strings: list[str]) -> list[list[int]]:
        # SentencePiece prepends the leading space itself, except for empty input.
        space_ids = [self._processor.piece_to_id(_SPACE_MARK)]
        return [self._processor.encode(string[1:]) or space_ids for string in strings]

    def _bytes_of(self, token_id: int) -> bytes:
        piece = self._processor.id_to_piece(token_id)
        is_byte = self._processor.is_byte(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if is_byte
            else piece.replace(_SPACE_MARK, " ").encode()
        )


class ChunkEncoder:
    """Encodes chunks with both tokenizers."""

    def __init__(self, pair: TokenizerPair):
        self._sides = _ByteLevelBpeTokenizer(pair.a), _SentencePieceTokenizer(pair.b)

    def encode(self, chunks: pa.Array) -> tuple[np.ndarray, Sequence[Tokens]]:
        """Return the byte offsets of the concatenated chunks and their tokens from tokenizers A and B.

        A chunk that does not round-trip exactly through both tokenizers gets zero length and no tokens.
        """
        data, offsets = binary_to_records(chunks, np.uint8)
        # Start a new string after a chunk with trailing whitespace, which would otherwise merge into the next chunk.
        is_boundary = _follows_white_space(data, offsets[:-1])
        split_indices = find_run_offsets(
            offsets[:-1] // _STRING_BYTES, np.cumsum(is_boundary)
        )
        is_lossless, tokens = self._encode(
            records_to_binary(data, offsets[split_indices])
        )
        if is_lossless.all():
            return offsets, tokens
        is_valid = np.repeat(is_lossless, np.diff(split_indices))
        is_valid[~is_valid] = self._encode(chunks.filter(~is_valid))[0]
        if is_valid.all():
            return offsets, self._encode(chunks)[1]
        return (
            counts_to_offsets(np.diff(offsets) * is_valid),
            self.encode(chunks.filter(is_valid))[1],
        )

    def _encode(self, strings: pa.Array) -> tuple[np.ndarray, Sequence[Tokens]]:
        texts = strings.cast(pa.string()).to_pylist()
        is_lossless = np.ones(len(strings), bool)
        tokens = []
        for tokenizer in self._sides:
            id_lists = tokenizer.encode(texts)
            ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
            pieces = tokenizer.tokens.take(ids)
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(
                    counts_to_offsets(list(map(len, id_lists))), pieces
                ),
                b"",
            )
            is_lossless &= pc.equal(decoded, strings).to_numpy(zero_copy_only=False)
            tokens.append(
                Tokens(ids, counts_to_offsets(pc.binary_length(pieces).to_numpy())[1:])
            )
        return is_lossless, tokens


def split_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prefix each text with a space and return the chunks and per-text chunk offsets. Empty texts have no chunks."""
    prefixed = pc.if_else(
        pc.equal(texts, ""),
        "",
        pc.binary_join_element_wise(" ", texts.cast(pa.string()), ""),
    )
    data, text_offsets = binary_to_records(prefixed, np.uint8)
    space_positions = np.flatnonzero(data == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions[~_follows_white_space(data, space_positions)]] = (
        is_boundary[text_offsets]
    ) = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return pc.dictionary_encode(
        records_to_binary(data, chunk_offsets)
    ), np.searchsorted(chunk_offsets, text_offsets)


def _follows_white_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    is_last_byte = np.zeros(256, bool)
    is_last_byte[[space[-1] for space in _WHITE_SPACE]] = True
    mask = is_last_byte[data[positions - 1]]
    preceding = [
        data.take(positions[mask] - distance, mode="clip") for distance in (1, 2, 3)
    ]
    matches = (
        np.all([actual == byte for actual, byte in zip(preceding, space[::-1])], axis=0)
        for space in _WHITE_SPACE
    )
    mask[mask] = np.any(list(matches), axis=0)
    return mask
