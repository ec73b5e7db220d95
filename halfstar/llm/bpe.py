"""Byte-level BPE encoding and decoding with a vocabulary in the ``.tiktoken`` format.

Each task pre-tokenizes its texts into pieces, runs the BPE merges once per distinct piece (see ``merge_trees``) and
reuses the result for every occurrence. There is no shuffle, and only the size-checked vocabulary is broadcast.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.llm.arrays import rebatch_by_text_bytes, slice_texts_by_bytes
from halfstar.llm.corpus import doc_id, sanitize_text
from halfstar.llm.merge_trees import PairRanks, merge_pieces

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization regex. Contractions, words, numbers, symbols and whitespace become separately merged pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added after Unicode 16. tiktoken treats them as unassigned, so they terminate a word.
NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

MAX_VOCABULARY_BYTES = 32 << 20
# Batch size in bytes of text. Pieces are deduplicated within each batch before merging.
SHARED_PIECE_BYTES = 4 << 20

_NEWER_UNICODE_PATTERN = (
    "[" + regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", NEWER_UNICODE_RANGES) + "]"
)
_UNASSIGNED_CHARACTER = "\uffff"


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and their ranks, which double as token ids. ``version`` fingerprints the file content and pattern."""

    version: str
    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load base64 tokens and ranks from a local file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if vocab_path.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"{vocab_path} is larger than the {MAX_VOCABULARY_BYTES} bytes that a vocabulary may have"
            )
        content = vocab_path.read_bytes()
        fields = content.split()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2], strict=True)
        }
        return cls(
            f"{vocab_path.stem}@{hashlib.sha256(content + pattern.encode()).hexdigest()[:12]}",
            ranks,
            pattern,
        )

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the constructor arguments of ``_BpeCodec`` to the executors."""
        ranks = self.ranks
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                f"{self.version} is not byte-level: some single bytes are no tokens"
            )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        token_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = np.fromiter(merges, np.int64)
        pair_ranks = np.fromiter(merges.values(), np.int64)
        return spark.sparkContext.broadcast(
            (self.pattern, tokens, byte_ranks, pairs, pair_ranks)
        )


def encode_documents(
    docs_df: DataFrame, vocabulary: Vocabulary, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``doc_id``, the ``passthrough_cols`` and ``token_ids`` for every input row, including duplicates.

    Null or empty text produces no tokens. Special token strings are encoded as ordinary text.
    """
    vocab_broadcast = vocabulary.broadcast(docs_df.sparkSession)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _BpeCodec(*vocab_broadcast.value)
        for batch in rebatch_by_text_bytes(batches, SHARED_PIECE_BYTES):
            yield batch.drop_columns("text").append_column(
                "token_ids", codec.encode(batch["text"])
            )

    texts_df = docs_df.select(
        doc_id(), *passthrough_cols, sanitize_text().alias("text")
    )
    return texts_df.mapInArrow(
        encode_batches,
        StructType(
            [*texts_df.schema[:-1], *StructType.fromDDL("token_ids array<int>")]
        ),
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``token_ids`` of every row, returning ``doc_id`` and the ``decoded`` bytes.

    The result is binary because a token boundary may fall inside a multi-byte character. It is null if ``token_ids``
    is null or contains a null or out-of-vocabulary id.
    """
    vocab_broadcast = vocabulary.broadcast(encoded_df.sparkSession)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _BpeCodec(*vocab_broadcast.value)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": codec.decode(batch["token_ids"])}
            )

    return encoded_df.select(doc_id(), "token_ids").mapInArrow(
        decode_batches, "doc_id bigint, decoded binary"
    )


def round_trip_documents(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode every row in one pass, returning ``doc_id``, ``token_ids``, ``ids_sha256`` and ``decoded``.

    The digest is computed over the ids as little-endian 32-bit integers, the usual storage format for training.
    """
    vocab_broadcast = vocabulary.broadcast(docs_df.sparkSession)

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = _BpeCodec(*vocab_broadcast.value)
        for batch in rebatch_by_text_bytes(batches, SHARED_PIECE_BYTES):
            ids = codec.encode(batch["text"])
            packed = ids.values.to_numpy().astype("<u4")
            digests = [
                hashlib.sha256(packed[start:end]).hexdigest()
                for start, end in pairwise(ids.offsets.tolist())
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": ids,
                    "ids_sha256": digests,
                    "decoded": codec.decode(ids),
                }
            )

    texts_df = docs_df.select(doc_id(), sanitize_text().alias("text"))
    return texts_df.mapInArrow(
        round_trip_batches,
        "doc_id bigint, token_ids array<int>, ids_sha256 string, decoded binary",
    )


class _BpeCodec:
    def __init__(
        self,
        pattern: str,
        tokens: pa.Array,
        byte_ranks: np.ndarray,
        pairs: np.ndarray,
        ranks: np.ndarray,
    ):
        self._pattern = regex.compile(pattern)
        self._tokens = tokens
        self._byte_ranks = byte_ranks
        self._pair_ranks = PairRanks(pairs, ranks)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = pa.concat_arrays(
            [self._pieces(texts[chunk]) for chunk in slice_texts_by_bytes(texts)]
        )
        dict_encoded = pieces.values.dictionary_encode()
        ids = self._tokenise(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        in_range = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, ids.values, None))
        return pc.if_else(
            ids.is_valid(),
            pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), b""),
            None,
        )

    def _tokenise(self, pieces: pa.Array) -> pa.ListArray:
        """Tokenize each piece. A piece found in the vocabulary maps directly to its id, even if no merges reach it."""
        direct_ids = pc.index_in(pieces, self._tokens)
        merged_ids = merge_pieces(
            pc.if_else(direct_ids.is_null(), pieces, b""),
            self._byte_ranks,
            self._pair_ranks,
        )
        return pc.if_else(
            direct_ids.is_null(),
            merged_ids,
            pa.ListArray.from_arrays(np.arange(len(direct_ids) + 1), direct_ids),
        )

    def _pieces(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize texts into pieces, treating characters in ``NEWER_UNICODE_RANGES`` as unassigned."""
        masked = pc.replace_substring_regex(
            texts, _NEWER_UNICODE_PATTERN, _UNASSIGNED_CHARACTER
        )
        pieces = [
            self._pattern.findall(text, concurrent=False) for text in masked.to_pylist()
        ]
        for row in pc.indices_nonzero(pc.not_equal(masked, texts)).to_pylist():
            text = texts[row].as_py()
            pieces[row] = [
                text[match.start() : match.end()]
                for match in self._pattern.finditer(masked[row].as_py())
            ]
        return pa.array(pieces, pa.list_(pa.binary()))
