"""Line normalisation and 512-bit SimHash sketches of character n-grams.

Each distinct n-gram of a line hashes to a codeword of 512 signs, and a sketch bit is set where most of the line's
codewords are positive. Two lines whose n-gram sets have cosine similarity c differ in a fraction arccos(c) / pi of the
bits. The codewords are the rows of a Hadamard matrix and their negations, so the majority vote reduces to a count per
codeword followed by a fast Hadamard transform.

One edit changes n n-grams, but long lines share many short n-grams by chance, so n grows with line length. Lengths are
bucketed into bands by powers of four. A line has a sketch for its own band and for each lower band it could match.

SimHashes of short lines often produce false positives. Their sketches therefore also store a prefix of the line, so
that an edit distance lower bound can prune a candidate pair before its texts are fetched.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import (
    records_to_binary,
    slice_by_size,
    to_code_points,
    mix64,
    counts_to_offsets,
    ragged_range,
    find_run_offsets,
)
from halfstar.llm.edit_distance import (
    PREFIX_BYTES,
    PREFIX_CHARACTERS,
    prefix_lower_bounds,
    encode_prefixes,
)

SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS
SKETCH_DTYPE = np.dtype(
    [("words", np.uint64, SKETCH_WORDS), ("head", np.uint8, PREFIX_BYTES)]
)

_BAND_STARTS = 4 ** np.arange(2, 16)
_NGRAM_LENGTHS = (2, 3, 4, 5, *range(7, 29, 2))
# The line index within a batch takes 8 bits of a 32-bit sort key, leaving 24 bits for the n-gram hash.
_LINES_PER_STEP = 256
_NGRAMS_PER_STEP = 1 << 17
_NGRAM_BITS = 24
_NGRAMS_PER_SORT = 1 << 9
_LINE_FEED, _SPACE = ord("\n"), ord(" ")


class LineNormaliser:
    """Normalises lines to lower-cased runs of letters, marks and digits, separated by single spaces."""

    def __init__(self) -> None:
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)
        self._folded[_LINE_FEED] = _LINE_FEED

    def lines(self, texts: Sequence[str]) -> list[str]:
        """Split all texts on line feeds and return the normalised lines in order. Lines without words become empty."""
        code_points = to_code_points("\n".join(["", *texts, ""]))
        folded = self._folded.take(code_points)
        if not folded.min():
            for code_point in np.unique(code_points[folded == 0]).tolist():
                lower = chr(code_point).lower()[0]
                self._folded[code_point] = (
                    ord(lower) if unicodedata.category(lower)[0] in "LMN" else _SPACE
                )
            folded = self._folded.take(code_points)
        collapsed = folded[1:][(folded[1:] != _SPACE) | (folded[:-1] > _SPACE)]
        return str(collapsed.data, "utf-32-le").replace(" \n", "\n").split("\n")[:-1]


class LineSketcher:
    """Builds sketches of normalised lines for matching at an edit similarity of at least ``min_similarity``."""

    def __init__(self, min_similarity: float):
        self.min_similarity = min_similarity
        # Permute the columns so that no block of bits has a regular pattern.
        self._columns = np.argsort(mix64(np.arange(SKETCH_BITS, dtype=np.uint64)))

    def sketches(self, lines: Sequence[str]) -> pa.ListArray:
        """Return each line's serialised sketches, from its own band downwards. Empty lines have no sketches."""
        lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        line_bands = get_length_band(lengths)
        n_sketches = np.where(
            lengths > 0,
            line_bands - get_length_band(lengths * self.min_similarity) + 1,
            0,
        )
        line_indices, band_offsets = ragged_range(n_sketches)
        sketches = self.in_bands(
            [lines[i] for i in line_indices.tolist()],
            line_bands[line_indices] - band_offsets,
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(n_sketches), records_to_binary(sketches)
        )

    def in_bands(self, lines: Sequence[str], bands: np.ndarray) -> np.ndarray:
        """Return one ``SKETCH_DTYPE`` record per line, computed for the corresponding entry of ``bands``."""
        lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        sketches = np.zeros(len(lines), SKETCH_DTYPE)
        for band in np.unique(bands).tolist():
            indices = np.flatnonzero(bands == band)
            weights = np.maximum(lengths[indices], _NGRAMS_PER_STEP // _LINES_PER_STEP)
            for batch in slice_by_size(weights, _NGRAMS_PER_STEP):
                batch_lines = [lines[i] for i in indices[batch].tolist()]
                sketches["words"][indices[batch]] = self._vote(
                    batch_lines, lengths[indices[batch]], _NGRAM_LENGTHS[band]
                )
        short_indices = np.flatnonzero(
            _should_check_prefix(lengths, self.min_similarity)
        )
        sketches["head"][short_indices] = encode_prefixes(
            [lines[i] for i in short_indices.tolist()]
        )
        return sketches

    def _vote(self, lines: list[str], lengths: np.ndarray, n: int) -> np.ndarray:
        hashes = _sorted_ngram_hashes(lines, lengths + (n - 1), n)
        signs = (hashes.astype(np.int8) & 2) - 1
        signs[1:] *= hashes[1:] != hashes[:-1]
        # Sums are bounded by a line's n-gram count, so the chosen dtype cannot overflow.
        signed_counts = np.zeros(
            (SKETCH_BITS, len(lines)),
            np.int16 if lengths.max() + n < 1 << 15 else np.int32,
        )
        flat_indices = hashes >> _NGRAM_BITS - (SKETCH_BITS - 1).bit_length()
        flat_indices &= SKETCH_BITS - 1
        flat_indices *= len(lines)
        flat_indices += np.right_shift(hashes, _NGRAM_BITS, out=hashes)
        np.add.at(
            signed_counts.reshape(-1),
            flat_indices.astype(np.intp),
            signs.astype(signed_counts.dtype),
        )
        bits = (
            (_hadamard_transform(signed_counts) > 0)
            .take(self._columns, axis=0)
            .view(np.uint8)
        )
        packed = sum(bits[bit::8] * np.uint8(128 >> bit) for bit in range(8))
        return packed.T.copy().view(np.uint64)


def get_length_band(lengths: np.ndarray) -> np.ndarray:
    return np.searchsorted(_BAND_STARTS, lengths, side="right")


def may_be_similar(
    pairs: np.ndarray, lengths: np.ndarray, prefixes: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Return a mask that is false for pairs ruled out by length or prefix. ``pairs`` holds two rows of line indices."""
    longer, shorter = np.where(np.less(*lengths[pairs]), pairs[::-1], pairs)
    min_edits = lengths[longer] - lengths[shorter]
    is_short = _should_check_prefix(lengths[longer], min_similarity)
    min_edits[is_short] = prefix_lower_bounds(
        prefixes[longer[is_short]],
        prefixes[shorter[is_short]],
        lengths[longer[is_short]],
        min_edits[is_short],
    )
    return min_edits <= np.round((1 - min_similarity) * lengths[longer], 6)


def _should_check_prefix(lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return whether each line's edit budget is small enough that its prefix alone could plausibly exceed it."""
    return lengths * (1 - min_similarity) < PREFIX_CHARACTERS / 2


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distances between sketches, given as rows of 64-bit words."""
    popcounts = np.bitwise_count(left ^ right).view(np.uint64).ravel()
    # A row's eight popcounts are the bytes of one word. Add adjacent bytes, then sum the pairs with one multiplication.
    return (
        popcounts + (popcounts >> 8) & 0x00FF00FF00FF00FF
    ) * 0x0001000100010001 >> 48


def _hadamard_transform(rows: np.ndarray) -> np.ndarray:
    """Multiply a Hadamard matrix by ``rows``, overwriting the input. The row count must be a power of two."""
    scratch = np.empty_like(rows)
    for level in range((len(rows) - 1).bit_length()):
        src = rows.reshape(1 << level, 2, -1)
        dst = scratch.reshape(1 << level, 2, -1)
        np.add(src[:, 0], src[:, 1], out=dst[:, 0])
        np.subtract(src[:, 0], src[:, 1], out=dst[:, 1])
        rows, scratch = scratch, rows
    return rows


def _sorted_ngram_hashes(
    lines: list[str], ngram_counts: np.ndarray, n: int
) -> np.ndarray:
    """Return sorted, packed (line index, n-gram hash) keys. Lines are padded so every character is in n n-grams."""
    code_points = to_code_points(("\n" * (n - 1)).join(["", *lines, ""]))
    n_ngrams = len(code_points) - n + 1
    hashes = code_points[:n_ngrams] * 0x9E3779B1
    for shift in range(1, n):
        hashes += code_points[shift : shift + n_ngrams]
        hashes *= 0x9E3779B1
    hashes ^= hashes >> 15
    hashes *= 0x85EBCA77
    hashes >>= 32 - _NGRAM_BITS
    hashes |= np.repeat(
        np.arange(len(lines), dtype=np.uint32) << _NGRAM_BITS, ngram_counts
    )
    # Keys are already ordered by line, and sorting in small chunks takes half the time per n-gram.
    offsets = counts_to_offsets(ngram_counts)
    for start, end in pairwise(
        offsets[find_run_offsets(offsets[1:] // _NGRAMS_PER_SORT)].tolist()
    ):
        hashes[start:end].sort()
    return hashes
