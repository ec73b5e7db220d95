"""Edit similarity threshold checks that compute as little of the dynamic programming (DP) matrix as possible."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np

from halfstar.llm.arrays import to_code_points

# The DP matrix is filled in strips of this many columns. Rows that must exceed the edit limit are pruned after each.
STRIP_COLUMNS = 256
PREFIX_CHARACTERS = 64
PREFIX_BYTES = PREFIX_CHARACTERS // 2

_NGRAM_LENGTHS = (3, 4)
# With fewer or longer pairs than this, it is faster to compare them individually and exit early on dissimilar ones.
_MIN_LANES = 2
_MAX_LANE_COLUMNS = 1 << 12
_LANE_STRIP_COLUMNS = 64
# A batch of pairs is split when its character position bitmasks would exceed this many bytes.
_POSITION_MASK_BYTES = 1 << 20


def is_similar(left: str, right: str, min_similarity: float) -> bool:
    """Return whether 1 - (Levenshtein distance / longer length) is at least ``min_similarity``.

    Upper and lower bounds decide most pairs in roughly linear time. The rest fall back to banded DP.
    """
    if (result := quick_similarity_check(left, right, min_similarity)) is not None:
        return result
    max_edits = _max_edits(max(len(left), len(right)), min_similarity)
    if len(right) <= STRIP_COLUMNS:
        return levenshtein(left, right) <= max_edits
    return ngram_lower_bound(
        left, right, max_edits
    ) <= max_edits and is_within_distance(left, right, max_edits)


def quick_similarity_check(left: str, right: str, min_similarity: float) -> bool | None:
    """Return the result of :func:`is_similar` if the lengths or a word-level diff decide it, otherwise None."""
    max_edits = _max_edits(max(len(left), len(right)), min_similarity)
    if abs(len(left) - len(right)) > max_edits:
        return False
    return (
        _is_within_word_diff_bound(left.split(" "), right.split(" "), max_edits) or None
    )


def are_similar(pairs: Sequence[tuple[str, str]], min_similarity: float) -> np.ndarray:
    """Vectorized :func:`is_similar`. Pairs are bucketed by length and compared in batches, which is much faster."""
    ordered_pairs = [sorted(pair, key=len, reverse=True) for pair in pairs]
    lengths = (
        np.array(
            [(len(longer), len(shorter)) for longer, shorter in ordered_pairs], np.int64
        )
        .reshape(-1, 2)
        .T
    )
    max_edits = np.array(
        [_max_edits(length, min_similarity) for length in lengths[0].tolist()]
    )
    results = lengths[0] - lengths[1] <= max_edits
    length_buckets = np.ceil(2 * np.log2(np.maximum(lengths[0], 32)))
    for bucket in np.unique(length_buckets[results]):
        indices = np.flatnonzero(results & (length_buckets == bucket))
        bucket_pairs = [ordered_pairs[index] for index in indices]
        if (
            len(bucket_pairs) < _MIN_LANES
            or lengths[0, indices].max() > _MAX_LANE_COLUMNS
        ):
            results[indices] = [
                is_similar(*pair, min_similarity) for pair in bucket_pairs
            ]
        else:
            results[indices] = _are_within_distance_banded(
                bucket_pairs, max_edits[indices]
            )
    return results


def levenshtein(left: str, right: str) -> int:
    """Compute the exact edit distance over the full DP matrix."""
    position_masks: dict[str, int] = {}
    for position, character in enumerate(left):
        position_masks[character] = position_masks.get(character, 0) | 1 << position
    v_pos, v_neg = _advance((1 << len(left)) - 1, 0, len(left), position_masks, right)
    return len(right) + v_pos.bit_count() - v_neg.bit_count()


def ngram_lower_bound(left: str, right: str, max_edits: int) -> int:
    """Return a lower bound on the edit distance, valid when the distance is at most ``max_edits``.

    The bound counts the non-overlapping n-grams of ``left`` with no match in ``right`` within ``max_edits`` positions,
    since each requires a separate edit. N-grams are hashed, and collisions can only lower the bound.
    """
    bound = 0
    for length in _NGRAM_LENGTHS:
        left_ngrams = _positional_ngrams(left, length)
        right_ngrams = np.sort(_positional_ngrams(right, length))
        is_unmatched = np.searchsorted(
            right_ngrams, left_ngrams - max_edits
        ) == np.searchsorted(right_ngrams, left_ngrams + max_edits, "right")
        bound = max(
            bound,
            *(
                np.count_nonzero(is_unmatched[offset::length])
                for offset in range(length)
            ),
        )
    return int(bound)


def is_within_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the edit distance is at most ``max_edits``, using banded DP (Ukkonen 1985).

    A cell is active if its distance plus the difference of the remaining lengths is at most ``max_edits``. Only the
    band of rows reachable from active cells is computed, and the search exits early once no active cells remain.
    """
    code_points = to_code_points(left)
    length_diff = len(left) - len(right)
    top_row, distances = 0, np.zeros(1, np.int64)
    for column in range(0, len(right), STRIP_COLUMNS):
        diagonals = np.arange(top_row - column, top_row - column + len(distances))
        active = np.flatnonzero(
            distances + np.abs(length_diff - diagonals) <= max_edits
        )
        if not len(active):
            return False
        strip = right[column : column + STRIP_COLUMNS]
        bottom_diagonal = (
            int((diagonals - distances)[active].max() + length_diff + max_edits) // 2
        )
        top_row = top_row + int(active[0])
        top_distance = distances[active[0]]
        deltas = np.diff(distances[active[0] : active[-1] + 1])
        band = code_points[top_row : column + len(strip) + bottom_diagonal]

        position_masks = {
            character: _pack_bits(band == ord(character)) for character in set(strip)
        }
        new_rows_mask = (1 << len(band)) - (1 << len(deltas))
        v_pos, v_neg = _advance(
            _pack_bits(deltas > 0) | new_rows_mask,
            _pack_bits(deltas < 0),
            len(band),
            position_masks,
            strip,
        )
        deltas = _unpack_bits(v_pos, len(band)) - _unpack_bits(v_neg, len(band))
        distances = np.cumsum(np.append(top_distance + len(strip), deltas))
    return bool(
        np.min(distances + len(left) - np.arange(top_row, top_row + len(distances)))
        <= max_edits
    )


def encode_prefixes(lines: Sequence[str]) -> np.ndarray:
    """Hash each character of every line's prefix to four bits and pack the hashes into four 64-bit bit planes."""
    code_points = to_code_points(
        "".join(
            line[:PREFIX_CHARACTERS].ljust(PREFIX_CHARACTERS, "\0") for line in lines
        )
    )
    hashes = (
        (code_points * 0x9E3779B1 >> 28)
        .astype(np.uint8)
        .reshape(-1, 1, PREFIX_CHARACTERS)
    )
    bit_planes = hashes & np.array([[1], [2], [4], [8]], np.uint8)
    return np.packbits(
        bit_planes.reshape(-1, 4 * PREFIX_CHARACTERS), axis=1, bitorder="little"
    )


def prefix_lower_bounds(
    longer: np.ndarray,
    shorter: np.ndarray,
    lengths: np.ndarray,
    length_diffs: np.ndarray,
) -> np.ndarray:
    """Compute edit distance lower bounds from each pair's encoded prefixes, longer length and length difference.

    Distances never decrease along a diagonal of the DP matrix, so the bound is the last cell that the prefixes cover
    on the diagonal of the final cell.
    """
    n_rows = np.minimum(lengths, PREFIX_CHARACTERS)
    n_columns = n_rows - length_diffs
    bounds = length_diffs.copy()
    longer_planes, shorter_planes = (
        np.ascontiguousarray(prefixes).view(np.int64).T.copy()
        for prefixes in (longer, shorter)
    )
    v_pos, v_neg = np.full(len(lengths), -1), np.zeros(len(lengths), np.int64)
    for column in range(n_columns.max(initial=0)):
        matches = (
            ~np.bitwise_or.reduce(longer_planes ^ -(shorter_planes >> column & 1))
            | v_neg
        )
        diag_zero = ((matches & v_pos) + v_pos ^ v_pos) | matches
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos, v_neg = h_neg | ~(diag_zero | h_pos), h_pos & diag_zero
        finished = np.flatnonzero(n_columns == column + 1)
        n_pos, n_neg = (
            np.bitwise_count(
                (deltas[finished] << 64 - n_rows[finished]).view(np.uint64)
            )
            for deltas in (v_pos, v_neg)
        )
        bounds[finished] = column + 1 + n_pos.astype(np.int64) - n_neg
    return bounds


def _max_edits(length: int, min_similarity: float) -> int:
    return int(round((1 - min_similarity) * length, 6))


def _are_within_distance_banded(
    pairs: Sequence[Sequence[str]], max_edits: np.ndarray
) -> np.ndarray:
    """Return whether the edit distance of each (longer, shorter) pair is at most its ``max_edits``.

    Each pair occupies a lane of one large integer, with one bit per diagonal of its band (Hyyrö 2003). Both lines are
    right-padded with the same character, which does not change their distance. Distances never decrease along the
    final cell's diagonal, so a pair's lane is dropped once it exceeds ``max_edits`` on that diagonal.
    """
    n_columns = max(len(shorter) for _, shorter in pairs)
    n_bytes = int(max_edits.max()) // 8 + 3
    distances = np.array([len(longer) - len(shorter) for longer, shorter in pairs])
    band_offsets = (max_edits - distances) // 2
    bit_indices = np.arange(8 * n_bytes)
    n_rows = 8 * (n_columns // 8 + n_bytes)
    padded = (
        ("\1" * offset + longer).ljust(n_rows, "\0")
        for offset, (longer, _) in zip(band_offsets.tolist(), pairs)
    )
    rows = to_code_points("".join(padded)).reshape(len(pairs), -1)
    columns = to_code_points(
        "".join(shorter.ljust(n_columns, "\0") for _, shorter in pairs)
    ).reshape(len(pairs), -1)
    letter_ids, n_letters = _build_alphabet(rows, int(columns.max(initial=0)))
    if len(pairs) > 1 and rows.size // 8 * n_letters > _POSITION_MASK_BYTES:
        mid = len(pairs) // 2
        return np.append(
            _are_within_distance_banded(pairs[:mid], max_edits[:mid]),
            _are_within_distance_banded(pairs[mid:], max_edits[mid:]),
        )
    mask_windows = _place_windows(letter_ids.take(rows), n_letters, n_bytes)

    # The last byte of each lane stays zero to stop carries. Zero deltas are counted from the final diagonal's bit up.
    active, final_diagonals = np.arange(len(pairs)), band_offsets + distances
    in_lane = np.tile(bit_indices < len(bit_indices) - 8, (len(pairs), 1))
    above_main_diagonal = bit_indices < band_offsets[:, None]
    state = np.packbits(
        [
            in_lane,
            bit_indices == final_diagonals[:, None],
            in_lane ^ above_main_diagonal,
            above_main_diagonal,
        ],
        axis=2,
        bitorder="little",
    )
    for start in range(0, n_columns, _LANE_STRIP_COLUMNS):
        strip = (
            letter_ids.take(columns[active, start : start + _LANE_STRIP_COLUMNS].T)
            + active * n_letters
        )
        strip_masks = mask_windows[
            strip * (n_rows // 8) + np.arange(start, start + len(strip))[:, None] // 8
        ]
        lane_mask, diagonal_mask, v_pos, v_neg = (
            int.from_bytes(vector, "little") for vector in state
        )
        zero_counts = 0
        for column, position_masks in enumerate(strip_masks, start):
            matches = (
                int.from_bytes(position_masks.tobytes(), "little") >> column % 8 | v_neg
            )
            diag_zero = (((matches & v_pos) + v_pos ^ v_pos) | matches) & lane_mask
            zero_counts += diag_zero & diagonal_mask
            h_pos = v_neg | lane_mask ^ (diag_zero | v_pos)
            shifted_diag_zero = diag_zero >> 1 & lane_mask
            v_pos, v_neg = (
                v_pos & diag_zero | lane_mask ^ (shifted_diag_zero | h_pos),
                shifted_diag_zero & h_pos,
            )
        state_bytes = (
            vector.to_bytes(len(active) * n_bytes, "little")
            for vector in (lane_mask, diagonal_mask, v_pos, v_neg, zero_counts)
        )
        state = np.frombuffer(b"".join(state_bytes), np.uint8).reshape(
            -1, len(active), n_bytes
        )
        counters = np.take_along_axis(
            state[-1], final_diagonals[active, None] // 8 + [0, 1], axis=1
        ) @ [1, 256]
        distances[active] += len(strip) - (counters >> final_diagonals[active] % 8)
        within_limit = distances[active] <= max_edits[active]
        active, state = active[within_limit], state[:-1].compress(within_limit, axis=1)
        if not len(active):
            break
    return distances <= max_edits


def _build_alphabet(
    code_points: np.ndarray, max_code_point: int
) -> tuple[np.ndarray, int]:
    """Return a table of dense ids covering at least ``max_code_point``, and the id count. Unseen code points get 0."""
    is_present = np.zeros(max(int(code_points.max()), max_code_point) + 1, bool)
    is_present[code_points] = True
    alphabet = np.flatnonzero(is_present)
    letter_ids = np.zeros(len(is_present), np.int32)
    letter_ids[alphabet] = np.arange(1, len(alphabet) + 1)
    return letter_ids, len(alphabet) + 1


def _place_windows(lines: np.ndarray, n_letters: int, n_bytes: int) -> np.ndarray:
    """Build a position bitmask per line and letter, returned as sliding windows of ``n_bytes`` at every byte offset."""
    line_bytes = lines.shape[1] // 8
    position_masks = np.zeros(len(lines) * n_letters * line_bytes, np.uint8)
    byte_offsets = np.arange(0, len(position_masks), n_letters * line_bytes)[
        :, None
    ] + np.arange(line_bytes)
    for bit in range(8):
        np.add.at(
            position_masks,
            (lines[:, bit::8] * line_bytes + byte_offsets).ravel(),
            np.uint8(1 << bit),
        )
    return np.ndarray(
        len(position_masks) - n_bytes + 1, f"V{n_bytes}", position_masks, strides=(1,)
    )


def _advance(
    rises: int, falls: int, n_rows: int, places: dict[str, int], characters: str
) -> tuple[int, int]:
    """Advance the DP matrix by one column per character, using the bit-parallel algorithm (Myers 1999).

    ``rises`` and ``falls`` are the bit vectors of positive and negative vertical deltas (``v_pos`` and ``v_neg``
    elsewhere in this module). ``places`` maps each character to its position bitmask.
    """
    row_mask = (1 << n_rows) - 1
    for character in characters:
        matches = places.get(character, 0) | falls
        diag_zero = ((matches & rises) + rises ^ rises) | matches
        h_pos = (falls | row_mask ^ (diag_zero | rises)) << 1 | 1
        h_neg = (rises & diag_zero) << 1
        rises = (h_neg | row_mask ^ (diag_zero | h_pos)) & row_mask
        falls = h_pos & diag_zero & row_mask
    return rises, falls


def _pack_bits(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little"), "little")


def _unpack_bits(bits: int, n: int) -> np.ndarray:
    packed = np.frombuffer(bits.to_bytes(n // 8 + 1, "little"), np.uint8)
    return np.unpackbits(packed, count=n, bitorder="little").view(np.int8)


def _positional_ngrams(line: str, length: int) -> np.ndarray:
    """Encode each n-gram as an int64 with its hash in the high 32 bits and its position in the low 32 bits."""
    code_points = to_code_points(line)
    positions = np.arange(max(len(line) - length + 1, 0))
    hashes = np.zeros(len(positions), np.uint32)
    for shift in range(length):
        hashes = (hashes + code_points[shift : shift + len(positions)]) * 0x9E3779B1
    return (hashes >> 2).astype(np.int64) << 32 | positions


def _is_within_word_diff_bound(
    left: list[str], right: list[str], max_edits: int
) -> bool:
    """Return whether replacing the unmatched words of a greedy word alignment takes at most ``max_edits`` edits."""
    cost = i = j = 0
    n_left, n_right = len(left), len(right)
    while i < n_left and j < n_right and cost <= max_edits:
        if left[i] == right[j]:
            i, j = i + 1, j + 1
        elif left[i + 1 : i + 3] == right[j + 1 : j + 3]:
            cost += max(len(left[i]), len(right[j])) + 1
            i, j = i + 3, j + 3
        else:
            next_i, next_j = _find_next_common_bigram(left, right, i, j)
            cost += max(
                _length_with_spaces(left[i:next_i]),
                _length_with_spaces(right[j:next_j]),
            )
            i, j = next_i, next_j
    return (
        cost + _length_with_spaces(left[i:]) + _length_with_spaces(right[j:])
        <= max_edits
    )


def _find_next_common_bigram(
    left: list[str], right: list[str], start_i: int, start_j: int
) -> tuple[int, int]:
    """Return the indices of the nearest bigram common to both word lists, or their end indices if there is none."""
    left_seen, right_seen = {}, {}
    for i, j in zip(count(start_i), count(start_j)):
        left_bigram = tuple(left[i : i + 2])
        right_bigram = tuple(right[j : j + 2])
        left_seen.setdefault(left_bigram, i)
        right_seen.setdefault(right_bigram, j)
        if left_bigram in right_seen or right_bigram in left_seen:
            common_bigram = left_bigram if left_bigram in right_seen else right_bigram
            return left_seen[common_bigram], right_seen[common_bigram]


def _length_with_spaces(words: list[str]) -> int:
    return sum(map(len, words)) + len(words)
