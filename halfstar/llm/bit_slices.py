"""Bit-sliced Hamming distance search that compares a fingerprint with 64 others at a time.

Fingerprints are transposed into bit planes: plane p holds bit p of every fingerprint, packed 64 to a machine word.
Distance counters use the same layout, with one word per counter bit, so a few bitwise operations add two planes to 64
distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from halfstar.llm.arrays import slice_by_size, ragged_range

LANES = 64
BLOCKS_PER_STEP = 1 << 14
PLANES_BETWEEN_CHECKS = 8

_LOW_LANE_MASKS = np.array([(1 << n) - 1 for n in range(LANES + 1)], np.uint64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so that bit ``lane`` of ``planes[p, block]`` is bit ``p`` of fingerprint ``64 * block + lane``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    octets = np.ascontiguousarray(padded.view(np.uint8).reshape(-1, 8).T)
    return np.stack(
        [
            np.packbits(octets[p // 8] >> p % 8 & 1, bitorder="little").view(np.uint64)
            for p in range(64)
        ]
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of all (i, j) with ``starts[i] <= j < ends[i]`` and Hamming distance at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    n_blocks = np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    for probe_slice in slice_by_size(n_blocks, BLOCKS_PER_STEP):
        probe_offsets, block_offsets = ragged_range(n_blocks[probe_slice])
        probes = probe_slice.start + probe_offsets
        blocks = starts[probes] // LANES + block_offsets
        start_mask, end_mask = (
            _LOW_LANE_MASKS.take(bound[probes] - LANES * blocks, mode="clip")
            for bound in (starts, ends)
        )
        matches, lane_masks = _find_lanes_within_radius(
            radius, fingerprints[probes], planes, blocks, end_mask & ~start_mask
        )
        rows, lanes = np.nonzero(
            np.unpackbits(lane_masks.view(np.uint8), bitorder="little").reshape(
                -1, LANES
            )
        )
        yield probes[matches][rows], LANES * blocks[matches][rows] + lanes


def _find_lanes_within_radius(
    radius: int,
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the masked lanes of its block. Return the matching probe indices and their lane masks."""
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    n_bits = max(radius.bit_length(), 1)
    bias = (1 << n_bits) - 1 - radius
    counter_bits = [
        np.full(len(probes), _LOW_LANE_MASKS[LANES * (bias >> bit & 1)])
        for bit in range(n_bits)
    ]
    candidates = np.arange(len(probes))
    for plane in range(0, 64, 2):
        low_diff, high_diff = (
            planes[p][blocks] ^ -(probes >> p & 1) for p in (plane, plane + 1)
        )
        counter_bits[0], carry = _carry_save_add(counter_bits[0], low_diff, high_diff)
        for bit in range(1, n_bits):
            counter_bits[bit], carry = (
                counter_bits[bit] ^ carry,
                counter_bits[bit] & carry,
            )
        lane_masks = lane_masks & ~carry
        if (plane + 2) % PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            candidates, probes, blocks, lane_masks, *counter_bits = (
                x[active]
                for x in (candidates, probes, blocks, lane_masks, *counter_bits)
            )
            if not len(active):
                break
    return candidates, lane_masks


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in each lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, a & b | partial_sum & c
