"""Pigeonhole tables for 64-bit fingerprints (Manku, Jain and Das Sarma 2007), as Spark expressions."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import comb

from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate cost of shuffling one fingerprint to a bucket, measured in bit-sliced comparisons.
COMPARISONS_PER_SHUFFLE = 1024


@dataclass(frozen=True)
class BlockTables:
    """Splits a fingerprint into ``radius + key_blocks`` blocks, with one table per combination of ``key_blocks``.

    Fingerprints within Hamming distance ``radius`` match on at least ``key_blocks`` blocks, so they share a bucket in
    at least one table. More key blocks mean more tables but smaller buckets. Spark groups by hash rather than by sort
    order, so each table's key is extracted with a bit mask instead of by permuting its blocks to the front.
    """

    radius: int = 3
    key_blocks: int = 2

    def __post_init__(self) -> None:
        if self.radius < 0 or self.key_blocks < 1 or self.radius + self.key_blocks > 64:
            raise ValueError(f"64 bits cannot be cut as {self}")

    @classmethod
    def cheapest(cls, radius: int, n_fingerprints: int) -> BlockTables:
        """Return the layout with the lowest estimated cost of finding all pairs within ``radius``.

        With a fixed number of tables, bucket size would grow linearly with the corpus and comparisons quadratically.
        """

        def estimate_cost(key_blocks: int) -> float:
            bucket_size = n_fingerprints / 2 ** (
                64 * key_blocks / (radius + key_blocks)
            )
            return comb(radius + key_blocks, radius) * (
                COMPARISONS_PER_SHUFFLE + bucket_size
            )

        min_key_blocks = cls(radius).key_blocks
        return cls(radius, min(range(min_key_blocks, 65 - radius), key=estimate_cost))

    @property
    def blocks(self) -> list[int]:
        """The bit mask of each block."""
        n_blocks = self.radius + self.key_blocks
        return [
            (1 << 64 * (block + 1) // n_blocks) - (1 << 64 * block // n_blocks)
            for block in range(n_blocks)
        ]

    @property
    def masks(self) -> list[int]:
        """The bit mask of each table's key."""
        return [
            sum(block_masks)
            for block_masks in combinations(self.blocks, self.key_blocks)
        ]

    @property
    def key_bits(self) -> int:
        return min(mask.bit_count() for mask in self.masks)

    def buckets(self, fingerprint_col: str) -> Column:
        """Return an array of the fingerprint's bucket keys, one per table."""
        keys = (
            f"xxhash64({table}, {fingerprint_col} & {_long_literal(mask)})"
            for table, mask in enumerate(self.masks)
        )
        return F.expr(f"array({', '.join(keys)})")

    def first_shared(self, left_col: str, right_col: str) -> Column:
        """Return the index of the first table in which two fingerprints share a bucket."""
        cases = (
            f"WHEN ({left_col} ^ {right_col}) & {_long_literal(mask)} = 0 THEN {table}"
            for table, mask in enumerate(self.masks)
        )
        return F.expr(f"CASE {' '.join(cases)} END")


def _long_literal(bits: int) -> str:
    return f"({bits - (bits >> 63 << 64)}L)"


def fingerprint_to_hex(fingerprint_col: str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint_col)), 16, "0")
