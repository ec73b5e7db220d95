"""A size-bounded Bloom filter, built with Spark and probed in tasks to drop non-matching rows before a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_PER_HASH = 8
# 16 MB. A fuller filter has a higher false positive rate, but never produces false negatives.
MAX_WORDS = 1 << 21

# The low bits of a hash select a word, and the six bits at each of these shifts select a bit within that word.
_BIT_SHIFTS = (24, 30, 36, 42)


def build_bloom_filter(df: DataFrame, hash_col: str) -> np.ndarray:
    """Build a Bloom filter from a column of uniformly distributed 64-bit hashes."""
    words = np.zeros(
        min(1 << (WORDS_PER_HASH * df.count()).bit_length(), MAX_WORDS), np.int64
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(`{hash_col}`, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    nonzero_words = (
        df.groupBy(F.expr(f"`{hash_col}` & {len(words) - 1}"))
        .agg(F.expr(f"bit_or({mask_sql})"))
        .toArrow()
    )
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return words.view(np.uint64)


def may_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is false for hashes that are definitely not in the filter."""
    probed_words = words[(hashes & len(words) - 1).view(np.int64)]
    is_candidate = probed_words != 0
    candidates = np.flatnonzero(is_candidate)
    probed_words, hashes = probed_words[candidates], hashes[candidates]
    is_candidate[candidates] = np.all(
        [probed_words >> (hashes >> shift & 63) & 1 for shift in _BIT_SHIFTS], axis=0
    )
    return is_candidate
