"""Exact stratified sampling that selects the rows with the lowest hash digests, without ranking them.

A window partitioned by a few strata would sort the whole table in a few tasks. Instead, each stratum's threshold
digest is found by counting digest prefixes. The sample is then defined by a predicate that needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST_DIGITS = 32
PREFIX_DIGITS = 3
# Each pass counts at most 16 ** DIGITS_PER_PASS prefixes per stratum.
DIGITS_PER_PASS = 5
# The first pass searches within this many standard deviations of the expected threshold.
SEARCH_STD_DEVS = 5


@dataclass(frozen=True)
class HashSampler:
    """A deterministic sampler that orders rows by the hexadecimal MD5 of 'seed:id'.

    Hashing dominates the cost of a pass. If a table is read many times, the digest's leading digits can be stored in
    the column named by ``stored_head``, so that only the few rows near a threshold are rehashed.
    """

    id_column: str
    seed: int
    stored_head: str | None = None

    def store_head(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.stored_head,
            F.expr(f"smallint(conv(left({self._digest}, {PREFIX_DIGITS}), 16, 10))"),
        )

    def winners(
        self,
        df: DataFrame,
        stratum: Column,
        sizes: Sequence[int],
        quotas: Sequence[int],
    ) -> Column:
        """Return a predicate matching the ``quotas[s]`` rows with the lowest digests in each stratum ``s``.

        ``sizes[s]`` is the stratum's row count. Ids must be unique.
        """
        searches = {
            index: _ThresholdSearch.around(quota, sizes[index])
            for index, quota in enumerate(quotas)
            if quota
        }
        prefixes = self._find_cutoffs(df.withColumn("_stratum", stratum), searches)
        cutoffs = [
            prefixes[index].ljust(DIGEST_DIGITS, "f") if index in prefixes else ""
            for index in range(len(sizes))
        ]
        is_sampled = F.coalesce(
            F.expr(self._digest) <= F.get(F.lit(cutoffs), stratum), F.lit(False)
        )
        if not (self.stored_head and prefixes):
            return is_sampled
        prefix_col = F.col(self.stored_head)
        bounds = [_head(cutoff) for cutoff, size in zip(cutoffs, sizes) if size]
        return (prefix_col <= max(bounds)) & (
            (prefix_col < min(bounds)) & stratum.isNotNull() | is_sampled
        )

    @property
    def _digest(self) -> str:
        return f"md5(concat('{self.seed}:', string(`{self.id_column}`)))"

    def _count_prefixes(
        self, df: DataFrame, searches: dict[int, _ThresholdSearch]
    ) -> pa.Table:
        """Count rows per stratum and prefix in the search range.

        Digests below the range count toward its first prefix; digests above it are excluded.
        """
        max_digest = max(
            search.last.ljust(DIGEST_DIGITS, "f") for search in searches.values()
        )
        predicate = f"{self._digest} <= '{max_digest}'"
        digest = self._digest
        if self.stored_head:
            min_prefix = min(_head(search.first) for search in searches.values())
            predicate = f"{self.stored_head} <= {_head(max_digest)}"
            digest = f"IF({self.stored_head} < {min_prefix}, '', {self._digest})"
        cases = " ".join(
            f"WHEN {index} THEN {search.prefix_sql}"
            for index, search in searches.items()
        )
        candidates = df.filter(predicate).selectExpr("_stratum", f"{digest} AS digest")
        counts = candidates.groupBy(
            "_stratum", F.expr(f"CASE _stratum {cases} END AS prefix")
        ).count()
        return counts.toArrow().drop_null().sort_by("prefix")

    def _find_cutoffs(
        self, df: DataFrame, searches: dict[int, _ThresholdSearch]
    ) -> dict[int, str]:
        """Find a threshold prefix for each stratum with exactly ``quota`` digests at or below it."""
        cutoffs = {}
        while searches:
            counts = self._count_prefixes(df, searches)
            pending = {}
            for index, search in searches.items():
                prefix, cumulative_count = search.locate(
                    counts.filter(pc.field("_stratum") == index)
                )
                if cumulative_count == search.quota or len(prefix) == DIGEST_DIGITS:
                    cutoffs[index] = prefix
                else:
                    pending[index] = search.inside(prefix)
            searches = pending
        return cutoffs


@dataclass(frozen=True)
class _ThresholdSearch:
    """A search for the ``quota``-th lowest digest among the equal-length prefixes from ``first`` to ``last``."""

    quota: int
    first: str
    last: str
    is_guess: bool = False

    @classmethod
    def around(cls, quota: int, size: int) -> _ThresholdSearch:
        """Estimate the initial search range.

        Digests are uniformly distributed, so the threshold is very likely near ``quota / size`` of the hash space.
        """
        margin = SEARCH_STD_DEVS * 0.5 / math.sqrt(size)
        low = max(0.0, quota / size - margin)
        high = min(1.0, quota / size + margin)
        digits = DIGITS_PER_PASS + int(-math.log(high - low, 16))
        first, last = (
            min(int(bound * 16**digits), 16**digits - 1) for bound in (low, high)
        )
        return cls(quota, f"{first:0{digits}x}", f"{last:0{digits}x}", is_guess=True)

    def inside(self, prefix: str) -> _ThresholdSearch:
        digits = min(len(prefix) + DIGITS_PER_PASS, DIGEST_DIGITS)
        return _ThresholdSearch(
            self.quota, prefix.ljust(digits, "0"), prefix.ljust(digits, "f")
        )

    @property
    def prefix_sql(self) -> str:
        prefix = f"left(digest, {len(self.first)})"
        return (
            f"IF({prefix} <= '{self.last}', greatest({prefix}, '{self.first}'), NULL)"
        )

    def locate(self, counts: pa.Table) -> tuple[str, int]:
        """Return the first prefix whose cumulative count reaches the quota, along with that count.

        Returns ``("", 0)`` if the threshold may lie outside the initial estimated range.
        """
        cumulative_counts = np.cumsum(counts["count"].to_numpy())
        position = int(np.searchsorted(cumulative_counts, self.quota))
        if self.is_guess and (
            position == len(cumulative_counts)
            or counts["prefix"][position].as_py() == self.first
        ):
            return "", 0
        return counts["prefix"][position].as_py(), int(cumulative_counts[position])


def _head(prefix: str) -> int:
    return int(prefix.ljust(PREFIX_DIGITS, "0")[:PREFIX_DIGITS], 16)
