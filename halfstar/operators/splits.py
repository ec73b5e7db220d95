"""Exact, reproducible, stratified holdout splits.

Sampling selects the ``ceil(fraction * n)`` rows with the lowest MD5 of 'seed:id' from each quartile stratum, so the
result does not depend on row order, partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.errors import DataCheckError
from halfstar.functions.values import is_finite
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.lottery import HashSampler
from halfstar.operators.quantiles import QUARTILES, exact_quantiles
from halfstar.operators.relational import content_fingerprint
from halfstar.runtime import run_concurrently, stash


@dataclass(frozen=True)
class Split:
    """A train/test/validation split. ``rows`` holds all rows with a ``split`` label; the other fields are subsets.

    ``development`` is the union of train and test: all data that may be used before the final validation.
    """

    rows: DataFrame
    train: DataFrame
    test: DataFrame
    development: DataFrame
    validation: DataFrame

    @classmethod
    def from_labels(cls, rows: DataFrame) -> Split:
        label_groups = (["train"], ["test"], ["train", "test"], ["validation"])
        return cls(
            rows,
            *(
                rows.filter(F.col("split").isin(labels)).drop("split")
                for labels in label_groups
            ),
        )


def stratified_split(
    df: DataFrame,
    target: str = "rating",
    fraction: float = 0.2,
    id_column: str = "rating_id",
    seed: int = 1,
) -> DataFrame:
    """Add ``stratum`` and ``held_out`` columns. Rows without a finite target have no stratum and are never held out."""
    stratum, is_sampled = _stratified_sample_exprs(
        df, target, fraction, HashSampler(id_column, seed)
    )
    return df.withColumns({"stratum": stratum, "held_out": is_sampled})


def holdout_with_key_coverage(
    df: DataFrame,
    target: str = "rating",
    fraction: float = 0.1,
    keys: Sequence[str] = ("item_id", "user_id"),
    id_column: str = "rating_id",
    seed: int = 1,
) -> DataFrame:
    """Add ``stratum``, ``split`` ('development' or 'validation') and ``returned`` columns.

    A held-out row is moved back to the development set if one of its keys occurs only in the holdout, since no model
    could score it (cold start). Those few keys are found first, so each row is written once, with its final label, to
    a single scratch table. Reusing the result does not recompute the split.
    """
    split_df = stratified_split(df, target, fraction, id_column, seed)
    uncovered_lookups = _keys_only_in_holdout(split_df, keys)
    if all(lookup.is_small for lookup in uncovered_lookups):
        flagged_df = join_lookups(split_df, uncovered_lookups)
    else:
        # Only held-out rows can match, so avoid shuffling the rest.
        holdout_df = join_lookups(
            split_df.filter("held_out"), uncovered_lookups, keys_of=df
        )
        flagged_df = holdout_df.unionByName(
            split_df.filter("NOT held_out"), allowMissingColumns=True
        )
    is_uncovered = F.coalesce(*map(_uncovered_column_name, keys), F.lit(False))
    in_validation = (F.col("held_out") & ~is_uncovered).alias("held_out")
    labelled_df = stash(
        flagged_df.select(
            *df.columns, "stratum", in_validation, is_uncovered.alias("returned")
        )
    )
    split_label = F.expr("IF(held_out, 'validation', 'development') AS split")
    return labelled_df.select(*df.columns, "stratum", split_label, "returned")


def three_way_split(
    df: DataFrame,
    id_column: str = "rating_id",
    validation_fraction: float = 0.1,
    test_fraction: float = 0.2,
    seed: int = 1,
) -> Split:
    """Hold out a validation set with key coverage, then split the rest into train and test using ``seed + 1``."""
    sampler = HashSampler(id_column, seed + 1, stored_head="_head")
    labelled_df = holdout_with_key_coverage(
        sampler.store_head(df),
        fraction=validation_fraction,
        id_column=id_column,
        seed=seed,
    )
    development_df, validation_df = (
        labelled_df.filter(F.col("split") == name)
        for name in ("development", "validation")
    )
    _, in_test = _stratified_sample_exprs(
        development_df, "rating", test_fraction, sampler
    )
    label = (
        F.when(F.col("split") == "validation", "validation")
        .when(in_test, "test")
        .otherwise("train")
    )
    # Filter on the sampling predicate rather than the derived label to allow predicate pushdown.
    subsets = (
        development_df.filter(~in_test),
        development_df.filter(in_test),
        development_df,
        validation_df,
    )
    return Split(
        labelled_df.select(*df.columns, label.alias("split")),
        *(subset.select(*df.columns) for subset in subsets),
    )


def check_covered(
    rows: DataFrame, keys: Sequence[str] = ("item_id", "user_id")
) -> None:
    """Raise :class:`DataCheckError` if a key occurs only in the validation set."""
    for key in keys:
        coverage_df = rows.groupBy(key).agg(
            F.expr("every(split = 'validation') AS uncovered")
        )
        if uncovered_row := coverage_df.filter("uncovered").first():
            raise DataCheckError(
                f"{key} = {uncovered_row[key]} occurs only in the validation set"
            )


def check_partition(
    rows: DataFrame, original: DataFrame, id_column: str = "rating_id"
) -> None:
    """Raise :class:`DataCheckError` unless the splits contain exactly the original ids, including duplicates."""
    tasks = [
        partial(content_fingerprint, df.select(id_column)) for df in (original, rows)
    ]
    original_fingerprint, split_fingerprint = run_concurrently(rows.sparkSession, tasks)
    if original_fingerprint != split_fingerprint:
        raise DataCheckError(
            f"The sets do not partition the input: {original.count()} rows became {rows.count()}"
        )


def _keys_only_in_holdout(split_df: DataFrame, keys: Sequence[str]) -> list[Lookup]:
    """Return one lookup per key column with the values found only in ``held_out`` rows, using a single scan."""
    flag_columns = {key: _uncovered_column_name(key) for key in keys}
    coverage_df = split_df.groupingSets([[key] for key in keys], *keys).agg(
        F.every("held_out").alias("held_out"),
        *((F.grouping(key) == 0).alias(flag) for key, flag in flag_columns.items()),
    )
    uncovered = Lookup.of(coverage_df.filter("held_out").drop("held_out"), *keys)
    return [
        Lookup(uncovered.table.filter(flag).select(key, flag), key).sized(
            uncovered.size
        )
        for key, flag in flag_columns.items()
    ]


def _uncovered_column_name(key: str) -> str:
    return f"_uncovered_{key}"


def _stratified_sample_exprs(
    df: DataFrame, target: str, fraction: float, sampler: HashSampler
) -> tuple[Column, Column]:
    """Return column expressions for a row's stratum and whether it is sampled."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The fraction to hold out must lie from 0 to 1, not {fraction}"
        )
    stratum, stratum_sizes = _quartile_strata(df, target)
    # Use the exact decimal value, since 100 * 0.07 exceeds 7 in floating point.
    sample_sizes = [math.ceil(Fraction(str(fraction)) * size) for size in stratum_sizes]
    return stratum, sampler.winners(df, stratum, stratum_sizes, sample_sizes)


def _quartile_strata(df: DataFrame, target: str) -> tuple[Column, list[int]]:
    """Return the stratum expression (the number of cut points below the target) and the row count per stratum."""
    total, quantiles = exact_quantiles(df, target, [0, *QUARTILES])
    cut_points = list(
        {cut.value: cut for cut in quantiles if cut.value > quantiles[0].value}.values()
    )
    offsets = [0, *(cut.n_up_to for cut in cut_points), total]
    stratum = sum(
        ((F.col(target) > cut.floor).cast("int") for cut in cut_points), F.lit(0)
    )
    return F.when(is_finite(target), stratum), [
        end - start for start, end in zip(offsets, offsets[1:])
    ]
