"""Jobs that create and validate holdout splits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators import splits
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.relational import filter_finite_rows
from halfstar.plans.inputs import Inputs
from halfstar.runtime import run_concurrently, materialize
from halfstar.sources.published import OutputFolder


def three_way_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Label each rating 'train' (about 72%), 'test' (18%) or 'validation' (10%), stratified by rating.

    Publishes the sets as partitions of the ``split`` table after checking that each row is in exactly one set.
    """
    inputs = Inputs(spark, data_dir)
    table = OutputFolder(spark, output_dir).table("split")
    fingerprint, split = run_concurrently(
        spark,
        [
            lambda: inputs.fingerprint("ratings"),
            lambda: splits.three_way_split(inputs.ratings, seed=seed),
        ],
    )
    check = partial(splits.check_partition, original=inputs.ratings)
    return table.replace(
        split.rows, ["split"], check, inputs=fingerprint, seed=seed
    ).select("rating_id", "split")


def covered_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Hold out 10% for validation, moving rows with an unseen user or movie back to the development set.

    Publishes both sets as partitions of the ``holdout`` table after checking key coverage.
    """
    labelled = splits.holdout_with_key_coverage(
        Inputs(spark, data_dir).ratings, seed=seed
    )
    published = (
        OutputFolder(spark, output_dir)
        .table("holdout")
        .replace(labelled, ["split"], splits.check_covered)
    )
    return published.select("rating_id", "stratum", "split", "returned")


def stratified_split_by_time(
    spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 1
) -> DataFrame:
    """Sample an exact-size holdout, stratified by quartile of the rating timestamp."""
    labelled = splits.stratified_split(
        Inputs(spark, data_dir).ratings, "ts", fraction, seed=seed
    )
    return labelled.select("rating_id", "stratum", "held_out")


def split_balance_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare rating distributions across the three sets and count rows whose movie or user is unseen in training."""
    ratings = filter_finite_rows(Inputs(spark, data_dir, store_dir).split().rows)

    def find_unseen_keys(key: str) -> Lookup:
        flag_col = f"untrained_{key}"
        return Lookup.of(
            ratings.groupBy(key)
            .agg(F.expr(f"every(split != 'train') AS {flag_col}"))
            .filter(flag_col),
            key,
        )

    flagged = join_lookups(
        ratings,
        run_concurrently(
            spark, [partial(find_unseen_keys, key) for key in ("item_id", "user_id")]
        ),
    )
    counts = materialize(
        flagged.groupBy("split", "rating").agg(
            F.count("*").alias("n"),
            F.count("untrained_item_id").alias("n_unseen_items"),
            F.count("untrained_user_id").alias("n_unseen_users"),
        )
    )
    totals = Lookup(counts.groupBy("split").agg(F.sum("n").alias("total")), "split")
    return totals.join(counts).selectExpr(
        "split", "rating", "n", "n / total AS share", "n_unseen_items", "n_unseen_users"
    )
