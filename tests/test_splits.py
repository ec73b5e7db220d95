from __future__ import annotations

import hashlib
import math
import random
from fractions import Fraction
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.errors import DataCheckError
from halfstar.operators import lottery, splits
from halfstar.operators.quantiles import QUARTILES, exact_quantiles
from halfstar.runtime import create_small_dataframe
from halfstar.sources.tables import read_table
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    get_query_plan,
    get_sample_data_dir,
)

RNG = random.Random(5)
VALUES = {
    "one value": [3.0],
    "two values": [1.0, 2.0],
    "constant": [4.0] * 30,
    "mostly lowest": [1.0] * 20 + [2.0, 5.0],
    "rating scale": [RNG.randint(1, 10) / 2 for _ in range(400)],
    "continuous": [RNG.gauss(0, 1) for _ in range(401)],
    "close together": [1 + RNG.random() * 1e-12 for _ in range(300)]
    + [-1e300, 1e300, 0.0],
}


def digest(seed, row_id):
    return hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest()


@pytest.mark.parametrize("values", VALUES.values(), ids=VALUES)
def test_stratified_split_matches_full_sort_reference(spark, values):
    boundaries = {
        boundary
        for boundary in np.quantile(values, [0.25, 0.5, 0.75])
        if boundary > min(values)
    }
    strata = [sum(1 for boundary in boundaries if boundary < value) for value in values]
    sampled_ids = set()
    for stratum in set(strata):
        stratum_ids = sorted(
            (n for n, row_stratum in enumerate(strata) if row_stratum == stratum),
            key=lambda n: digest(3, n),
        )
        sampled_ids.update(
            stratum_ids[: math.ceil(Fraction(7, 100) * len(stratum_ids))]
        )

    df = create_small_dataframe(
        spark, enumerate([*values, None, NAN, INF]), "rating_id bigint, rating double"
    )
    result = splits.stratified_split(df, fraction=0.07, seed=3).drop("rating")
    assert_rows_equal(
        result,
        [
            (n, stratum, n in sampled_ids)
            for n, stratum in enumerate([*strata, None, None, None])
        ],
    )


def test_bigint_quantiles_are_exact(spark):
    values = sorted(2**62 + RNG.randrange(10**6) for _ in range(1002))
    count, quantiles = exact_quantiles(
        create_small_dataframe(spark, [[v] for v in values], "v bigint"),
        "v",
        [0, *QUARTILES, 1],
    )
    assert count == 1002
    assert [quantiles[n].value for n in (0, 2, 4)] == [
        values[0],
        Fraction(values[500] + values[501], 2),
        values[-1],
    ]


def test_sample_size_uses_decimal_arithmetic(spark):
    df = spark.range(100).selectExpr("id AS rating_id", "3D AS rating")
    assert [
        splits.stratified_split(df, fraction=p).filter("held_out").count()
        for p in (0, 0.07, 1)
    ] == [0, 7, 100]


@pytest.mark.parametrize("stored_head", [None, "head"])
@pytest.mark.parametrize("leading", ["0", "f", ""])
def test_cutoff_search_handles_multiple_passes_and_skewed_hashes(
    spark, monkeypatch, leading, stored_head
):
    monkeypatch.setattr(lottery, "DIGITS_PER_PASS", 1)
    ids = [n for n in range(20_000) if digest(1, n).startswith(leading)]
    sampler = lottery.HashSampler("id", 1, stored_head)
    df = create_small_dataframe(spark, [[n] for n in ids], "id bigint")
    df = sampler.store_head(df) if stored_head else df
    sampled_df = df.filter(
        sampler.winners(df, F.lit(0), [len(ids)], [len(ids) // 2])
    ).select("id")
    assert_rows_equal(
        sampled_df,
        [[n] for n in sorted(ids, key=lambda n: digest(1, n))[: len(ids) // 2]],
    )


def test_stratified_split_does_not_shuffle_after_computing_cutoffs(spark):
    assert "Exchange" not in get_query_plan(
        splits.stratified_split(read_table(spark, get_sample_data_dir(), "ratings"))
    )


def test_split_labels_depend_on_seed_but_not_row_order(spark):
    ratings = read_table(spark, get_sample_data_dir(), "ratings")
    labeled_df = splits.three_way_split(ratings).rows
    assert_rows_equal(
        splits.three_way_split(
            ratings.repartition(5, "ts").sortWithinPartitions("item_id")
        ).rows,
        labeled_df,
    )
    assert (
        not splits.three_way_split(ratings, seed=9).rows.exceptAll(labeled_df).isEmpty()
    )


def test_holdout_reassigns_only_rows_with_keys_missing_from_development(
    spark, either_join
):
    # The key columns have different types but overlapping values. Null user IDs are common, and the only row with a
    # null item ID is in the holdout sample.
    sampled_ids = sorted(range(200), key=lambda n: digest(1, n))[:80]
    keys = [
        (RNG.randrange(90), RNG.choice([None, str(RNG.randrange(90))]))
        for _ in range(200)
    ]
    keys[sampled_ids[0]] = (None, None)
    dev_items, dev_users = map(
        set, zip(*(pair for n, pair in enumerate(keys) if n not in sampled_ids))
    )
    reassigned_ids = {
        n
        for n in sampled_ids
        if keys[n][0] not in dev_items or keys[n][1] not in dev_users
    }
    assert sampled_ids[0] in reassigned_ids and len(reassigned_ids) < len(sampled_ids)

    schema = "rating_id bigint, item_id bigint, user_id string, rating double"
    result = splits.holdout_with_key_coverage(
        create_small_dataframe(spark, [(n, *keys[n], 3.0) for n in range(200)], schema),
        fraction=0.4,
    )
    labels = [
        "validation" if n in sampled_ids and n not in reassigned_ids else "development"
        for n in range(200)
    ]
    assert_rows_equal(
        result,
        [(n, *keys[n], 3.0, 0, labels[n], n in reassigned_ids) for n in range(200)],
    )


def test_split_writes_each_row_once(spark, sample_dir, monkeypatch, either_join):
    monkeypatch.setattr(splits, "stash", mock.Mock(wraps=splits.stash))
    ratings = read_table(spark, sample_dir, "ratings")
    files = splits.three_way_split(ratings).rows.inputFiles()
    assert splits.stash.call_count == 1
    assert_rows_equal(
        spark.read.parquet(*files).select("rating_id"), ratings.select("rating_id")
    )


def test_split_checks_detect_missing_rows_duplicates_and_uncovered_keys(spark):
    df = create_small_dataframe(
        spark,
        [(1, 1, 1, "train"), (2, 1, None, "validation")],
        "rating_id int, item_id int, user_id int, split string",
    )
    splits.check_partition(df, df)
    for invalid_df in (df.filter("rating_id = 1"), df.union(df)):
        with pytest.raises(DataCheckError):
            splits.check_partition(invalid_df, df)
    with pytest.raises(DataCheckError, match="user_id = None"):
        splits.check_covered(df)
