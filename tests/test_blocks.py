"""Test that fits on tables too large to broadcast avoid reshuffling the ratings and match the broadcast results."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from halfstar.models import bias, factors, grid, joint, segments, tuning
from halfstar.operators import blocks
from halfstar.operators.blocks import Blocks, joining_in_place
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.runtime import stash
from tests.support import assert_rows_equal, get_query_plan, session_settings

# Only the age table fits under the broadcast threshold. AQE coalescing is disabled to keep partitions separate.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 1000)


@pytest.fixture(scope="module")
def ratings(spark):
    """Return skewed ratings with nullable user and item IDs, where one user has a third of the rows."""
    user_expr = "IF(id % 3 = 0, 7, nullif(id % 200, 1)) AS user_id"
    item_expr = "nullif(pmod(xxhash64(id), 150), 0) AS item_id"
    rating_expr = "pmod(hash(id), 10) / 2 AS rating"
    return stash(
        spark.range(0, 4000, numPartitions=2).selectExpr(
            "id AS rating_id", user_expr, item_expr, rating_expr
        )
    )


@pytest.fixture(scope="module")
def ages(spark):
    return spark.range(0, 140, numPartitions=1).selectExpr(
        "id AS item_id", "int(id % 3) AS item_age"
    )


def avg_tasks_per_key(df, key):
    """Return the mean number of partitions per key, i.e. how many partial aggregates each key would shuffle."""
    key_partitions = df.select(key, F.spark_partition_id()).collect()
    return len(set(key_partitions)) / len({row[0] for row in key_partitions})


@pytest.mark.parametrize("hashed_bytes", [0, 1 << 20])
def test_block_join_shuffles_only_lookups_and_splits_hot_key_across_blocks(
    spark, ratings, monkeypatch, hashed_bytes
):
    monkeypatch.setattr(blocks, "HASHED_BYTES_PER_BLOCK", hashed_bytes)
    lookups = [
        Lookup.of(ratings.groupBy(key).count().toDF(key, f"n_{key}"), key)
        for key in ("item_id", "user_id")
    ]
    expected = join_lookups(ratings.drop("rating_id"), lookups).collect()
    with session_settings(spark, LARGE_TABLE_CONF), joining_in_place(spark):
        joined_df = Blocks(ratings, "user_id", "item_id", "rating").join(*lookups)
        assert get_query_plan(joined_df).count("hashpartitioning(_block") == len(
            lookups
        )
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert_rows_equal([row[:-1] for row in rows], expected)
    assert len({row.task for row in rows if row.user_id == 7}) == 4
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"
    assert not spark.catalog.listTables(pattern="halfstar_*")


def test_cross_validation_aggregates_each_user_in_one_task(
    spark, ratings, ages, monkeypatch
):
    expected = tuning.cross_validate_penalty(ratings, ages, [0, 3], 2).collect()
    tasks_per_key = []
    original_fit_users = grid._GridPass._fit_users

    def fit_users_spy(self, df, means):
        tasks_per_key.append(avg_tasks_per_key(df, "user_id"))
        return original_fit_users(self, df, means)

    monkeypatch.setattr(grid._GridPass, "_fit_users", fit_users_spy)
    with session_settings(spark, LARGE_TABLE_CONF):
        assert_rows_equal(
            tuning.cross_validate_penalty(ratings, ages, [0, 3], 2), expected
        )
    assert max(tasks_per_key) < 1.1


def test_normal_equations_are_aggregated_in_one_task_per_key(
    spark, ratings, monkeypatch
):
    expected = (
        factors.fit_factor_model(ratings, 2, iterations=2).predict(ratings).collect()
    )
    tasks_per_key = []
    original_least_squares = factors._least_squares

    def least_squares_spy(df, key, *args):
        tasks_per_key.append(avg_tasks_per_key(df, key))
        return original_least_squares(df, key, *args)

    monkeypatch.setattr(factors, "_least_squares", least_squares_spy)
    with session_settings(spark, LARGE_TABLE_CONF):
        model = factors.fit_factor_model(ratings, 2, iterations=2)
    assert_rows_equal(model.predict(ratings), expected)
    assert len(tasks_per_key) == 4 and max(tasks_per_key) < 1.1


def test_genre_lifts_do_not_shuffle_ratings_per_lookup(spark, ratings, ages):
    model = factors.fit_factor_model(ratings, 2, iterations=1)
    user_segments = model.users.selectExpr("user_id", "int(user_id % 2) AS segment")
    movies = ages.selectExpr(
        "item_id", "IF(item_age = 0, 'Drama', 'Drama|War') AS genres"
    )
    expected = segments.compute_genre_lifts(
        model, user_segments, ratings, movies
    ).collect()
    with session_settings(spark, LARGE_TABLE_CONF), mock.patch.object(
        Lookup, "_salted", side_effect=AssertionError
    ):
        assert_rows_equal(
            segments.compute_genre_lifts(model, user_segments, ratings, movies),
            expected,
        )
    assert len(expected) == 4


def test_sequential_fit_does_not_shuffle_ratings_per_effect(spark, ratings, ages):
    expected = bias.fit_bias_model(ratings, ages).terms().collect()
    with session_settings(spark, LARGE_TABLE_CONF), mock.patch.object(
        Lookup, "_salted", side_effect=AssertionError
    ):
        assert_rows_equal(bias.fit_bias_model(ratings, ages).terms(), expected)


def test_joint_fit_does_not_shuffle_user_item_pairs_per_sweep(spark, ratings, ages):
    expected = joint.fit_jointly(ratings, ages, tolerance=0.2).model.terms().collect()
    with session_settings(spark, LARGE_TABLE_CONF), mock.patch.object(
        Lookup, "_salted", side_effect=AssertionError
    ):
        fit = joint.fit_jointly(ratings, ages, tolerance=0.2)
    assert fit.sweeps > 1
    assert_rows_equal(fit.model.terms(), expected)


def test_fit_shuffles_ratings_as_packed_batches_instead_of_rows(spark, ratings, ages):
    expected = bias.fit_bias_model(ratings, ages).terms().collect()
    with session_settings(spark, LARGE_TABLE_CONF):
        with mock.patch.object(
            blocks, "stash_in_buckets", wraps=blocks.stash_in_buckets
        ) as stash_spy:
            assert_rows_equal(bias.fit_bias_model(ratings, ages).terms(), expected)
    stash_spy.assert_called_once()
    (exchange_input,) = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(stash_spy.call_args.args[0])
    )
    assert re.findall(r"(\w+)#", exchange_input) == ["_block", "parcel"]
