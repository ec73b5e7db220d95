"""Test that item effects too large to broadcast are shuffled to the rating blocks once, in packed batches."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from halfstar.models.bias import fit_bias_model
from halfstar.operators import blocks
from halfstar.operators.blocks import Blocks
from halfstar.operators.features import add_rating_year
from tests.shuffles import make_dense_history
from tests.support import assert_rows_equal, get_query_plan, session_settings


@contextmanager
def in_blocks_of(spark: SparkSession, n_rows: int) -> Iterator[mock.Mock]:
    """Set the block size to ``n_rows``, lower the broadcast threshold and yield a spy on the row-level block join."""
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}),
        mock.patch.object(blocks, "BLOCK_ROWS", n_rows),
        mock.patch.object(
            Blocks, "_join_by_block", autospec=True, side_effect=Blocks._join_by_block
        ) as row_join_spy,
    ):
        yield row_join_spy


@pytest.mark.parametrize(
    ("hot_user", "keys"),
    [
        ("7", ("item_id", "user_id", "item_age", "year_rated")),
        ("NULL", ("item_id", "user_id")),
    ],
)
def test_hot_user_spanning_multiple_blocks_gets_one_effect(spark, hot_user, keys):
    ratings, ages = make_dense_history(spark)
    user_expr = f"IF(rating_id % 5 < 2, {hot_user}, user_id) AS user_id"
    ratings = add_rating_year(ratings).selectExpr(
        "rating_id", user_expr, "item_id", "year_rated", "rating"
    )
    expected = fit_bias_model(ratings, ages, keys).terms().collect()
    with in_blocks_of(spark, 1000) as row_join_spy:
        assert_rows_equal(fit_bias_model(ratings, ages, keys).terms(), expected)
    assert row_join_spy.call_count == 0


@pytest.mark.parametrize(("key", "kind"), [("item_id", "int"), ("user_id", "double")])
def test_effects_are_independent_of_key_data_type(spark, key, kind):
    ratings, ages = make_dense_history(spark)
    expected = fit_bias_model(ratings, ages).effects["item_age"].table.collect()
    with in_blocks_of(spark, 2000):
        model = fit_bias_model(ratings.withColumn(key, ratings[key].cast(kind)), ages)
    assert_rows_equal(model.effects["item_age"].table, expected)


@pytest.mark.parametrize(("rated", "listed"), [(150, 140), (2, 140), (150, 2)])
def test_map_joined_shuffles_only_packed_batches_and_one_copy_of_lookup_table(
    spark, rated, listed
):
    ratings, ages = make_dense_history(spark)
    ratings = ratings.withColumn("item_id", ratings.item_id % rated)
    ages = ages.filter(ages.item_id < listed)
    columns = ["item_id", "user_id", "item_age"]
    schema = "item_id bigint, user_id bigint, item_age int"
    with in_blocks_of(spark, 1000):
        joined_df = Blocks(ratings, "user_id", "item_id").map_joined(
            ages, "item_id", lambda t: t.select(columns), schema
        )
    shuffled_columns = [
        re.findall(r"(\w+)#", exchange_input)
        for exchange_input in re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(joined_df)
        )
    ]
    assert sorted(shuffled_columns) == [
        ["_block", "parcel"],
        ["_home", "parcel"],
        ["item_id", "item_age", "_home"],
    ]
    assert_rows_equal(joined_df, ratings.join(ages, "item_id", "left").select(columns))
