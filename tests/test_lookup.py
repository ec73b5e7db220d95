from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from halfstar.operators.lookup import (
    Lookup,
    get_broadcast_threshold,
    join_lookups,
    salted_many_to_many_join,
)
from halfstar.runtime import materialize, create_small_dataframe, stash
from tests.support import NAN, assert_rows_equal, get_query_plan, session_settings

FACT_ROWS = [(1, "a"), (1, "b"), (None, "c"), (0, "d"), (3, "e")]


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        (
            "left",
            [
                (1, "a", 10),
                (1, "b", 10),
                (None, "c", 20),
                (0, "d", None),
                (3, "e", None),
            ],
        ),
        ("inner", [(1, "a", 10), (1, "b", 10), (None, "c", 20)]),
        ("left_semi", FACT_ROWS[:3]),
        ("left_anti", FACT_ROWS[3:]),
    ],
)
def test_join_is_null_safe_across_int_and_bigint_keys(
    spark, either_join, how, expected
):
    lookup = Lookup(
        create_small_dataframe(
            spark, [(1, 10), (None, 20), (9, 30)], "k bigint, v int"
        ),
        "k",
    )
    assert_rows_equal(
        lookup.join(
            create_small_dataframe(spark, FACT_ROWS, "k int, name string"), how
        ),
        expected,
    )


def test_floating_point_join_keys_match_by_value(spark, either_join):
    facts_df = create_small_dataframe(spark, [[NAN], [-0.0], [None]] * 20, "k double")
    lookup = Lookup(create_small_dataframe(spark, [[NAN], [0.0]], "k double"), "k")
    assert_rows_equal(lookup.join(facts_df, "left_anti"), [(None,)] * 20)


def test_chained_lookup_can_join_on_column_from_earlier_lookup(spark, either_join):
    age_lookup = Lookup(create_small_dataframe(spark, [(1, 5)], "k int, age int"), "k")
    label_lookup = Lookup(
        create_small_dataframe(
            spark, [(5, "five"), (None, "none")], "age int, label string"
        ),
        "age",
    )
    assert_rows_equal(
        join_lookups(
            create_small_dataframe(spark, [[1], [2]], "k int"),
            [age_lookup, label_lookup],
        ),
        [(1, 5, "five"), (2, None, "none")],
    )


def test_broadcast_decision_uses_in_memory_size_not_file_size(spark):
    compressible_df = stash(
        spark.range(2000).select(
            F.col("id").alias("k"), F.repeat(F.lit("x"), 10_000).alias("title")
        )
    )
    facts_df = spark.range(10**6).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in get_query_plan(
        Lookup(compressible_df.select("k"), "k").join(facts_df, "inner")
    )
    assert "Broadcast" not in get_query_plan(
        Lookup(compressible_df, "k").join(facts_df)
    )


@pytest.mark.parametrize(
    ("n_keys", "join"), [(10**6, "ShuffledHashJoin"), (10**7, "SortMergeJoin")]
)
def test_uses_sort_merge_join_only_when_lookup_partition_is_too_large_to_hash(
    spark, n_keys, join
):
    assert join in get_query_plan(
        Lookup(spark.range(n_keys), "id").join(spark.range(10**6))
    )


def test_small_fact_table_prefilters_large_lookup_before_shuffle(spark):
    lookup = Lookup(
        spark.range(10**6).selectExpr("nullif(id, 0) AS k", "id * 2 AS v"), "k"
    )
    joined_df = lookup.join(
        create_small_dataframe(spark, FACT_ROWS, "k int, name string")
    )
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(
        joined_df
    ) and "SortMergeJoin LeftOuter" in get_query_plan(joined_df)
    assert_rows_equal(
        joined_df,
        [(1, "a", 2), (1, "b", 2), (None, "c", 0), (0, "d", None), (3, "e", 6)],
    )


@pytest.mark.parametrize(
    ("n_splits", "others"), [(30, []), (1, ["id"])], ids=["identical rows", "one split"]
)
def test_skewed_key_is_spread_across_partitions(spark, no_broadcasts, n_splits, others):
    facts_df = spark.range(0, 90_000, numPartitions=n_splits).selectExpr(
        "IF(id % 3 = 0, 7, id) AS k", *others
    )
    lookup = Lookup(spark.range(90_000).selectExpr("id AS k", "id * 2 AS v"), "k")
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = materialize(lookup.join(facts_df))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert joined_df.filter("v = k * 2").count() == sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 90_000 / 10


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("10485760b", 10 << 20), ("64MB", 64 << 20), ("1g", 1 << 30)],
)
def test_broadcast_threshold_is_read_from_session_config(spark, setting, limit):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == limit


def test_salted_join_matches_plain_join_when_both_sides_are_skewed(spark):
    left_df = spark.range(60).selectExpr("id AS a", "IF(id < 40, 0, id % 3 + 1) AS k")
    right_df = spark.range(50).selectExpr(
        "id AS b", "IF(id < 25, 0, IF(id < 48, 1, id - 46)) AS k"
    )
    assert_rows_equal(
        salted_many_to_many_join(left_df, right_df, ["k"], "a", "b", piece_rows=8),
        left_df.join(right_df, "k"),
    )
