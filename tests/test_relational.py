from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from halfstar.errors import DataCheckError
from halfstar.operators import features, profile, relational
from halfstar.operators.ranking import top_per_group, with_global_rank
from halfstar.runtime import create_small_dataframe
from tests.support import INF, NAN, assert_rows_equal, get_query_plan, session_settings

ROWS = [
    (1, 10, 4.0),
    (1, 10, 4.0),
    (2, 10, NAN),
    (None, 20, 0.0),
    (3, None, None),
    (3, 20, INF),
]
SCHEMA = "user_id bigint, item_id bigint, rating double"


@pytest.fixture
def rows(spark):
    return create_small_dataframe(spark, ROWS, SCHEMA)


def test_conform_schema_renames_by_position_and_nulls_invalid_values(spark):
    raw_df = create_small_dataframe(
        spark, [("7", "3.5"), ("x", "")], "a string, b string"
    )
    conformed_df = relational.conform_schema(raw_df, "item_id bigint, rating double")
    assert conformed_df.dtypes == [("item_id", "bigint"), ("rating", "double")]
    assert_rows_equal(conformed_df, [(7, 3.5), (None, None)])


def test_project_columns_rejects_unknown_names(rows):
    assert relational.project_columns(rows, drop=["item_id"]).columns == [
        "user_id",
        "rating",
    ]
    with pytest.raises(ValueError, match="stars"):
        relational.project_columns(rows, drop=["stars"])


def test_range_filters_exclude_boundary_values(spark):
    values_df = create_small_dataframe(
        spark, [[24], [25], [26], [75], [76], [None]], "v int"
    )
    assert_rows_equal(relational.filter_open_range(values_df, "v", 25, 75), [[26]])
    assert_rows_equal(
        relational.filter_out_of_range(values_df, "v", 25, 75), [[24], [76]]
    )


def test_filter_min_support_applies_per_group_or_per_table(spark):
    stats_df = create_small_dataframe(
        spark, [(1, 5), (2, 1), (3, 3)], "k int, n bigint"
    )
    assert_rows_equal(
        relational.filter_min_support(stats_df, 3, "group"), [(1, 5), (3, 3)]
    )
    assert relational.filter_min_support(stats_df, 3, "table").count() == 3
    assert relational.filter_min_support(stats_df, 4, "table").count() == 0


def test_filter_known_keys_matches_each_key_independently(spark, rows):
    known_df = create_small_dataframe(
        spark, [(1, 20, 1.0), (None, 10, 1.0), (None, 10, 2.0)], SCHEMA
    )
    assert_rows_equal(
        relational.filter_known_keys(rows, known_df, ["user_id", "item_id"]),
        [ROWS[0], ROWS[1], ROWS[3]],
    )


def test_null_safe_anti_join_keeps_duplicates_and_distinguishes_null_from_nan(
    spark, rows
):
    other_df = create_small_dataframe(
        spark, [(2, 10, NAN), (None, 20, 0.0), (3, None, NAN)], SCHEMA
    )
    assert_rows_equal(
        relational.null_safe_anti_join(rows, other_df),
        [ROWS[0], ROWS[1], ROWS[4], ROWS[5]],
    )


def test_union_by_name_ignores_column_order(rows):
    assert_rows_equal(
        relational.union_by_name(rows, rows.select("rating", "item_id", "user_id")),
        ROWS * 2,
    )


def test_group_stats_count_all_rows_and_average_finite_ratings(rows):
    stats_df = relational.attach_group_stats(rows, "item_id").select(
        "item_id", "n", "mean_rating"
    )
    assert_rows_equal(
        stats_df, [(10, 3, 4.0)] * 3 + [(20, 2, 0.0)] * 2 + [(None, 1, None)]
    )


def test_latest_per_key_ranks_null_lowest(spark):
    versions_df = create_small_dataframe(
        spark,
        [(1, None, "z"), (1, 2, "b"), (1, 1, "c"), (2, None, "d")],
        "k int, ts int, v string",
    )
    assert_rows_equal(
        relational.latest_per_key(versions_df, ["k"], ["ts"]),
        [(1, 2, "b"), (2, None, "d")],
    )


def test_check_unique_reports_duplicate_key(spark):
    with pytest.raises(DataCheckError, match="2 rows with k = 5"):
        relational.check_unique(
            create_small_dataframe(spark, [[5], [5], [6]], "k int"), "k", "The table"
        )


def test_table_level_statistics(rows):
    assert_rows_equal(profile.table_shape(rows), [(6, 3)])
    assert_rows_equal(profile.count_where(rows, F.col("rating") == 0), [[1]])
    assert_rows_equal(profile.distinct_counts(rows, ["user_id", "item_id"]), [(4, 3)])
    assert_rows_equal(profile.global_mean(rows), [(3, 8 / 3)])


def test_find_incomplete_rows_reports_missing_columns(rows):
    assert_rows_equal(
        profile.find_incomplete_rows(rows).select("missing_columns"),
        [["rating"], ["user_id"], ["item_id,rating"]],
    )


def test_frequent_keys_are_exact_at_the_threshold(spark):
    keys_df = spark.range(100_000).selectExpr(
        "CASE WHEN id < 200 THEN -1 WHEN id < 399 THEN -2 WHEN id > 999 THEN id END AS k"
    )
    assert_rows_equal(profile.frequent_keys(keys_df, "k", 0.002), [(-1, 200)])


def test_build_catalogue_applies_latest_override_even_for_unlisted_movie(spark):
    movies_df = create_small_dataframe(
        spark,
        [(1, "Beta 3000 (1995)", ""), (2, "2001: Delta (1968)", "")],
        "item_id bigint, title string, genres string",
    )
    overrides_df = create_small_dataframe(
        spark,
        [(2, 1, 1995), (1, 1, 1895), (3, 9, 1950)],
        "override_id bigint, item_id bigint, release_year int",
    )
    catalogue_df = features.build_catalogue(movies_df, overrides_df, as_of_year=2000)
    assert_rows_equal(
        catalogue_df.select(
            "item_id", "title_year", "release_year", "item_age", "listed", "overridden"
        ),
        [
            (1, 3000, 1995, 5, True, True),
            (2, 2001, 2001, -1, True, False),
            (9, None, 1950, 50, False, True),
        ],
    )


def test_global_ranks_are_contiguous_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df, count = with_global_rank(
            spark.range(1000).repartition(5), [F.desc("id")]
        )
    assert ranked_df.rdd.getNumPartitions() > 1
    assert count == ranked_df.filter("rank = 999 - id").count() == 1000


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).withColumn("k", F.col("id") % 2), ["k"], [F.desc("id")], 2
    )
    assert_rows_equal(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert "row_number(), 2, Partial" in get_query_plan(top_df)
