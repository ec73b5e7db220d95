"""Check that query plans prune columns, push down filters, and avoid needless shuffles and Python UDFs."""

from __future__ import annotations

import re

import pytest

from halfstar.plans import evaluation, maintenance, profiling, screening
from halfstar.plans.inputs import Inputs
from tests.support import get_query_plan


def get_rating_scans(df):
    """Return (pushed filters, columns) for each scan of the ratings table."""
    scans = re.findall(
        r"/ratings\.parquet\]\n(?:PushedFilters: (.*)\n)?ReadSchema: struct<(.*)>",
        get_query_plan(df),
    )
    return [
        (filters, {field.split(":")[0] for field in fields.split(",")})
        for filters, fields in scans
    ]


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (profiling.active_user_means, {"user_id", "rating"}),
        (profiling.item_rating_stats, {"user_id", "item_id", "rating"}),
        (profiling.approx_distinct_by_year, {"user_id", "item_id", "ts"}),
        (screening.item_rating_drift, {"item_id", "rating", "ts"}),
    ],
)
def test_profiling_job_scans_ratings_once_with_column_pruning(
    spark, sample_dir, job, columns
):
    assert [
        scanned_columns
        for _, scanned_columns in get_rating_scans(job(spark, sample_dir))
    ] == [columns]


def test_finite_rating_filter_is_pushed_down(spark, sample_dir):
    ((filters, _),) = get_rating_scans(profiling.active_user_means(spark, sample_dir))
    assert "LessThan(rating,Infinity)" in filters


def test_scoring_with_small_model_does_not_shuffle_ratings(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    assert "hashpartitioning" not in get_query_plan(
        inputs.model().predict(inputs.ratings)
    )


def test_train_test_validation_splits_need_no_exchange(spark, sample_dir):
    split = Inputs(spark, sample_dir).split()
    assert not any(
        "Exchange" in get_query_plan(df)
        for df in (split.train, split.test, split.validation)
    )


@pytest.mark.parametrize(
    "job",
    [
        profiling.incomplete_ratings,
        profiling.rating_integrity_report,
        profiling.activity_histograms,
        maintenance.feed_rows_not_in_history,
        evaluation.error_by_support,
    ],
)
def test_null_safe_joins_are_planned_as_equi_joins_without_python_udfs(
    spark, sample_dir, either_join, job
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InArrow",
        get_query_plan(job(spark, sample_dir)),
    )
