"""Test that the recurring update matches a full rebuild regardless of interruptions and reruns."""

from __future__ import annotations

import pytest

from halfstar.plans.updates import deliveries_to_predictions
from tests.support import (
    append_parquet_file,
    assert_rows_equal,
    stop_before_publishing,
    write_tables,
)

TABLES = {
    "ratings": [(1, 1, 10, 4.0, 0), (2, 2, 10, 2.0, 0)],
    "movies": [(10, "Old (1990)", "Drama")],
    "rating_lines": [
        (1, "a", "1::20::5::9"),
        (2, "a", "2::20::5::9"),
        (3, "a", "short::line"),
    ],
    "movie_lines": [
        (1, "m", "10::Old (1980)::Drama"),
        (2, "m", "20::9999 Stars (2000)::Comedy"),
        (3, "m", "x::y::z"),
    ],
    "score_requests": [(1, 1, 10, 0), (2, 2, 20, 0), (3, 3, 10, 0)],
}
# With no regularization, a prediction is the movie's mean rating plus the user's mean residual. The mean residuals
# for users 1 and 2 are 1 and -1 before the update, and 0.5 and -0.5 after it.
EXPECTED = [
    (1, 1, 10, 30, 4.0, 40, 3.5),
    (2, 2, 20, None, None, -7979, 4.5),
    (3, 3, 10, 30, None, 40, None),
]
STAGES = (
    "history",
    "catalogue",
    "updated_prepared",
    "updated_year_audit",
    "updated_model",
    "updated_predictions",
)


@pytest.fixture
def update(spark, tmp_path, output):
    data_dir = write_tables(tmp_path / "data", TABLES)
    return lambda: deliveries_to_predictions(spark, data_dir, output.path, penalty=0)


def get_stage_versions(output):
    return [output.table(name).manifest().version for name in STAGES]


def test_retries_and_repeated_deliveries_skip_completed_stages(update, output):
    for table in ("history_rejects", "updated_predictions"):
        with stop_before_publishing(table):
            update()
    for _ in range(2):
        assert_rows_equal(update(), EXPECTED)
        assert get_stage_versions(output) == [2, 2, 1, 1, 2, 1]

    prepared_df = output.table("updated_prepared").read()
    assert_rows_equal(
        prepared_df.select("source", "release_year"),
        [("history", 1980), ("delivery", 9999)] * 2,
    )
    assert_rows_equal(
        output.table("updated_year_audit").read().select("stage", "item_id"),
        [("before", 20), ("after", 20)],
    )
    for table, line in (
        ("history_rejects", "short::line"),
        ("catalogue_rejects", "x::y::z"),
    ):
        assert_rows_equal(output.table(table).read().select("line"), [[line]])


def test_update_uses_previous_update_as_baseline(update, tmp_path):
    update()
    append_parquet_file(tmp_path / "data", "rating_lines", [(4, "b", "3::10::3::9")])
    append_parquet_file(tmp_path / "data", "year_overrides", [(1, 20, 2000)])
    expected = [
        (1, 1, 10, 40, 3.5, 40, 3.5),
        (2, 2, 20, -7979, 4.5, 20, 4.5),
        (3, 3, 10, 40, None, 40, 3.0),
    ]
    assert_rows_equal(update(), expected)
