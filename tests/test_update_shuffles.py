"""Test that the recurring update avoids shuffling individual ratings when the catalogue is too large to broadcast."""

from __future__ import annotations

from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq

from halfstar.operators import blocks
from halfstar.plans.updates import deliveries_to_predictions
from tests.shuffles import N_RATINGS, make_dense_history, shuffled_facts
from tests.support import assert_rows_equal, write_tables


def test_prepared_table_and_audit_avoid_row_level_shuffle_of_history(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", N_RATINGS // 2)
    ratings = make_dense_history(spark)[0].collect()
    titles = {n: f"Movie ({1800 + n})" for n in range(140)}
    movies = [(n, title, "Drama") for n, title in titles.items()]
    data_dir = write_tables(
        tmp_path / "data",
        {"ratings": ratings, "movies": movies, "score_requests": [(1, 2, 3, 0)]},
    )
    with shuffled_facts(spark) as shuffle_sizes:
        assert deliveries_to_predictions(spark, data_dir, output.path).count() == 1
    assert max(shuffle_sizes) < N_RATINGS / 10

    prepared_table = output.table("updated_prepared")
    expected = [
        (*row[:4], titles.get(row.item_id), 2001 + row.rating_id % 3) for row in ratings
    ]
    assert_rows_equal(
        prepared_table.read().select(
            "source_id", "user_id", "item_id", "rating", "title", "year_rated"
        ),
        expected,
    )
    files = [
        pq.ParquetFile(path) for path in Path(prepared_table.path).rglob("*.parquet")
    ]
    item_id_runs = [
        item_id
        for file in files
        for item_id, _ in groupby(file.read()["item_id"].to_pylist())
    ]
    assert len(item_id_runs) == len(set(item_id_runs)) == 150

    rated_item_ids = [row.item_id for row in ratings]
    expected_audit = [
        (stage, n, titles[n], 1800 + n, rated_item_ids.count(n))
        for stage in ("before", "after")
        for n in range(1, 100)
    ]
    assert_rows_equal(output.table("updated_year_audit").read(), expected_audit)
