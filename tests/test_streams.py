"""Test that streaming jobs match their batch results regardless of micro-batch boundaries, arrival order and restarts."""

from __future__ import annotations

import os

import pytest

from halfstar.plans import training
from halfstar.runtime import create_small_dataframe
from halfstar.streaming import (
    effects,
    effects_sql,
    intake,
    intake_sql,
    serving,
    serving_sql,
    sinks,
)
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    stop_before_publishing,
    write_tables,
)

TABLES = make_edge_case_tables()
STREAMED_TABLES = ("rating_feed", "score_requests")

# Each case is (streaming job, reference SQL, last table published in each micro-batch).
CASES = [
    (intake.stream_prepare_ratings, intake_sql.PREPARED_EVENTS, "prepared_events"),
    (intake.stream_feed_quality, intake_sql.DAILY_FEED_QUALITY, "feed_quality"),
    (effects.stream_item_effects, effects_sql.CURRENT_ITEM_EFFECTS, "live_ratings"),
    (
        effects.stream_user_effects,
        effects_sql.UPDATED_USER_EFFECTS,
        "live_user_effects",
    ),
    (
        effects.stream_weekly_item_activity,
        effects_sql.WEEKLY_ITEM_ACTIVITY,
        "weekly_item_activity",
    ),
    (serving.stream_score_requests, serving_sql.ANSWERED_REQUESTS, "answers"),
    (serving.stream_daily_rmse, serving_sql.DAILY_ERRORS, "daily_errors"),
    (serving.stream_request_outcomes, serving_sql.REQUEST_OUTCOMES, "request_outcomes"),
]


@pytest.mark.parametrize(
    ("job", "sql", "table"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_stream_recovers_from_failures_before_and_after_publishing(
    spark, tmp_path, output, job, sql, table
):
    data_dir = write_tables(
        tmp_path / "data",
        TABLES | {name: TABLES[name][::2] for name in STREAMED_TABLES},
    )
    job(spark, data_dir, output.path)

    for name in STREAMED_TABLES:
        append_parquet_file(data_dir, name, TABLES[name][1::2])
    with stop_before_publishing(table):
        job(spark, data_dir, output.path)
    with stop_before_publishing(table, just_after=True):
        job(spark, data_dir, output.path)
    assert_matches_sql(job(spark, data_dir, output.path), sql, data_dir)


def test_incomplete_events_are_quarantined_exactly_once(spark, odd_dir, output):
    report = intake.stream_feed_quality(spark, odd_dir, output.path).toPandas()
    quarantined = output.table("incomplete_events").read().toPandas()
    assert (
        len(quarantined)
        == quarantined.event_id.nunique()
        == report.n_incomplete.sum()
        > 0
    )


def test_landing_files_are_ingested_exactly_once_regardless_of_age(
    spark, odd_dir, tmp_path, output
):
    def ingest_files():
        return intake.stream_rating_folder(
            spark, str(tmp_path / "landing"), odd_dir, output.path
        )

    (tmp_path / "landing" / "later").mkdir(parents=True)
    assert ingest_files().isEmpty()
    (tmp_path / "landing" / "a.dat").write_text(
        "1::0::3.5::9\n1::0::3.5::9\nshort::line\n"
    )
    ingest_files()
    (tmp_path / "landing" / "later" / "b.dat").write_text("2::404::NA::9\n\n")
    os.utime(tmp_path / "landing" / "later" / "b.dat", (10**9, 10**9))
    with stop_before_publishing("landed_ratings"):
        ingest_files()
    assert_rows_equal(
        ingest_files(), [(1, 0, 3.5, 9, "Zero (1990)")] * 2 + [(2, 404, None, 9, None)]
    )
    assert_rows_equal(
        output.table("landed_rejects").read().select("line"), [["short::line"], [""]]
    )


def test_sink_skips_replayed_batch_and_reads_return_latest_row_per_key(spark, output):
    sink = sinks.AppendSink(output.table("totals"), keys=["k"])
    for batch_id in (0, 1, 1, 2, 3):
        sink.write(
            create_small_dataframe(
                spark, [(None, batch_id), (batch_id % 2, 10 * batch_id)], "k int, n int"
            ),
            batch_id,
        )
    assert sink.table.read().count() == 8
    assert_rows_equal(
        sinks.read_current_rows(output.table("totals")), [(None, 3), (0, 20), (1, 30)]
    )
    with pytest.raises(RuntimeError, match="ahead of the stream's checkpoint"):
        sink.write(sink.read(), 0)


def test_rating_upserts_across_batches_write_only_changed_items_and_survive_compaction(
    spark, tmp_path, output
):
    # Rows are (event_id, user_id, item_id, rating, ts, received_ts). The large IDs and timestamps differ only beyond
    # the 53-bit precision of a double.
    large_value = 2**60
    batches = [
        [
            (1, 1, 10, 1.0, None, 0),
            (2, 2, 10, 2.0, large_value, 0),
            (3, 1, 20, 3.0, 5, 0),
            (large_value, 1, 30, 1.0, 5, 0),
        ],
        [
            (4, 1, 10, 4.0, -9, 0),
            (5, 1, 20, 0.5, 4, 0),
            (3, 1, 20, 3.0, 5, 0),
            (6, 1, 10, 0.5, None, 0),
        ],
        [(0, 2, 10, 5.0, large_value + 1, 0), (large_value + 1, 1, 30, 2.5, 5, 0)],
    ]
    batches[2] += [(9 + n, 3, 30, n / 100, n, 0) for n in range(51)]
    data_dir = write_tables(tmp_path / "data", {"rating_feed": batches[0]})
    totals_table = output.table("live_item_totals")
    effects.stream_item_effects(spark, data_dir, output.path)
    append_parquet_file(data_dir, "rating_feed", batches[1])
    effects.stream_item_effects(spark, data_dir, output.path)
    assert_rows_equal(totals_table.read(after=1), [(10, 2, 6.0, 3.0, 1)])

    sinks.compact_table(totals_table)
    assert (
        len(totals_table.manifest().folders) == 1 and totals_table.read().count() == 3
    )
    append_parquet_file(data_dir, "rating_feed", batches[2])
    result = effects.stream_item_effects(spark, data_dir, output.path)
    assert_rows_equal(result.drop("b_item"), [(10, 2, 4.5), (20, 1, 3.0), (30, 2, 1.5)])
    current_df = sinks.read_current_rows(output.table("live_ratings"))
    assert_rows_equal(
        current_df.select("event_id"), [[4], [0], [3], [large_value + 1], [59]]
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [case[:2] for case in CASES if case[2] in ("answers", "daily_errors")],
)
def test_stream_ignores_model_published_between_runs(spark, tmp_path, output, job, sql):
    data_dir = write_tables(
        tmp_path / "data",
        TABLES | {name: TABLES[name][::2] for name in STREAMED_TABLES},
    )
    job(spark, data_dir, output.path)
    training.fit_bias_model(spark, data_dir, output.path, penalty=100)
    for name in STREAMED_TABLES:
        append_parquet_file(data_dir, name, TABLES[name][1::2])
    assert_matches_sql(job(spark, data_dir, output.path), sql, data_dir)


def test_item_effects_are_readable_before_stream_completes(spark, odd_dir, output):
    with stop_before_publishing("live_ratings"):
        effects.stream_item_effects(spark, odd_dir, output.path, every="1 second")
    assert_matches_sql(
        effects.read_live_item_effects(spark, output.path),
        effects_sql.CURRENT_ITEM_EFFECTS,
        odd_dir,
    )


def test_stream_preserves_session_config(spark, odd_dir):
    original_conf = spark.conf.getAll
    intake.stream_prepare_ratings(spark, odd_dir)
    assert spark.conf.getAll == original_conf
