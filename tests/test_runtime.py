from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import functions as F

from halfstar import cli, runtime
from halfstar.plans import (
    connectivity,
    evaluation,
    ingestion,
    profiling,
    screening,
    training,
)
from halfstar.runtime import (
    get_checkpoint_dir,
    run_concurrently,
    materialize_with_metrics,
    stash,
)


def test_stash_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stash(spark.range(5)).inputFiles()
    )


def test_get_checkpoint_dir_raises_when_unset_on_cluster():
    cluster_session = mock.Mock(
        **{
            "sparkContext.getCheckpointDir.return_value": None,
            "conf.get.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


@pytest.mark.parametrize("seconds", [0, 10])
def test_observed_metrics_are_independent_of_wait_timeout(spark, monkeypatch, seconds):
    monkeypatch.setattr(runtime, "OBSERVATION_WAIT_SECONDS", seconds)
    df, metrics = materialize_with_metrics(spark.range(5), F.sum("id").alias("total"))
    assert (df.count(), metrics.total) == (5, 10)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(5).count]) == [
        3,
        5,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])


def test_cli_passes_options_to_job(spark, odd_dir, tmp_path, capsys):
    arguments = ["active_user_means", "--data-dir", odd_dir, "--min-ratings", "1000"]
    cli.main(arguments)
    assert "mean_rating" in capsys.readouterr().out
    cli.main([*arguments, "--result", str(tmp_path / "means")])
    assert [
        row.user_id for row in spark.read.parquet(str(tmp_path / "means")).collect()
    ] == [7]


def test_cli_requires_output_dir_for_publishing_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["fit_bias_model", "--data-dir", "tables"])
    assert "--output-dir" in capsys.readouterr().err


def test_every_job_has_help(capsys):
    for arguments in ([], *([name] for name in cli.discover_jobs())):
        with pytest.raises(SystemExit, match="0"):
            cli.main([*arguments, "--help"])
        assert "usage: halfstar" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        ingestion.read_archive_lines,
        ingestion.archive_intake_report,
        profiling.approx_distinct_by_year,
        connectivity.min_support_core,
        connectivity.rating_graph_components,
        screening.age_trend_regression,
        screening.smooth_rating_trends,
        screening.smooth_user_effect_trend,
        screening.spline_user_effect_trend,
        training.refine_penalty,
        training.joint_penalised_fit,
        evaluation.approx_residual_quantiles,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
