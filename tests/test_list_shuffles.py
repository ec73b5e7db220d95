"""Check that generating and evaluating recommendations keeps few shuffle files on disk at a time."""

from __future__ import annotations

from halfstar.models.factors import fit_factor_model
from halfstar.plans import evaluation
from halfstar.runtime import stash
from tests.shuffles import make_dense_history, shuffled_facts


def test_fit_factor_model_computes_residuals_without_reshuffling_ratings(spark):
    with shuffled_facts(spark) as shuffle_sizes:
        fit_factor_model(make_dense_history(spark)[0], 2, iterations=1)
    assert shuffle_sizes == []


def test_shuffle_cleanup_is_enabled_for_recommendations_and_liked_movies(
    spark, sample_dir, monkeypatch
):
    cleanup_flags = []

    def stash_spy(df):
        cleanup_flags.append(
            spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        )
        return stash(df)

    monkeypatch.setattr(evaluation, "stash", stash_spy)
    evaluation.recommendation_hit_rates(spark, sample_dir)
    assert cleanup_flags == ["true"] * 3
