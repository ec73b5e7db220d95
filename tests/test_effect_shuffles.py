"""Test that fitting the residual effects reuses the block partitioning of the initial effects."""

from __future__ import annotations

from halfstar.plans.screening import fit_unpenalised_model
from tests.shuffles import make_dense_history, shuffled_facts
from tests.support import assert_rows_equal


def test_residual_effects_do_not_reshuffle_ratings(spark):
    ratings, ages = make_dense_history(spark)
    expected = fit_unpenalised_model(ratings, ages).terms().collect()
    with shuffled_facts(spark) as shuffled_row_counts:
        assert_rows_equal(fit_unpenalised_model(ratings, ages).terms(), expected)
    assert shuffled_row_counts == []
