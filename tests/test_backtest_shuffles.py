"""Test that a backtest does not reshuffle the ratings when lookup tables are too large to broadcast."""

from __future__ import annotations

from halfstar.models.backtest import backtest
from halfstar.operators.features import add_rating_year
from tests.shuffles import N_RATINGS, make_dense_history, shuffled_facts
from tests.support import assert_rows_equal


def test_backtest_does_not_shuffle_ratings_per_effect(spark):
    ratings, ages = make_dense_history(spark)
    expected = backtest(add_rating_year(ratings), ages, "year_rated", 4.5).collect()
    with shuffled_facts(spark) as shuffled_row_counts:
        assert_rows_equal(
            backtest(add_rating_year(ratings), ages, "year_rated", 4.5), expected
        )
    assert len(expected) == 2 and max(shuffled_row_counts) < N_RATINGS / 4
