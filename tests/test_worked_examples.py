"""Test jobs on small tables against hand-calculated results."""

from __future__ import annotations

import math
from halfstar.plans import evaluation, preparation, profiling
from tests.support import assert_rows_equal, write_tables


def test_suggested_overrides(spark, tmp_path):
    titles = {
        1: "2001: Delta (1968)",
        2: "Plain (1990)",
        3: "1984 (1956)",
        4: "3000 Miles (2001)",
        5: "1492 (2492)",
        6: None,
    }
    tables = {
        "movies": [(*movie, None) for movie in titles.items()],
        "year_overrides": [(7, 3, 1955), (9, 4, 201)],
    }
    suggestions_df = preparation.suggest_year_overrides(
        spark, write_tables(tmp_path, tables)
    )
    assert_rows_equal(suggestions_df, [(10, 1, 1968), (11, 4, 2001)])


def test_source_profile(spark, tmp_path):
    tables = {
        "ratings": [(1, 1, 10, 0.0, 0), (2, 1, 11, 4.0, 0), (3, None, 11, None, 0)],
        "rating_feed": [(1, 5, 10, 0.0, 0, 0)] * 2,
        "rating_lines": [
            (1, "a", "1::10::3::0"),
            (2, "a", "2::10::3::0"),
            (3, "a", "3::12::0"),
        ],
    }
    counts_by_source = {
        "history": (3, 5, 1, 2, 2),
        "feed": (2, 6, 2, 1, 1),
        "delivery": (2, 4, 0, 1, 2),
    }
    metric_names = ("n_rows", "n_columns", "n_zero_ratings", "n_items", "n_users")
    expected = [
        (source, *metric)
        for source in counts_by_source
        for metric in zip(metric_names, counts_by_source[source])
    ]
    assert_rows_equal(
        profiling.rating_source_profile(spark, write_tables(tmp_path, tables)), expected
    )


def test_effect_significance(spark, tmp_path):
    """Check the MSE gain of each effect and its standard error, clustered by user.

    The global mean is 3. Each movie and user has 18 ratings, giving a shrinkage factor of 0.8. Movie effects are
    +/-0.8, user effects are +/-0.4, and the only age effect is 0.

    As the movie and user effects are added, the squared errors for user 1's two events are 4, 1.44, 0.64 and
    1, 0.04, 0.36, and those for user 2's event are 0, 0.64, 0.16. The movie effect therefore gains 3.52 for user 1
    and -0.64 for user 2, or 0.96 per event. Each user's total differs by 1.6 from the total implied by that mean.
    The user effect gains 0.48 for each user.
    """
    rating_by_user_item = {(1, 1): 4.5, (2, 1): 3.5, (1, 2): 2.5, (2, 2): 1.5}
    tables = {
        "ratings": [
            (n, *pair, rating_by_user_item[pair], 0)
            for n, pair in enumerate(list(rating_by_user_item) * 9)
        ],
        "rating_feed": [
            (1, 1, 1, 5.0, 0, 0),
            (2, 1, 2, 2.0, 0, 0),
            (3, 2, 1, 3.0, 0, 0),
            (4, 3, 1, 1.0, 0, 0),
        ],
    }
    gains_df = evaluation.effect_significance(spark, write_tables(tmp_path, tables))
    item_std_error = math.hypot(1.6, 1.6) / 3
    user_std_error = math.hypot(0.16, 0.16) / 3
    expected = [
        ("item", 3, 0.96, item_std_error, 0.96 / item_std_error),
        ("user", 3, 0.32, user_std_error, 0.32 / user_std_error),
    ]
    assert_rows_equal(gains_df.filter("term != 'age'"), expected)
    assert_rows_equal(gains_df.filter("term = 'age'").select("mse_gain"), [[0.0]])


def test_hit_rates(spark, tmp_path):
    """Check the ranking metrics for the additive and popularity recommenders.

    Users 1 and 2 have rated only movie 10, so the additive model recommends [11, 12] and the popularity baseline
    recommends [12, 11]. In the feed, user 1 likes movie 11 and a movie that was not recommended, user 2 likes no
    new movies, and user 9 has no recommendations.
    """
    history = [(1, 10, 3.0), (2, 10, 3.0), (3, 11, 5.0), (3, 12, 2.0), (4, 12, 2.0)]
    feed = [
        (1, 11, 4.0),
        (1, 11, 5.0),
        (1, 99, 4.5),
        (1, 12, 3.5),
        (2, 10, 5.0),
        (9, 11, 5.0),
    ]
    tables = {
        "ratings": [(n, *row, 0) for n, row in enumerate(history)],
        "movies": [(item_id, "Film", None) for item_id in (10, 11, 12)],
        "rating_feed": [(n, *row, 0, 0) for n, row in enumerate(feed)],
    }
    rank_2_discount = 1 / math.log2(3)
    expected = [
        ("additive", 1, 1.0, 0.5, 1 / (1 + rank_2_discount)),
        ("popular", 1, 1.0, 0.5, rank_2_discount / (1 + rank_2_discount)),
    ]
    assert_rows_equal(
        evaluation.recommendation_hit_rates(spark, write_tables(tmp_path, tables)),
        expected,
    )
