"""Test models with no exact expected output by held-out accuracy, and their top-k searches against brute force."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pytest

from halfstar.models import personal
from halfstar.models.bias import fit_bias_model
from halfstar.models.factors import fit_factor_model
from halfstar.models.metrics import rmse
from halfstar.models.personal import (
    POPULARITY_WEIGHT,
    INTERACTION_WEIGHT,
    top_unseen_by_factors,
)
from halfstar.models.recommend import top_unseen_by_effects
from halfstar.plans import evaluation
from halfstar.plans.inputs import Inputs
from halfstar.plans.inputs_sql import EVENTS, HISTORY_MODEL, single_fit_sql, score
from halfstar.runtime import create_small_dataframe
from tests.support import (
    assert_rows_equal,
    rows_of,
    get_sample_data_dir,
    run_sql_to_pandas,
    write_tables,
)

SCORED_EVENTS = (
    f"WITH {HISTORY_MODEL}, {EVENTS}, {score(single_fit_sql('rated_events'))}"
)
UNRATED_MOVIE_FILTER = "listed AND b_item IS NULL"


def compute_baseline_rmse(data_dir, condition):
    error_expr = "rating - mu - coalesce(b_item, 0) - coalesce(b_user, 0)"
    sql = f"{SCORED_EVENTS} SELECT {error_expr} AS e FROM scored WHERE {condition}"
    return np.sqrt((run_sql_to_pandas(sql, data_dir).e ** 2).mean())


def test_item_factors_match_ridge_solution_for_any_rating_count(spark):
    rng, id_offset = np.random.default_rng(1), 2**62
    pairs = [
        (id_offset + user, -id_offset - item)
        for user in range(300)
        for item in range(12)
        if rng.random() < 0.7**item
    ]
    rows = [(*pair, float(rng.integers(1, 6))) for pair in pairs]
    model = fit_factor_model(
        create_small_dataframe(
            spark, rows, "user_id bigint, item_id bigint, rating double"
        ),
        3,
        iterations=2,
    )
    users_by_id = {user.user_id: user for user in model.users.collect()}

    def undo_shrinkage(vector, n_pairs):
        return np.array(vector) * (n_pairs + 4.5) / n_pairs

    for item in model.items.collect():
        raters = [
            (users_by_id[user_id], rating)
            for user_id, item_id, rating in rows
            if item_id == item.item_id
        ]
        x = np.array(
            [undo_shrinkage(user.user_factors, user.user_pairs) for user, _ in raters]
        )
        y = np.array(
            [
                rating - model.bias.mu - item.b_item - user.b_user
                for user, rating in raters
            ]
        )
        expected = np.linalg.solve(x.T @ x + 0.1 * len(y) * np.eye(3), x.T @ y)
        assert undo_shrinkage(item.item_factors, len(y)) == pytest.approx(
            expected, abs=1e-9
        )


def test_personalised_recommendations_match_brute_force_search(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(personal, "USERS_PER_TILE", 70)
    inputs = Inputs(spark, sample_dir)
    model = fit_factor_model(inputs.ratings)
    seen = set(rows_of(inputs.ratings.select("user_id", "item_id")))
    items = model.items.join(inputs.movies, "item_id", "left_semi").collect()
    n_distinct_items = {}
    for popularity_weight, interaction_weight in (
        (0, 1),
        (POPULARITY_WEIGHT, 1),
        (POPULARITY_WEIGHT, INTERACTION_WEIGHT),
    ):
        expected = []
        for user in model.users.where("user_id IS NOT NULL").collect():
            unseen = [
                item for item in items if (user.user_id, item.item_id) not in seen
            ]
            effects = np.array([item.b_item for item in unseen])
            interactions = np.array(
                [np.dot(user.user_factors, item.item_factors) for item in unseen]
            )
            scores = (
                effects
                + interaction_weight * interactions
                + popularity_weight * np.log1p([item.item_pairs for item in unseen])
            )
            top_indices = np.argsort(-scores)[:10]
            predictions = np.clip(
                model.bias.mu
                + user.b_user
                + effects[top_indices]
                + interactions[top_indices],
                0.5,
                5,
            ).tolist()
            expected += [
                (user.user_id, rank, value)
                for rank, value in enumerate(predictions, start=1)
            ]

        recs = top_unseen_by_factors(
            model,
            inputs.movies,
            inputs.ratings,
            10,
            popularity_weight,
            interaction_weight,
            8,
        ).collect()
        assert_rows_equal(
            [(row.user_id, row.place, row.prediction) for row in recs], expected
        )
        assert len({(row.user_id, row.item_id) for row in recs} - seen) == len(recs)
        n_distinct_items[popularity_weight, interaction_weight] = len(
            {row.item_id for row in recs}
        )
    assert (
        n_distinct_items[POPULARITY_WEIGHT, INTERACTION_WEIGHT]
        > n_distinct_items[POPULARITY_WEIGHT, 1]
    )


def test_personalised_recommendations_beat_additive_and_popularity_baselines_on_feed(
    spark, output
):
    data_dir = get_sample_data_dir("sf0.01")
    recs = evaluation.personal_list_quality(spark, data_dir, output.path).toPandas()
    liked = run_sql_to_pandas(
        """SELECT user_id, item_id FROM rating_feed WHERE rating BETWEEN 4 AND 5 AND user_id + item_id IS NOT NULL
           EXCEPT SELECT user_id, item_id FROM ratings""",
        data_dir,
    )
    liked_pairs = set(zip(liked.user_id, liked.item_id))
    discounts = 1 / np.log2(np.arange(2, 12))
    assert recs.hit.tolist() == [
        pair in liked_pairs for pair in zip(recs.user_id, recs.item_id)
    ]
    assert (
        recs.n_liked.tolist()
        == recs.user_id.map(liked.user_id.value_counts()).fillna(0).tolist()
    )
    dcg = (recs.hit * discounts[recs.place - 1]).groupby(recs.user_id).transform("sum")
    np.testing.assert_allclose(
        recs.ndcg,
        dcg / np.append(np.nan, discounts.cumsum())[recs.n_liked.clip(upper=10)],
    )

    quality_df = output.table("list_quality").read()
    ndcg = dict(quality_df.select("method", "ndcg").collect())
    assert ndcg["personal"] == pytest.approx(
        recs.groupby("user_id").ndcg.first().mean()
    )
    assert ndcg["personal"] > ndcg["popular"] > ndcg["additive"]
    expected_diversity = (
        recs.item_id.nunique(),
        recs.item_id.value_counts().max() / recs.user_id.nunique(),
    )
    assert_rows_equal(
        output.table("list_variety").read().where("method = 'personal'").drop("method"),
        [expected_diversity],
    )
    assert_rows_equal(
        evaluation.recommendation_hit_rates(spark, data_dir, store_dir=output.path),
        quality_df,
    )


def test_recommends_lower_ranked_items_when_top_items_are_seen(spark):
    catalogue = range(400)
    unseen_by_user = {
        1: [3, 70, 250, *range(320, 400)],
        2: [399],
        3: [],
        4: list(range(128, 400)),
        5: list(range(1, 400)),
    }
    rows = [
        (user, item, 5 - item / 100)
        for user in unseen_by_user
        for item in catalogue
        if item not in unseen_by_user[user]
    ]
    ratings_df = create_small_dataframe(
        spark, rows, "user_id bigint, item_id bigint, rating double"
    )
    movies_df = create_small_dataframe(
        spark, [(item, 30) for item in catalogue], "item_id bigint, item_age int"
    )

    recs_df = top_unseen_by_effects(
        fit_bias_model(ratings_df, movies_df, penalty=0), movies_df, ratings_df
    )
    expected = [
        (user, rank, item)
        for user in unseen_by_user
        for rank, item in enumerate(unseen_by_user[user][:10], start=1)
    ]
    assert_rows_equal(recs_df.drop("prediction"), expected)


@pytest.fixture(scope="module")
def two_camps(tmp_path_factory):
    """Write a dataset with two user clusters: even IDs prefer even movies (comedies), odd IDs odd movies (dramas)."""
    rng = np.random.default_rng(8)
    pairs = [
        (user, item) for user in range(60) for item in range(60) if rng.random() < 0.4
    ]
    ratings = [
        (rating_id, user, item, 4.5 if user % 2 == item % 2 else 1.5, 0)
        for rating_id, (user, item) in enumerate(pairs)
    ]
    movies = [
        (item, f"Film {item}", "Drama" if item % 2 else "Comedy") for item in range(60)
    ]
    return write_tables(
        tmp_path_factory.mktemp("camps"),
        {"ratings": [*ratings, (-1, None, None, 3.0, None)], "movies": movies},
    )


def test_user_fan_out_to_item_blocks_is_logarithmic_in_search_depth(
    spark, two_camps, monkeypatch
):
    inputs = Inputs(spark, two_camps)
    search_spy = mock.Mock(wraps=personal._best_in_blocks)
    monkeypatch.setattr(personal, "_best_in_blocks", search_spy)
    model = fit_factor_model(inputs.ratings, iterations=1)
    recs_df = top_unseen_by_factors(model, inputs.movies, inputs.ratings, block_items=1)
    # One movie cannot fill a top-k list, so all 60 users are scored against the other 59 movies, in blocks of 1, 2, 4, 8, 16 and 28.
    assert search_spy.call_args.args[0].count() == 60 * 6
    assert_rows_equal(
        recs_df, top_unseen_by_factors(model, inputs.movies, inputs.ratings)
    )
