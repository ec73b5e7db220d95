"""Tests for the additive bias model, penalty grid search and joint fit.

Expected values for the worked example were computed with exact fractions.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pytest

from halfstar.errors import ConvergenceError
from halfstar.models import joint, tuning
from halfstar.models.backtest import compute_effect_deltas
from halfstar.models.bias import BiasModel, fit_bias_model, fit_mean_model
from halfstar.models.joint import fit_jointly
from halfstar.models.metrics import compare_nested_models, rmse
from halfstar.plans import evaluation, training
from halfstar.plans.evaluation_sql import YEARLY_BACKTEST_ERRORS
from halfstar.plans.inputs import Inputs
from halfstar.plans.inputs_sql import PREPARED
from halfstar.runtime import create_small_dataframe
from halfstar.sources.published import OutputFolder, PublishedTable
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    write_tables,
)

SCHEMA = "user_id bigint, item_id bigint, rating double"
TRAIN = [
    (1, 1, 5.0),
    (1, 2, 4.0),
    (2, 1, 3.0),
    (2, 3, 3.5),
    (3, 2, 1.0),
    (3, 3, 3.0),
    (4, 1, 4.0),
    (4, 3, 4.5),
]
TEST = [(1, 3, 4.5), (2, 2, 2.5), (3, 1, 3.0), (1, 4, 4.0), (5, 1, 2.0)]
MOVIE_AGES = {1: 25, 2: 25, 3: 60, 4: 19}


@pytest.fixture
def train(spark):
    return create_small_dataframe(spark, [*TRAIN, (9, 9, None), (9, 1, NAN)], SCHEMA)


@pytest.fixture
def held_out(spark):
    return create_small_dataframe(spark, TEST, SCHEMA)


@pytest.fixture
def ages(spark):
    return create_small_dataframe(
        spark, MOVIE_AGES.items(), "item_id bigint, item_age int"
    )


def test_effects_are_fitted_sequentially_with_shrinkage(train, ages):
    expected = [
        ("mu", None, 8, 3.5),
        *zip(["item"] * 3, [1, 2, 3], [3, 2, 3], [0.2, -0.307692, 0.066667]),
        *zip(
            ["user"] * 4,
            [1, 2, 3, 4],
            [2] * 4,
            [0.324260, -0.117949, -0.424458, 0.189744],
        ),
        ("age", 25, 5, -0.082155),
        ("age", 60, 3, 0.087022),
    ]
    assert_rows_equal(fit_bias_model(train, ages).terms(), expected, tolerance=1e-6)
    assert_rows_equal(
        fit_bias_model(train.join(ages, "item_id")).terms(), expected, tolerance=1e-6
    )


def test_predictions_are_unclipped_and_null_for_unseen_keys(train, held_out, ages):
    predictions = fit_bias_model(train, ages, penalty=0).predict(held_out)
    assert_rows_equal(
        predictions.select("prediction"), [[16 / 3], [5 / 3], [8 / 3], [None], [None]]
    )
    assert_rows_equal(rmse(predictions), [(0.5**0.5, 3, 5)])
    assert_rows_equal(rmse(predictions, skip_nulls=False), [(None, 3, 5)])


def test_nested_models_are_each_evaluated_on_their_non_null_predictions(
    train, held_out, ages
):
    scores = compare_nested_models(fit_bias_model(train, ages), held_out).select(
        "model", "rmse", "n_scored"
    )
    assert_rows_equal(
        scores,
        [(1, 0.974679, 5), (2, 1.087474, 4), (3, 0.508849, 3), (4, 0.429030, 3)],
        tolerance=1e-6,
    )
    assert_rows_equal(
        rmse(fit_mean_model(train).predict(held_out)),
        [(0.974679, 5, 5)],
        tolerance=1e-6,
    )


def test_save_and_load_round_trips_every_model_version(
    spark, train, held_out, ages, tmp_path
):
    table = PublishedTable(spark, str(tmp_path))
    models = [fit_bias_model(train, ages, penalty=2), fit_mean_model(train)]
    for model in models:
        model.save(table)
    for version, model in enumerate(models, start=1):
        loaded = BiasModel.load(table, version)
        assert loaded.figures == model.figures
        assert_rows_equal(
            loaded.predict(held_out), model.predict(held_out), tolerance=0
        )


def test_penalty_sweep_matches_individual_fits(train, held_out, ages):
    curve = tuning.sweep_penalty(train, held_out, ages, [0, 4.5])
    assert_rows_equal(
        curve, [(0.0, 0.707107, 3, False), (4.5, 0.429030, 3, True)], tolerance=1e-6
    )


def test_select_best_penalty_skips_nulls_and_breaks_ties_by_smallest_penalty(spark):
    curve = create_small_dataframe(
        spark,
        [(0.0, None), (2.0, 0.5), (1.0, 0.5), (3.0, 0.6)],
        "penalty double, rmse double",
    )
    assert_rows_equal(tuning.select_best_penalty(curve), [(1.0, 0.5)])


def test_refined_penalty_is_no_worse_than_dense_grid_search(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    (best,) = training.refine_penalty(spark, data_dir).collect()
    dense_curve = tuning.sweep_penalty(
        inputs.ratings, inputs.events, inputs.ages, [step / 20 for step in range(201)]
    )
    assert best.rmse <= tuning.select_best_penalty(dense_curve).first().rmse + 1e-12
    refit_metrics = rmse(inputs.fit_history(best.penalty).predict(inputs.events))
    assert_rows_equal(refit_metrics.drop("n_total"), [(best.rmse, best.n_scored)])


def test_backtest_handles_many_distinct_years_from_millisecond_timestamps(
    spark, tmp_path, either_join
):
    rng = np.random.default_rng(3)
    timestamps = rng.integers(10**9, 11 * 10**8, 900) * np.where(
        np.arange(900) % 10, 1, 1000
    )
    rows = [
        (n, *rng.integers(0, 25, 2).tolist(), float(rng.integers(1, 6)), int(ts))
        for n, ts in enumerate(timestamps)
    ]
    movies = [(item_id, f"Film ({1990 + item_id % 4})", None) for item_id in range(20)]
    data_dir = write_tables(tmp_path, {"ratings": rows, "movies": movies})
    errors = evaluation.yearly_backtest(spark, data_dir)
    assert errors.count() > 64
    assert_matches_sql(errors, YEARLY_BACKTEST_ERRORS, data_dir)


def test_outlier_years_add_deltas_only_for_affected_keys(spark):
    aggregate_exprs = "1L AS n", "3D AS total"
    regular_cells = spark.range(6000).selectExpr(
        "id DIV 6 AS user_id", "id % 500 AS item_id", "id % 3 AS year", *aggregate_exprs
    )
    outlier_cells = spark.range(800).selectExpr(
        "5000 + id AS user_id", "id AS item_id", "40000 + id AS year", *aggregate_exprs
    )
    cells = regular_cells.union(outlier_cells)
    item_deltas = compute_effect_deltas(cells, "item_id", "year", 4.5, {})
    user_deltas = compute_effect_deltas(
        cells, "user_id", "year", 4.5, {"item_id": item_deltas}
    )
    # Each outlier rating adds one item delta and one user delta. For 500 of them, the item has 12 other raters,
    # who each get a delta too.
    assert (item_deltas.count(), user_deltas.count()) == (
        500 * 3 + 800,
        1000 * 3 + 800 + 500 * 12,
    )


def test_joint_fit_converges_to_ridge_solution(train, ages):
    levels = [
        ("item", 1),
        ("item", 2),
        ("item", 3),
        *(("user", user_id) for user_id in range(1, 5)),
        ("age", 25),
        ("age", 60),
    ]
    design_matrix = np.array(
        [
            [
                level in {("item", i), ("user", u), ("age", MOVIE_AGES[i])}
                for level in levels
            ]
            for u, i, _ in TRAIN
        ],
        float,
    )
    target = np.array([rating - 3.5 for *_, rating in TRAIN])
    solution = np.linalg.solve(
        design_matrix.T @ design_matrix + 4.5 * np.eye(len(levels)),
        design_matrix.T @ target,
    )

    fit = fit_jointly(train, ages, tolerance=1e-6)
    assert fit.gap <= 1e-6
    effects = fit.model.terms().where("term != 'mu'").drop("n")
    assert_rows_equal(
        effects,
        [(*level, value) for level, value in zip(levels, solution.tolist())],
        tolerance=1e-5,
    )


def test_stalled_joint_fit_writes_report_and_raises_convergence_error(
    spark, odd_dir, output, monkeypatch
):
    gaps = iter([0.5, 0.6, 0.4, 0.4, NAN])
    monkeypatch.setattr(joint, "_gap_and_shift", lambda users, ages: (next(gaps), 0.0))
    monkeypatch.setattr(training, "fit_jointly", partial(fit_jointly, patience=2))
    with pytest.raises(ConvergenceError, match="after 5 sweeps"):
        training.joint_penalised_fit(spark, odd_dir, output.path)
    assert_rows_equal(output.table("joint_fit_report").read(), [(False, 5, NAN)])


def test_joint_fit_effects_are_coordinate_wise_optimal(spark, data_dir, tmp_path):
    fitted_terms = {
        (row.term, row.key_value): row
        for row in training.joint_penalised_fit(
            spark, data_dir, str(tmp_path)
        ).collect()
    }
    history = run_sql(f"WITH {PREPARED} SELECT * FROM history", data_dir).to_pydict()
    keys_per_term = [
        [(term, key) for key in history[column]]
        for term, column in (
            ("item", "item_id"),
            ("user", "user_id"),
            ("age", "item_age"),
        )
    ]
    ratings = np.array(history["rating"])
    residuals = pd.Series(
        ratings
        - ratings.mean()
        - sum(
            np.array([fitted_terms[key].effect for key in term_keys])
            for term_keys in keys_per_term
        )
    )

    assert set(fitted_terms) == {
        key for term_keys in keys_per_term for key in term_keys
    }
    for term_keys in keys_per_term:
        residual_stats = residuals.groupby(list(map(str, term_keys))).agg(
            ["sum", "size"]
        )
        for key in set(term_keys):
            residual_sum, n = residual_stats.loc[str(key)]
            assert fitted_terms[key].n == n
            assert fitted_terms[key].effect == pytest.approx(
                (residual_sum + n * fitted_terms[key].effect) / (n + 4.5), abs=0.004
            )
    assert (
        OutputFolder(spark, str(tmp_path))
        .table("joint_fit_report")
        .read()
        .first()
        .converged
    )
