"""Jobs that fit, tune, validate and publish the additive model."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.errors import ConvergenceError
from halfstar.models import bias, tuning
from halfstar.models.bias import DEFAULT_PENALTY, BiasModel
from halfstar.models.grid import Penalties, score_grid
from halfstar.models.joint import fit_jointly
from halfstar.models.metrics import (
    compare_nested_models,
    rmse,
    compute_validation_metrics,
)
from halfstar.operators.relational import union_by_name
from halfstar.plans.inputs import MODEL_TABLES, Inputs
from halfstar.plans.maintenance import append_new_rows
from halfstar.runtime import run_concurrently, create_small_dataframe
from halfstar.sources.published import OutputFolder

SEPARATE_PENALTIES = (0, 2, 4.5, 10)


def validate_model(
    spark: SparkSession,
    data_dir: str,
    penalty: float = DEFAULT_PENALTY,
    store_dir: str | None = None,
) -> DataFrame:
    """Fit the movie, user and age model on the training set and report validation RMSE, the primary metric."""
    inputs = Inputs(spark, data_dir, store_dir)
    split = inputs.split()
    return compute_validation_metrics(
        bias.fit_bias_model(split.train, inputs.ages, penalty=penalty), split.validation
    )


def compare_models(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare the test RMSE of nested unpenalised models: the mean, then adding movie, user and age effects."""
    inputs = Inputs(spark, data_dir, store_dir)
    split = inputs.split()
    return compare_nested_models(
        bias.fit_bias_model(split.train, inputs.ages, penalty=0), split.test
    )


def sweep_penalty(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the test RMSE for each penalty from 0 to 10 in steps of 0.25 and flag the best."""
    inputs = Inputs(spark, data_dir, store_dir)
    split = inputs.split()
    return tuning.sweep_penalty(split.train, split.test, inputs.ages)


def cross_validate_penalty(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Compute each penalty's mean k-fold RMSE on the rating history, which is more stable than a single test set."""
    inputs = Inputs(spark, data_dir)
    return tuning.cross_validate_penalty(inputs.ratings, inputs.ages, n_folds=n_folds)


def refine_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the penalty in [0, 10], to within 0.025, that minimises event feed RMSE when training on the history."""
    inputs = Inputs(spark, data_dir)
    return tuning.refine_penalty(inputs.ratings, inputs.events, inputs.ages)


def tune_separate_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the movie, user and age penalties (four values each) and return the RMSE on the event feed."""
    inputs = Inputs(spark, data_dir)
    grid = (Penalties(*params) for params in product(SEPARATE_PENALTIES, repeat=3))
    scores = score_grid(inputs.ratings, inputs.events, inputs.ages, grid)
    return scores.select(
        "item_penalty", "user_penalty", "age_penalty", "rmse", "n_scored"
    )


def fit_bias_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit the model on the full rating history, publish it as ``model`` and return the stored effects."""
    inputs = Inputs(spark, data_dir)
    fingerprint = inputs.fingerprint(*MODEL_TABLES)
    return (
        inputs.fit_history(penalty)
        .save(OutputFolder(spark, output_dir).table("model"), inputs=fingerprint)
        .terms()
    )


def joint_penalised_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit the movie, user and age effects jointly.

    Writes the convergence status to ``joint_fit_report``. Raises ``ConvergenceError`` if the fit does not converge.
    """
    inputs = Inputs(spark, data_dir)
    table = OutputFolder(spark, output_dir).table("joint_fit_report")

    def write_report(converged: bool, sweeps: int, gap: float) -> None:
        table.replace(
            create_small_dataframe(
                spark,
                [(converged, sweeps, gap)],
                "converged boolean, sweeps int, gap double",
            )
        )

    try:
        fit = fit_jointly(inputs.ratings, inputs.ages, penalty)
    except ConvergenceError as exc:
        write_report(False, exc.sweeps, exc.gap)
        raise
    write_report(True, fit.sweeps, fit.gap)
    return fit.model.terms().filter("term != 'mu'")


def refresh_bias_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a new ``model`` version that includes the event feed, and return each effect with its previous value.

    New ratings shift the global mean and therefore every effect, so the model is refitted with its stored penalty.
    Each event is appended to ``feed_events`` only once. The job is idempotent: with no new events and no changes to
    the history, catalogue or year overrides, it publishes nothing and returns the same rows.
    """
    output = OutputFolder(spark, output_dir)
    inputs = Inputs(spark, data_dir, output.path, may_publish=True)
    model_table = output.table("model")
    event_log = output.table("feed_events")
    fingerprint, log_version, _ = run_concurrently(
        spark,
        [
            lambda: inputs.fingerprint(*MODEL_TABLES),
            lambda: append_new_rows(event_log, inputs.events, "event_id"),
            lambda: model_table.exists() or inputs.model(),
        ],
    )
    if (model_table.note("inputs"), model_table.note("log_version")) != (
        fingerprint,
        log_version,
    ):
        columns = ("user_id", "item_id", "rating")
        ratings = union_by_name(
            inputs.ratings.select(*columns),
            event_log.read(log_version).select(*columns),
        )
        model = bias.fit_bias_model(
            ratings, inputs.ages, penalty=model_table.note("penalty")
        )
        model.save(model_table, inputs=fingerprint, log_version=log_version)

    version = model_table.manifest().version
    new, old = (BiasModel.load(model_table, v).terms() for v in (version, version - 1))
    join_condition = F.expr("new.term = old.term AND new.key_value <=> old.key_value")
    return (
        new.alias("new")
        .join(old.alias("old"), join_condition, "left")
        .selectExpr("new.*", "old.effect AS old_effect")
    )


def tune_and_publish_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the penalty on the test set, refit on train and test combined, validate, and publish ``model``.

    The ``split``, ``tuning_curve`` and ``model`` stages are tagged with a fingerprint of the input files, so
    rerunning an interrupted job on the same files skips the completed stages.
    """
    output = OutputFolder(spark, output_dir)
    inputs = Inputs(spark, data_dir, output.path, may_publish=True)
    fingerprint = inputs.fingerprint(*MODEL_TABLES)
    model_table = output.table("model")
    if model_table.note("run") != fingerprint:
        split = inputs.split()
        curve = output.table("tuning_curve").resume(
            fingerprint,
            lambda: tuning.sweep_penalty(split.train, split.test, inputs.ages),
        )
        penalty, test_rmse = tuning.select_best_penalty(curve).select(
            "penalty", "rmse"
        ).first() or (DEFAULT_PENALTY, None)
        model = bias.fit_bias_model(split.development, inputs.ages, penalty=penalty)
        score = rmse(model.predict(split.validation)).first()
        metrics = {
            "test_rmse": test_rmse,
            "validation_rmse": score.rmse,
            "n_scored": score.n_scored,
        }
        model.save(model_table, run=fingerprint, inputs=fingerprint, **metrics)

    metadata = model_table.manifest().notes
    row = [
        metadata[name]
        for name in ("penalty", "test_rmse", "validation_rmse", "n_scored")
    ]
    return create_small_dataframe(
        spark,
        [row],
        "penalty double, test_rmse double, validation_rmse double, n_scored bigint",
    )
