"""Recurring update pipeline that ingests a batch of rating and catalogue records and refreshes the predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.bias import DEFAULT_PENALTY, BiasModel, fit_bias_model
from halfstar.operators.blocks import joining_in_place
from halfstar.operators.features import (
    audit_release_years,
    build_catalogue,
    enrich_ratings,
)
from halfstar.operators.lookup import Lookup
from halfstar.plans.inputs import Inputs
from halfstar.plans.maintenance import append_rating_delivery, upsert_movie_catalogue
from halfstar.runtime import run_concurrently
from halfstar.sources.published import OutputFolder

# Distinguishes tables derived from the stored history from those derived from the input tables.
TABLE_PREFIX = "updated_"


def deliveries_to_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Ingest new rating and catalogue records, refit the model, and score the requests with the old and new models.

    Valid records are merged into the stored ``history`` and ``catalogue``; invalid ones are quarantined. The derived
    tables are ``updated_prepared``, ``updated_year_audit``, ``updated_model`` and the result, ``updated_predictions``.
    In ``updated_prepared``, a revised title also updates the release year on the movie's existing ratings. The
    result's ``old_`` columns come from the previous model version, initially fitted on the input tables alone.

    Each stage records its input versions, so an interrupted run resumes with only the incomplete stages and
    reprocessing a batch is a no-op.
    """
    inputs = Inputs(spark, data_dir)
    store = OutputFolder(spark, output_dir)
    output = OutputFolder(spark, store.path, TABLE_PREFIX)
    model_table = output.table("model")
    history, movies, _ = run_concurrently(
        spark,
        [
            lambda: append_rating_delivery(spark, data_dir, store.path),
            lambda: upsert_movie_catalogue(spark, data_dir, store.path),
            lambda: model_table.exists()
            or inputs.fit_history(penalty).save(model_table),
        ],
    )
    catalogue = build_catalogue(movies, inputs.table("year_overrides"))
    versions = [
        store.table(name).manifest().version for name in ("history", "catalogue")
    ]
    input_fingerprint = f"{versions} {inputs.fingerprint('year_overrides')}"

    def prepare_ratings() -> DataFrame:
        item_attributes = catalogue.select("item_id", "title", "genres", "release_year")
        return enrich_ratings(
            history, Lookup.of(item_attributes, "item_id"), in_blocks=True
        )

    def publish_prepared() -> None:
        with joining_in_place(spark):
            output.table("prepared").resume(input_fingerprint, prepare_ratings)

    def refit_and_score() -> DataFrame:
        run_id = f"{input_fingerprint} {penalty}"
        if model_table.note("run") != run_id:
            fit_bias_model(
                history, catalogue.select("item_id", "item_age"), penalty=penalty
            ).save(model_table, run=run_id)
        old, new = (
            BiasModel.load(model_table, model_table.manifest().version - offset)
            for offset in (1, 0)
        )
        return output.table("predictions").resume(
            f"{run_id} {inputs.fingerprint('score_requests')}",
            lambda: compare_predictions(
                inputs.table("score_requests").drop("ts"), old, new
            ),
        )

    predictions, *_ = run_concurrently(
        spark,
        [
            refit_and_score,
            publish_prepared,
            lambda: output.table("year_audit").resume(
                input_fingerprint, lambda: audit_release_years(history, catalogue)
            ),
        ],
    )
    return predictions


def compare_predictions(
    requests: DataFrame, old_model: BiasModel, new_model: BiasModel
) -> DataFrame:
    """Add ``item_age`` and ``prediction`` from both models, prefixing the old model's columns with ``old_``."""
    old_columns = (f"{name} AS old_{name}" for name in ("item_age", "prediction"))
    old_predictions = old_model.predict(requests).selectExpr(
        *requests.columns, *old_columns
    )
    with_new_effects = new_model.attach_effects(old_predictions, keys_of=requests)
    return with_new_effects.select(
        *old_predictions.columns, "item_age", new_model.prediction().alias("prediction")
    )
