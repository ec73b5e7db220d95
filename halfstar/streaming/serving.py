"""Streams that serve predictions and monitor model accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import SECONDS_PER_DAY, utc_date
from halfstar.functions.values import is_one_of
from halfstar.models.bias import BiasModel
from halfstar.operators.lookup import salted_many_to_many_join
from halfstar.operators.pairs import PAIR_KEYS
from halfstar.operators.relational import filter_finite_rows
from halfstar.plans.inputs import Inputs
from halfstar.sources.published import OutputFolder
from halfstar.sources.tables import read_table, stream_table
from halfstar.streaming.runner import deduplicate_events, run_stream
from halfstar.streaming.sinks import AppendSink

MAX_FILTER_DAYS = 2000


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each request once with the stored ``model`` and append the prediction to ``answers``.

    The model is fitted first if it does not exist. The stream is permanently pinned to a copy, ``answers_model``.
    """
    output = OutputFolder(spark, output_dir)
    model = _load_pinned_model(data_dir, output, "answers")
    sink = AppendSink(
        output.table("answers"),
        lambda batch: model.predict(batch).select(
            "request_id", "user_id", "item_id", "prediction"
        ),
    )
    run_stream(
        stream_table(spark, data_dir, "score_requests").drop("ts"),
        output,
        "answers",
        [sink],
        every=every,
    )
    return sink.read()


def stream_daily_rmse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the stored ``model``'s RMSE and coverage on the feed, per UTC day of rating.

    Daily aggregates stay in the state store, so a late event still updates its day's metrics in ``daily_errors``. All
    days are scored with the model pinned on the first run, which is saved as ``daily_errors_model``.
    """
    output = OutputFolder(spark, output_dir)
    model = _load_pinned_model(data_dir, output, "daily_errors")
    feed = (
        filter_finite_rows(stream_table(spark, data_dir, "rating_feed"))
        .filter("ts IS NOT NULL")
        .drop("received_ts")
    )
    scored = model.attach_effects(
        deduplicate_events(feed), keys_of=read_table(spark, data_dir, "rating_feed")
    )
    sq_error = F.pow(F.col("rating") - model.prediction(), 2)
    daily_metrics = scored.groupBy(utc_date("ts").alias("rated_on")).agg(
        F.count("*").alias("n_total"),
        F.count(sq_error).alias("n_scored"),
        F.sqrt(F.avg(sq_error)).alias("rmse"),
    )
    sink = AppendSink(output.table("daily_errors"), keys=["rated_on"])
    run_stream(daily_metrics, output, "daily_errors", [sink], every=every)
    return sink.read()


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append to ``request_outcomes`` each rating made within a day after a request for the same user and movie.

    Either side can be arbitrarily late, so a stream-stream join could never evict state, and it would send all rows
    for a hot key to one task. Instead, both sides are logged to ``requests_and_events``, and each batch is joined to
    the same and adjacent days of that log, with hot keys salted.
    """
    output = OutputFolder(spark, output_dir)
    feed = filter_finite_rows(stream_table(spark, data_dir, "rating_feed")).drop(
        "received_ts"
    )
    requests_and_events = (
        stream_table(spark, data_dir, "score_requests")
        .unionByName(deduplicate_events(feed), allowMissingColumns=True)
        .dropna(subset=[*PAIR_KEYS, "ts"])
        .withColumn("day", F.floor(F.col("ts") / SECONDS_PER_DAY))
    )
    log_sink = AppendSink(
        output.table("requests_and_events"),
        lambda batch: batch.sortWithinPartitions("day"),
    )

    def find_new_outcomes(batch: DataFrame) -> DataFrame:
        if not log_sink.table.exists():
            return _join_requests_to_events(batch, batch)
        history = _filter_to_adjacent_days(log_sink.read(), batch)
        return _join_requests_to_events(batch, history.unionByName(batch)).union(
            _join_requests_to_events(history, batch)
        )

    outcomes_sink = AppendSink(output.table("request_outcomes"), find_new_outcomes)
    # Write the outcomes first, because they must read the log before the current batch is appended to it.
    run_stream(
        requests_and_events,
        output,
        "request_outcomes",
        [outcomes_sink, log_sink],
        every=every,
    )
    return outcomes_sink.read()


def _load_pinned_model(
    data_dir: str, output: OutputFolder, stream_name: str
) -> BiasModel:
    """Load the model pinned on the stream's first run. It is a copy, so it survives expiry of old ``model`` versions."""
    table = output.table(f"{stream_name}_model")
    if not table.exists():
        model = Inputs(output.spark, data_dir, output.path, may_publish=True).model()
        model.save(table, model_version=output.table("model").manifest().version)
    return BiasModel.load(table)


def _filter_to_adjacent_days(log_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter the log to within one day of the batch's days, using predicate pushdown.

    Returns the log unfiltered if the batch has more than ``MAX_FILTER_DAYS`` distinct days.
    """
    days = batch.select("day").distinct().take(MAX_FILTER_DAYS + 1)
    if len(days) > MAX_FILTER_DAYS:
        return log_df
    return log_df.filter(
        is_one_of("day", {row.day + offset for row in days for offset in (-1, 0, 1)})
    )


def _join_requests_to_events(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join the requests in ``left_df`` to the rating events in ``right_df`` that follow within 24 hours.

    A match falls on the request's day or the next, so each request is exploded to both days for the join key.
    """
    requests = left_df.filter("request_id IS NOT NULL").selectExpr(
        "request_id",
        *PAIR_KEYS,
        "ts AS asked_ts",
        "explode(array(day, day + 1)) AS day",
    )
    events = right_df.filter("event_id IS NOT NULL").drop("request_id")
    return (
        salted_many_to_many_join(
            requests, events, [*PAIR_KEYS, "day"], "request_id", "event_id"
        )
        .selectExpr(
            "request_id",
            "event_id",
            *PAIR_KEYS,
            "rating",
            "ts - asked_ts AS delay_seconds",
        )
        .filter(F.col("delay_seconds").between(0, SECONDS_PER_DAY))
    )
