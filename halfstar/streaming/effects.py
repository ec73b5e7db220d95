"""Streams that incrementally update movie and user statistics between model refits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import SECONDS_PER_DAY, utc_epoch_day
from halfstar.functions.values import double_sql
from halfstar.models.bias import DEFAULT_PENALTY, BiasModel, fit_bias_model
from halfstar.operators.pairs import PAIR_KEYS, drop_null_ids
from halfstar.operators.relational import filter_finite_rows
from halfstar.plans.inputs import Inputs
from halfstar.sources.published import OutputFolder
from halfstar.sources.tables import stream_table
from halfstar.streaming.revisions import get_latest_ratings, compute_rating_deltas
from halfstar.streaming.runner import (
    deduplicate_events,
    run_stream,
    run_combined_streams,
)
from halfstar.streaming.sinks import AppendSink, read_current_rows

WINDOW_DAYS = 7


def stream_item_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
    every: str | None = None,
) -> DataFrame:
    """Maintain each movie's rating count, mean and regularized effect as ratings are added and revised.

    The state store holds the latest rating per user-item pair and the count and sum per movie; a revision retracts
    the previous rating. Each batch writes its changed rows to ``live_ratings`` and ``live_item_totals``. Every event
    shifts the global mean and therefore all effects, so :func:`read_live_item_effects` computes them at read time.
    """
    output = OutputFolder(spark, output_dir)
    events = filter_finite_rows(
        drop_null_ids(stream_table(spark, data_dir, "rating_feed"))
    )
    totals = (
        compute_rating_deltas(events)
        .groupBy("item_id")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(total) AS total"),
            F.expr("sum(total) / sum(n) AS mean_rating"),
        )
    )
    flows = [
        (totals, AppendSink(output.table("live_item_totals"), keys=["item_id"])),
        (
            get_latest_ratings(events),
            AppendSink(output.table("live_ratings"), keys=PAIR_KEYS),
        ),
    ]
    run_combined_streams(flows, output, "live_ratings", every)
    return read_live_item_effects(spark, output.path, penalty)


def read_live_item_effects(
    spark: SparkSession, store_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Read each movie's count, mean and regularized effect as of the latest batch, even while the stream is running."""
    item_totals = read_current_rows(
        OutputFolder(spark, store_dir).table("live_item_totals")
    )
    mu = double_sql(item_totals.selectExpr("sum(total) / sum(n)").first()[0])
    return item_totals.selectExpr(
        "item_id",
        "n",
        "mean_rating",
        f"(total - n * {mu}) / (n + {double_sql(penalty)}) AS b_item",
    )


def stream_user_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``live_user_effects`` from the feed against frozen movie effects, so that new users need no refit.

    The global mean, movie effects and initial user effects are saved once as ``frozen_model``. The initial user effects
    seed the aggregation state in the first batch, so later batches do not need to read a user table.
    """
    inputs = Inputs(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    model_table = output.table("frozen_model")
    if not model_table.exists():
        fit_bias_model(inputs.ratings, keys=("item_id", "user_id")).save(model_table)
    frozen_model = BiasModel.load(model_table, version=1)
    penalty = double_sql(frozen_model.penalty)
    initial_state = model_table.read_stream(version=1).selectExpr(
        "user_id",
        "n_user AS n_history",
        "0 AS n_new",
        f"b_user * (n_user + {penalty}) AS residual",
    )

    events = deduplicate_events(
        filter_finite_rows(stream_table(spark, data_dir, "rating_feed")).drop(
            "ts", "received_ts"
        )
    )
    residual = F.col("rating") - frozen_model.prediction(
        ["item_id"], unseen_as_zero=True
    )
    enriched = frozen_model.effects["item_id"].join(
        events, keys_of=inputs.table("rating_feed")
    )
    deltas = initial_state.union(
        enriched.select("user_id", F.lit(0), F.lit(1), residual)
    ).filter("user_id IS NOT NULL")
    user_effects = deltas.groupBy("user_id").agg(
        F.expr("sum(n_history) AS n_history"),
        F.expr("sum(n_new) AS n_new"),
        F.expr(f"sum(residual) / (sum(n_history) + sum(n_new) + {penalty}) AS b_user"),
    )
    sink = AppendSink(output.table("live_user_effects"), keys=["user_id"])
    run_stream(
        user_effects.filter("n_new > 0"),
        output,
        "live_user_effects",
        [sink],
        every=every,
    )
    return sink.read()


def stream_weekly_item_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``weekly_item_activity``: each movie's count and mean over seven-day windows sliding by one UTC day.

    Events received more than seven days after their event time are dropped. Lateness is based on each event's own
    timestamps rather than a watermark, so the result does not depend on the order in which files are read.
    """
    output = OutputFolder(spark, output_dir)
    on_time_events = (
        filter_finite_rows(stream_table(spark, data_dir, "rating_feed"))
        .filter(
            f"item_id IS NOT NULL AND ts >= received_ts - {WINDOW_DAYS * SECONDS_PER_DAY}"
        )
        .select("event_id", "item_id", "rating", utc_epoch_day("ts").alias("day"))
    )
    window_stats = (
        deduplicate_events(on_time_events)
        .withColumn(
            "first_day", F.expr(f"explode(sequence(day - {WINDOW_DAYS - 1}, day))")
        )
        .groupBy(F.date_from_unix_date("first_day").alias("window_start"), "item_id")
        .agg(F.count("*").alias("n"), F.avg("rating").alias("mean_rating"))
    )
    sink = AppendSink(
        output.table("weekly_item_activity"), keys=["window_start", "item_id"]
    )
    run_stream(window_stats, output, "weekly_item_activity", [sink], every)
    return sink.read()
