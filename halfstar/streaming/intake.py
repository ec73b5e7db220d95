"""Streams that ingest and validate ratings as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_date
from halfstar.functions.values import any_missing
from halfstar.operators.features import enrich_ratings
from halfstar.operators.profile import find_incomplete_rows
from halfstar.operators.quality import flag_unknown_items, build_known_items_lookup
from halfstar.plans.inputs import Inputs
from halfstar.sources.published import OutputFolder
from halfstar.sources.tables import stream_table
from halfstar.sources.text import (
    RATING_FIELDS,
    parse_rating_lines,
    rejected_rating_lines,
    stream_lines,
)
from halfstar.streaming.runner import (
    deduplicate_events,
    run_stream,
    run_combined_streams,
)
from halfstar.streaming.sinks import AppendSink

LATE_AFTER_SECONDS = 3600


def stream_rating_folder(
    spark: SparkSession,
    folder: str,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each rating file that lands in a folder to ``landed_ratings``, enriched with movie titles.

    Malformed lines are quarantined in ``landed_rejects`` with their source file name.
    """
    titles = Inputs(spark, data_dir).titles
    output = OutputFolder(spark, output_dir)
    rejects_sink = AppendSink(output.table("landed_rejects"), rejected_rating_lines)
    ratings_sink = AppendSink(
        output.table("landed_ratings"),
        lambda lines: titles.join(parse_rating_lines(lines).select(*RATING_FIELDS)),
    )
    run_stream(
        stream_lines(spark, folder),
        output,
        "landed_ratings",
        [rejects_sink, ratings_sink],
        every=every,
    )
    return ratings_sink.read()


def stream_prepare_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append deduplicated feed events to ``prepared_events``, enriched with title, genres and year features."""
    descriptions = Inputs(spark, data_dir).descriptions
    output = OutputFolder(spark, output_dir)
    events = deduplicate_events(
        stream_table(spark, data_dir, "rating_feed").drop("received_ts")
    )
    sink = AppendSink(
        output.table("prepared_events"),
        lambda batch: enrich_ratings(batch, descriptions),
    )
    run_stream(events, output, "prepared_events", [sink], every=every)
    return sink.read()


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain data quality metrics per UTC day of receipt in ``feed_quality``.

    Counts deliveries, distinct events, and events that are late, incomplete, rated zero or for an unknown item.
    Incomplete events are quarantined in ``incomplete_events``.
    """
    inputs = Inputs(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    feed = stream_table(spark, data_dir, "rating_feed")
    events = flag_unknown_items(
        deduplicate_events(feed),
        build_known_items_lookup(inputs.movies),
        inputs.table("rating_feed"),
    )
    checks = {
        "n_late": F.col("ts") < F.col("received_ts") - LATE_AFTER_SECONDS,
        "n_incomplete": any_missing(feed, RATING_FIELDS),
        "n_zero_ratings": F.col("rating") == 0,
        "n_unknown_items": F.col("unknown_item"),
    }
    flagged = events.select(
        "received_ts",
        F.lit(True).alias("n_events"),
        *(checks[name].alias(name) for name in checks),
    )
    all_flags = feed.selectExpr("received_ts", "true AS n_deliveries").unionByName(
        flagged, allowMissingColumns=True
    )
    daily_counts = all_flags.groupBy(utc_date("received_ts").alias("received_on")).agg(
        *(F.count_if(name).alias(name) for name in all_flags.columns[1:])
    )
    incomplete = deduplicate_events(find_incomplete_rows(feed, RATING_FIELDS))

    report_sink = AppendSink(output.table("feed_quality"), keys=["received_on"])
    quarantine_sink = AppendSink(output.table("incomplete_events"))
    run_combined_streams(
        [(incomplete, quarantine_sink), (daily_counts, report_sink)],
        output,
        "feed_quality",
        every,
    )
    return report_sink.read()
