"""Incremental load jobs that merge new batches into stored tables. Each is idempotent and safe to restart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.values import is_finite
from halfstar.operators import relational
from halfstar.operators.lookup import Lookup
from halfstar.operators.pairs import PAIR_KEYS
from halfstar.operators.relational import content_fingerprint, latest_per_key
from halfstar.plans.inputs import Inputs
from halfstar.runtime import run_concurrently, materialize
from halfstar.sources.published import OutputFolder, PublishedTable
from halfstar.sources.text import (
    RATING_FIELDS,
    parse_item_lines,
    parse_rating_lines,
    rejected_rating_lines,
)


def keep_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows whose user and movie both exist in the history."""
    inputs = Inputs(spark, data_dir)
    feed_df = inputs.table("rating_feed").drop("received_ts")
    return relational.filter_known_keys(feed_df, inputs.ratings, ["item_id", "user_id"])


def feed_rows_not_in_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that do not duplicate a history row."""
    inputs = Inputs(spark, data_dir)
    return relational.null_safe_anti_join(
        inputs.table("rating_feed").drop("received_ts"), inputs.ratings
    )


def append_rating_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the incoming rating lines to the ``history`` table and write malformed lines to ``history_rejects``.

    Identical ratings are valid, so rows are never deduplicated by value. The ``delivered_lines`` log tracks each line
    by file name and line id, so it is loaded exactly once regardless of how the files are split across runs.
    """
    inputs = Inputs(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    history_table = output.table("history")
    log_table = output.table("delivered_lines")
    initial_df = inputs.ratings.selectExpr(
        "'history' AS source", "rating_id AS source_id", *RATING_FIELDS
    )

    def parse_valid_lines(lines_df: DataFrame) -> DataFrame:
        return parse_rating_lines(lines_df).selectExpr(
            "'delivery' AS source", "line_id AS source_id", *RATING_FIELDS
        )

    run_concurrently(
        spark,
        [
            lambda: history_table.initialise(lambda: initial_df),
            lambda: append_new_rows(
                log_table, inputs.table("rating_lines"), "line_id", "file_name"
            ),
        ],
    )
    _sync_from_log(output.table("history_rejects"), log_table, rejected_rating_lines)
    _sync_from_log(history_table, log_table, parse_valid_lines)
    return history_table.read()


def upsert_movie_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the incoming catalogue lines into the ``catalogue`` table, keeping the last line for each item.

    ``outcome`` records whether the latest batch inserted, updated or left each row unchanged. Lines without a valid
    id are written to ``catalogue_rejects``, and a batch that has already been merged is skipped.
    """
    inputs = Inputs(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    table = output.table("catalogue")
    lines_df = inputs.table("movie_lines")
    existing_df = table.initialise(
        lambda: inputs.movies.withColumn("outcome", F.lit("unchanged"))
    )
    batch_id = content_fingerprint(lines_df)
    merged_batch_ids = table.note("deliveries", [])
    if batch_id in merged_batch_ids:
        return existing_df

    parsed_df = parse_item_lines(lines_df)
    output.table("catalogue_rejects").append_once(
        parsed_df.filter("item_id IS NULL").select(*lines_df.columns), batch_id
    )
    valid_df = parsed_df.filter("item_id IS NOT NULL").select(
        "item_id", "line_id", "title", "genres"
    )
    joined_df = existing_df.alias("old").join(
        latest_per_key(valid_df, ["item_id"], ["line_id"]).alias("new"),
        "item_id",
        "full",
    )
    catalogue_df = joined_df.selectExpr(
        "item_id",
        "coalesce(new.title, old.title) AS title",
        "coalesce(new.genres, old.genres) AS genres",
        """CASE WHEN old.outcome IS NULL THEN 'inserted'
                WHEN line_id IS NULL OR (new.title <=> old.title AND new.genres <=> old.genres) THEN 'unchanged'
                ELSE 'updated' END AS outcome""",
    )
    return table.replace(catalogue_df, deliveries=[*merged_batch_ids, batch_id])


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the ``current_ratings`` table, which holds one rating per user and movie.

    Keeps the row with the latest ``ts``, breaking ties by feed over history and then by highest id. ``n_versions``
    counts the ratings seen for the pair. Rows missing either id or a finite rating are written to ``unusable_ratings``.
    """
    inputs = Inputs(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    current_table, rejects_table, log_table = (
        output.table(name)
        for name in ("current_ratings", "unusable_ratings", "feed_events")
    )
    is_valid = is_finite("rating") & F.isnotnull("user_id") & F.isnotnull("item_id")

    history_df = inputs.ratings.selectExpr(
        *RATING_FIELDS,
        "'history' AS source",
        "rating_id AS source_id",
        "1L AS n_versions",
    )
    current_df, log_version, _ = run_concurrently(
        spark,
        [
            lambda: current_table.initialise(
                lambda: _select_latest_versions(history_df.filter(is_valid))
            ),
            lambda: append_new_rows(log_table, inputs.events, "event_id"),
            lambda: rejects_table.append_once(
                history_df.filter(~is_valid).drop("n_versions"), "history"
            ),
        ],
    )

    def to_rating_versions(events_df: DataFrame) -> DataFrame:
        return events_df.selectExpr(
            *RATING_FIELDS, "'feed' AS source", "event_id AS source_id"
        )

    _sync_from_log(
        rejects_table,
        log_table,
        lambda events_df: to_rating_versions(events_df).filter(~is_valid),
    )
    if (synced_version := current_table.note("log_version", 0)) < log_version:
        updates_df = (
            to_rating_versions(log_table.read(log_version, synced_version))
            .filter(is_valid)
            .withColumn("n_versions", F.lit(1))
        )
        current_df = current_table.replace(
            _merge_versions(current_df, updates_df), log_version=log_version
        )
    return current_df.drop("source_id")


def append_new_rows(log_table: PublishedTable, df: DataFrame, *key: str) -> int:
    """Append the rows whose key is not yet in the log, and return the log's version.

    Downstream tables checkpoint the last log version they processed, so they receive each row exactly once even if
    batches overlap or a run is interrupted.
    """
    if not log_table.exists():
        log_table.append(df)
    elif not (
        new_df := materialize(
            df.join(log_table.read().select(*key), list(key), "left_anti")
        )
    ).isEmpty():
        log_table.append(new_df.select(*df.columns))
    return log_table.manifest().version


def _sync_from_log(
    table: PublishedTable,
    log_table: PublishedTable,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Transform the log rows added since the table's last checkpoint and append the result to the table."""
    if (synced_version := table.note("log_version", 0)) < (
        log_version := log_table.manifest().version
    ):
        table.append(
            transform(log_table.read(log_version, synced_version)),
            log_version=log_version,
        )


def _merge_versions(current_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Merge updates into the current ratings, keeping the latest. For small batches, unaffected rows skip the shuffle."""
    updated_keys = Lookup(updates_df.select(*PAIR_KEYS), *PAIR_KEYS)
    if not updated_keys.is_small:
        return _select_latest_versions(current_df.unionByName(updates_df))
    return updated_keys.join(current_df, "left_anti").union(
        _select_latest_versions(
            updated_keys.join(current_df, "left_semi").unionByName(updates_df)
        )
    )


def _select_latest_versions(versions_df: DataFrame) -> DataFrame:
    latest_version = F.expr(
        "max(struct(ts, source = 'feed', source_id, rating, source)) AS winner"
    )
    latest_df = versions_df.groupBy(*PAIR_KEYS).agg(
        latest_version, F.sum("n_versions").alias("n_versions")
    )
    return latest_df.select(
        *PAIR_KEYS,
        "winner.rating",
        "winner.ts",
        "winner.source",
        "winner.source_id",
        "n_versions",
    )
