"""Jobs that validate and ingest batches of text and zip files. Bad input is quarantined and never fails a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.values import any_missing
from halfstar.operators.lookup import Lookup
from halfstar.operators.quality import flag_unknown_items, build_known_items_lookup
from halfstar.plans.inputs import Inputs
from halfstar.sources.archives import ArchiveLayout, read_archives, unpack_archives
from halfstar.sources.published import OutputFolder
from halfstar.sources.text import (
    RATING_FIELDS,
    is_rating_line,
    parse_rating_lines,
    read_items,
    read_lines,
    rejected_rating_lines,
)


def load_rating_files(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of rating files into the typed table ``ratings``; malformed lines go to ``rejected_lines``."""
    lines_df = read_lines(spark, folder)
    tables = {
        "ratings": parse_rating_lines(lines_df).select(*RATING_FIELDS),
        "rejected_lines": rejected_rating_lines(lines_df),
    }
    return OutputFolder(spark, output_dir).publish(tables)["ratings"]


def load_movie_files(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of catalogue files into the typed table ``movies``, one row per line."""
    return (
        OutputFolder(spark, output_dir)
        .table("movies")
        .replace(read_items(spark, folder))
    )


def load_archive_folder(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Load one zip export or a folder of them into ``archive_ratings``, joined to the exports' own catalogue.

    Bad input is recorded in ``unreadable_archives`` and ``archive_rejects``. A rerun overwrites all three tables.
    """
    archives = unpack_archives(read_archives(spark, folder, layout), layout)
    tables = {
        "archive_ratings": Lookup.of(archives.movies, "item_id").join(archives.ratings),
        "unreadable_archives": archives.unreadable,
        "archive_rejects": archives.rejected_lines,
    }
    return OutputFolder(spark, output_dir).publish(tables)["archive_ratings"]


def read_archive_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the numbered lines of each zip export's two members; corrupt files go to ``unreadable_archives``."""
    archives = unpack_archives(Inputs(spark, data_dir).table("rating_archives"))
    OutputFolder(spark, output_dir).table("unreadable_archives").replace(
        archives.unreadable
    )
    return archives.lines


def archive_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status and line counts of each zip export. Counts are null for unreadable archives."""
    archives = unpack_archives(Inputs(spark, data_dir).table("rating_archives"))
    is_ratings_member = F.col("member") == archives.layout.ratings_member
    conditions = {
        "n_rating_lines": is_ratings_member,
        "n_rejected": is_ratings_member & ~is_rating_line(),
        "n_movie_lines": ~is_ratings_member,
    }
    counts_df = archives.lines.groupBy("archive_id").agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    is_readable = F.col("status") != "unreadable"
    return archives.statuses.join(counts_df, "archive_id", "left").withColumns(
        {name: F.when(is_readable, F.coalesce(name, F.lit(0))) for name in conditions}
    )


def rating_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input file's malformed, incomplete, zero-rating, unknown-movie and duplicate lines before loading.

    A line is a duplicate if the same text appears earlier in the batch, in any file.
    """
    inputs = Inputs(spark, data_dir)
    lines_df = inputs.table("rating_lines")
    parsed_df = parse_rating_lines(lines_df)
    quality_counts_df = (
        flag_unknown_items(parsed_df, build_known_items_lookup(inputs.movies))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_accepted"),
            F.count_if(any_missing(parsed_df, RATING_FIELDS)).alias("n_incomplete"),
            F.expr("count_if(rating = 0) AS n_zero_ratings"),
            F.expr("count_if(unknown_item) AS n_unknown_items"),
        )
    )
    # Find first occurrences with an aggregate; a row_number window would send all duplicates of a line to one task.
    first_occurrences_df = parsed_df.groupBy("line").agg(
        F.min_by("file_name", "line_id").alias("file_name")
    )
    return (
        lines_df.groupBy("file_name")
        .agg(F.count("*").alias("n_lines"))
        .join(quality_counts_df, "file_name", "left")
        .join(
            first_occurrences_df.groupBy("file_name").agg(
                F.count("*").alias("n_firsts")
            ),
            "file_name",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "file_name",
            "n_lines",
            "n_lines - n_accepted AS n_rejected",
            "n_incomplete",
            "n_zero_ratings",
            "n_unknown_items",
            "n_accepted - n_firsts AS n_repeats",
        )
    )
