"""Read and parse headerless text files of ``user::item::rating::ts`` and ``item::title::genres`` lines."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.fields import parse_decimal, parse_integer
from halfstar.sources.tables import stream_options

SEPARATOR = "::"
RATING_FIELDS = ("user_id", "item_id", "rating", "ts")
ITEM_FIELDS = ("item_id", "title", "genres")
LINE_SCHEMA = "line string"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the UTF-8 files under a folder as (file_name, line). Large files are split across tasks."""
    return _add_file_name(
        spark.read.schema(LINE_SCHEMA).text(folder, recursiveFileLookup=True)
    )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of files as they land in a folder, with the same schema as :func:`read_lines`."""
    reader = spark.readStream.schema(LINE_SCHEMA).options(**stream_options(spark))
    return _add_file_name(reader.text(folder, recursiveFileLookup=True))


def _add_file_name(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("_metadata.file_path").alias("file_name"), "line")


def _split_rating_fields(sep: str) -> Column:
    return F.split("line", re.escape(sep), len(RATING_FIELDS) + 1)


def is_rating_line(sep: str = SEPARATOR) -> Column:
    """Check that ``line`` has exactly four fields, without validating their values."""
    return F.size(_split_rating_fields(sep)) == len(RATING_FIELDS)


def parse_rating_lines(lines: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Keep the lines with four fields and parse them into typed columns. Non-numeric fields become null."""
    user, item, rating, ts = (
        F.get(_split_rating_fields(sep), position)
        for position in range(len(RATING_FIELDS))
    )
    return lines.filter(is_rating_line(sep)).withColumns(
        {
            "user_id": parse_integer(user),
            "item_id": parse_integer(item),
            "rating": parse_decimal(rating),
            "ts": parse_integer(ts),
        }
    )


def rejected_rating_lines(lines: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Return the malformed lines that :func:`parse_rating_lines` drops."""
    return lines.filter(~is_rating_line(sep))


def parse_item_lines(lines: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Parse item_id, title and genres. Missing text fields become empty strings; extra separators stay in genres."""
    fields = F.split("line", re.escape(sep), len(ITEM_FIELDS))
    item, title, genres = (
        F.coalesce(F.get(fields, position), F.lit(""))
        for position in range(len(ITEM_FIELDS))
    )
    return lines.withColumns(
        {"item_id": parse_integer(item), "title": title, "genres": genres}
    )


def read_ratings(spark: SparkSession, folder: str, sep: str = SEPARATOR) -> DataFrame:
    """Scan rating files into (user_id, item_id, rating, ts)."""
    return parse_rating_lines(read_lines(spark, folder), sep).select(*RATING_FIELDS)


def read_items(spark: SparkSession, folder: str, sep: str = SEPARATOR) -> DataFrame:
    """Read catalogue files as (item_id, title, genres)."""
    return parse_item_lines(read_lines(spark, folder), sep).select(*ITEM_FIELDS)
