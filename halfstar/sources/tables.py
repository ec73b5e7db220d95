"""Input table schemas and readers. Table ``name`` is stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.errors import DataCheckError
from halfstar.operators.profile import find_incomplete_rows
from halfstar.operators.relational import conform_schema

SCHEMAS = {
    "ratings": "rating_id bigint, user_id bigint, item_id bigint, rating double, ts bigint",
    "movies": "item_id bigint, title string, genres string",
    "year_overrides": "override_id bigint, item_id bigint, release_year int",
    "rating_feed": "event_id bigint, user_id bigint, item_id bigint, rating double, ts bigint, received_ts bigint",
    "score_requests": "request_id bigint, user_id bigint, item_id bigint, ts bigint",
    "rating_lines": "line_id bigint, file_name string, line string",
    "movie_lines": "line_id bigint, file_name string, line string",
    "rating_archives": "archive_id bigint, path string, content binary",
}

STREAM_BYTES_PER_CORE = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_overrides(spark: SparkSession, path: str) -> DataFrame:
    """Read release-year overrides from Parquet, or from a manually maintained ``.csv`` file with a header.

    CSV columns are matched by position. A missing or non-numeric value raises ``DataCheckError``.
    """
    schema = SCHEMAS["year_overrides"]
    if not path.endswith(".csv"):
        return spark.read.schema(schema).parquet(path)
    overrides = conform_schema(spark.read.csv(path, header=True), schema)
    if invalid_row := find_incomplete_rows(overrides).first():
        raise DataCheckError(
            f"{path} has a line without a valid {invalid_row.missing_columns}"
        )
    return overrides


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, picking up new files as they are added."""
    # The file source treats a plain path as a folder, whereas a glob can also match a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**stream_options(spark))
        .parquet(pattern)
    )


def stream_options(spark: SparkSession) -> dict[str, str]:
    """Return file source options that cap micro-batches at about one task per core and never skip old files."""
    batch_bytes = STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return {"maxBytesPerTrigger": str(batch_bytes), "maxFileAge": "36500d"}
