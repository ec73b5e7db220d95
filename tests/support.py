"""Helpers for comparing Spark results with independently computed reference results."""

from __future__ import annotations

import io
import math
import os
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.files import Folder
from halfstar.sources.tables import SCHEMAS, table_path

NAN = float("nan")
INF = float("inf")


def get_sample_data_dir(scale: str = "sf0.001") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows using the declared schema of an input table."""
    arrow_types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "double": pa.float64(),
        "string": pa.string(),
        "binary": pa.binary(),
    }
    schema = pa.schema(
        (field, arrow_types[sql_type])
        for field, sql_type in map(str.split, SCHEMAS[table_name].split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, tables: dict[str, Iterable[Sequence]]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        append_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def append_parquet_file(
    data_dir: Path | str, table_name: str, rows: Iterable[Sequence]
) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def make_zip_bytes(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


class SimulatedStop(Exception):
    pass


@contextmanager
def stop_before_publishing(table: str, just_after: bool = False) -> Iterator[None]:
    """Simulate a crash after the table's data is written but before it is published (or after, if ``just_after``)."""
    original_create_text = Folder.create_text

    def failing_create_text(folder: Folder, name: str, text: str) -> None:
        should_fail = folder.path.endswith(f"/{table}/_versions")
        if just_after or not should_fail:
            original_create_text(folder, name, text)
        if should_fail:
            raise SimulatedStop("simulated stop")

    with mock.patch.object(Folder, "create_text", failing_create_text), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


def run_sql(sql: str, data_dir: str, **table_overrides: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(
                "source",
                table_overrides.get(name) or pq.read_table(table_path(data_dir, name)),
            )
            connection.execute(f"CREATE TABLE {name} AS SELECT * FROM source")
        return connection.sql(sql).to_arrow_table()


def run_sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def rows_of(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = (
        zip(*(column.to_pylist() for column in table.columns))
        if isinstance(table, pa.Table)
        else table
    )
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        (math.isnan(value), round(value, 7) if value == value else 0)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the reference query run in DuckDB."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], actual.schema
    assert_rows_equal(actual, expected)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
