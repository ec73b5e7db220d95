from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from halfstar.runtime import build_session
from halfstar.sources.published import OutputFolder
from tests.odd_tables import make_edge_case_tables
from tests.support import get_sample_data_dir, session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a SparkSession in a time zone far from UTC to expose time zone dependencies."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -Xms1g -XX:MetaspaceSize=400m",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_data_dir()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so every lookup uses the salted shuffle join intended for large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request: pytest.FixtureRequest) -> None:
    if request.param == "salted":
        request.getfixturevalue("no_broadcasts")


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide the sample tables with default join settings, or the edge-case tables with broadcast joins disabled."""
    if request.param == "sample":
        return get_sample_data_dir()
    request.getfixturevalue("no_broadcasts")
    return request.getfixturevalue("odd_dir")
