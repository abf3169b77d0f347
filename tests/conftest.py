"""Shared test fixtures: a small local Spark session and test data directories."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import generate_edge_case_tables
from tests.support import write_data_folder
from tickloom.plans.scratch import CHECKPOINT_SETTING
from tickloom.session import build_session

# Tune JVM memory for many small jobs, and keep Derby's log out of the working directory.
_JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=400m "
    "-Dderby.stream.error.method=java.io.OutputStream.nullOutputStream"
)

# Use a time zone with daylight saving and a 45-minute offset to verify that results are time zone independent.
_TIME_ZONE = "Pacific/Chatham"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": _TIME_ZONE,
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{_JAVA_OPTIONS} -Duser.timezone={_TIME_ZONE}",
    }
    session = build_session("local[8]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=0)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))
