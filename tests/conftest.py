import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.rough_tables import write_minimal_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(setting: str, value: str) -> None:
        original_conf.setdefault(setting, spark.conf.get(setting, None))
        spark.conf.set(setting, value)

    yield set_conf
    for setting, value in original_conf.items():
        if value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(tiny_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("rough")
    write_edge_case_tables(Path(tiny_dir), folder)
    return str(folder)


@pytest.fixture(scope="session")
def bare_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("bare")
    write_minimal_tables(folder)
    return str(folder)
