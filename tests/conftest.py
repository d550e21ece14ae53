from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shopmill.lake import Lake
from shopmill.operators.joins import HOT_KEY_ROWS_CONF
from shopmill.session import FAST_LOCAL_CHECKPOINTS, build_session
from tests.archives import write_empty_archive, write_edge_case_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        **FAST_LOCAL_CHECKPOINTS,
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Return a session that plans small inputs like large ones, in a time zone with DST.

    Automatic broadcast joins are disabled and the hot-key threshold is lowered.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_ROWS_CONF, "10")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    archive_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_archive(archive_dir)
    return str(archive_dir)


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    archive_dir = tmp_path_factory.mktemp("empty")
    write_empty_archive(archive_dir)
    return str(archive_dir)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"), f"test_{os.urandom(6).hex()}")
