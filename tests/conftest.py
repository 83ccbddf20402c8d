from __future__ import annotations

import os
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from tests.archives import write_empty_archive, write_edge_case_archive
from tillhouse.session import build_session
from tillhouse.storage.lakehouse import Lakehouse

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC zone to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g -XX:MetaspaceSize=1g -XX:ReservedCodeCacheSize=1g",
        # Reduce per-job overhead, which would dominate the suite's thousands of short jobs on tiny files.
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.broadcast.blockSize": "256k",
        # Share the codegen cache across streaming queries.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    # Allow two attempts per task so that tests can inject a failure into the first.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_archive(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_archive(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the sample archive with edge-case rows added to each feed."""
    return write_edge_case_archive(data_root / "sf0.01", tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_archive(data_root, tmp_path_factory) -> str:
    return write_empty_archive(data_root / "sf0.001", tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "the lake"), f"test_{uuid4().hex[:8]}")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
