import math
import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playledger.operators import balance
from playledger.runtime import build_session
from tests.awkward_data import make_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    derby_log = f"-Dderby.stream.error.file={tmp_dir}/derby.log"
    java_options = f"-XX:+UseParallelGC -XX:CICompilerCount=8 {derby_log}"
    session = build_session(
        "local[8]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            # Use a zone with its own DST transitions to expose dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture(params=["whole groups", "split groups"])
def either_balance(request, monkeypatch) -> None:
    """Run a test twice: once with skew handling disabled and once with it forced on."""
    skew_tolerance = math.inf if request.param == "whole groups" else 0
    monkeypatch.setattr(balance, "TOLERATED_EXCESS", skew_tolerance)
