"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.helpers import write_raw_tables
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local SparkSession, deliberately not in UTC, to catch time zone dependent results."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tillhouse-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={base_dir / 'derby.log'}",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE coalescing so that small inputs use all shuffle partitions, as large ones do."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def shops(data_root, tmp_path_factory) -> dict[str, str]:
    """Return the raw table directories of the realistic, edge-case and empty datasets."""
    return {
        "sample": str(data_root / "sf0.01"),
        "awkward": write_raw_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_raw_tables(tmp_path_factory.mktemp("empty")),
    }
