"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from innledger.session import build_session
from tests.odd_hotel import generate_edge_case_hotel
from tests.support import write_hotel


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "8",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        # A time zone with DST exposes unintended session time zone conversions.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "3g",
        # Jobs on tiny inputs finish before the optimising JIT compiler pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir):
    """Return the path to the smallest sample dataset."""
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Return the path to a small hotel dataset of edge cases."""
    return write_hotel(tmp_path_factory.mktemp("odd"), generate_edge_case_hotel(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return the path to a hotel dataset with empty tables."""
    return write_hotel(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["small", "odd", "empty"])
def hotel(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of a test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so tiny inputs span multiple tasks, as large inputs do."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
