"""Shared fixtures for the local Spark session and the input table directories."""

import os
from pathlib import Path

import pytest

from sondera.operators import skew
from sondera.session import build_local_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        # Retry failed tasks once to mimic cluster behavior.
        "spark.master": "local[4,2]",
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Madrid",
        # Tests run a lot of code on few rows, so the optimizing JIT costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_local_session(4, "4g", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty input directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths on small tables: hot keys, no broadcasts, many partitions."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 3)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
