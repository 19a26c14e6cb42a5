"""Shared pytest fixtures for the SparkSession, test directories and join strategies."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from blotter.jobs.outputs import Outputs
from blotter.operators import joins
from blotter.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a local SparkSession in a time zone with DST. Results must not depend on the zone."""
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    """Provide an empty output directory with a space in its name."""
    return Outputs(spark, str(tmp_path / "dashboard data"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths by disabling broadcast joins and salting hot keys."""
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "FEWEST_HOT_ROWS", 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["plain", "salted"])
def either_way(request):
    """Run a test once with the default join settings and once with `as_if_large`."""
    if request.param == "salted":
        request.getfixturevalue("as_if_large")
