"""One local Spark session for all tests."""

from __future__ import annotations

import tempfile

import pytest

from exchange_analytics.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "exchange_analytics_tests",
        master="local[4]",
        shuffle_partitions=8,
        conf={"spark.driver.memory": "4g", "spark.sql.adaptive.coalescePartitions.enabled": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ea-tests-"))
    yield session
    session.stop()
