"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from eventflow.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventflow-tests-")
    session = build_session(master="local[4]", shuffle_partitions=4, checkpoint_dir=scratch + "/checkpoints",
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf):
    import duckdb
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in ("raw_events", "event_log", "user_profiles", "sensor_readings", "station_snapshots",
                 "alert_responses", "forecast_responses"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf}/{name}.parquet')")
    return con
