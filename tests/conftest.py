"""Shared fixtures: one local Spark session, the test-data folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from streamtally.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="streamtally-tests", shuffle_partitions=8)
    # Tests set their own checkpoint folder; a cluster names a shared one.
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="streamtally-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_folders(root: str) -> list[str]:
    names = ["sf0.001", "odd"]
    return [os.path.join(root, n) for n in names if os.path.isdir(os.path.join(root, n))]


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="streamtally-test-")
