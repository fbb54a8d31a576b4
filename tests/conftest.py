"""Shared fixtures: one local Spark session and DuckDB views of the tables.

Test data lives in the folder named by ``TEST_DATA_DIR`` (holding
``sf0.001``, ``sf0.01`` and ``sf0.1``).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from wicketline.session import build_session

TABLES = ("deliveries", "match_files", "scoreboard_polls", "match_requests", "typed_names", "delivery_details")


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="wicketline-test-")
    session = build_session(
        master="local[4]", shuffle_partitions=4, checkpoint_dir=f"file://{scratch}/checkpoints"
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def src() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny() -> str:
    return data_dir("sf0.001")


def duck(source_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
