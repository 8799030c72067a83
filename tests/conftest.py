"""Shared fixtures: one local Spark session and the landed test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 landing folders comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tideway.session import local_session

TABLES = [
    "page_views", "track_events", "app_users", "ledger_lines", "v5_shipments", "clubs", "micro_sites",
    "travel_referrals", "person_links", "google_campaign_daily", "google_ad_group_daily", "platform_spend_daily",
]


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, shuffle_partitions=4, app="tideway-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")
