"""Shared fixtures: one local Spark session per test run and the HR table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from partwise.session import local_session

TABLES = ("people_raw", "staff_monthly", "pay_tiers")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="partwise-test-")
    session = local_session(
        "local[4]",
        shuffle_partitions=4,
        warehouse_dir=os.path.join(scratch, "warehouse"),
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
    )
    yield session
    session.stop()


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="partwise-case-")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the HR tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def normalise(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 6)
    if hasattr(value, "isoformat"):
        return value.isoformat()[:26]
    return value


def in_given_order(rows) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in rows]


def rows_of(df) -> list[tuple]:
    return sorted(in_given_order(df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted(in_given_order(con.sql(sql).fetchall()), key=repr)
