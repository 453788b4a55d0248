"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from lakestar.session import build_session
from lakestar.sources.tables import FURTHER_TABLES, SOURCE_TABLES


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="lakestar-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakestar-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_root() -> str:
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_root() -> str:
    return scale_dir("sf0.01")


def duck_views(root: str):
    import duckdb
    con = duckdb.connect()
    for name in (*SOURCE_TABLES, *FURTHER_TABLES):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_small(small_root):
    return duck_views(small_root)


@pytest.fixture(scope="session")
def duck_mid(mid_root):
    return duck_views(mid_root)


@pytest.fixture(scope="session")
def odd_root() -> str:
    root = os.path.join(data_dir(), "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables next to the scale folders")
    return root


@pytest.fixture(scope="session")
def duck_odd(odd_root):
    return duck_views(odd_root)
