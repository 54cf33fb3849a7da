"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from kinlink.session import build_session

FEED_TABLES = ["payroll_feed", "product_feed", "persons", "subsidiaries", "nicknames"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[4]", 4, extra={"spark.checkpoint.dir": str(checkpoints),
                                                   "spark.driver.memory": "4g"})
    yield session
    session.stop()


def duck(folder: str):
    """A DuckDB connection with the feed tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    """Comparable form of a value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, float):
        return round(value, 6)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, int):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(x) for x in value)
    if hasattr(value, "asDict"):
        return normalise(tuple(value))
    if hasattr(value, "hour"):
        return value.replace(tzinfo=None).isoformat()[:19]
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def rows_of(df) -> list:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list:
    return sorted((tuple(normalise(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(got: list, want: list, tol: float = 2e-6) -> None:
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(x), abs(y)), (a, b)
            else:
                assert x == y, (a, b)
