"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from shoplens.session import build_session
from shoplens.sources.tables import DUMP_LINES, SHOP_TABLES, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, app_name="shoplens-tests")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of a data folder registered as a view."""
    con = duckdb.connect()
    for name in SHOP_TABLES + [DUMP_LINES]:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float)):
        return (1, float(v))
    if hasattr(v, "as_tuple"):  # Decimal
        return (1, float(v))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    return (3, str(v))


def same_value(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    na, nb = _norm(a), _norm(b)
    if na[0] != nb[0]:
        return False
    if na[0] == 1:
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=abs_tol)
    return na == nb


def _row_key(row):
    return tuple(_norm(v) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel=1e-9):
    """Compare two row multisets, order-insensitive, floats within tolerance."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_row_key)
    e = sorted(expected, key=_row_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"width differs at row {i}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            assert same_value(x, y, rel), f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"
