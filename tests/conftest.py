"""Shared fixtures: one local Spark session and the DuckDB SQL comparer."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from rentlens.schemas import BASE_TABLES
from rentlens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="rentlens-test-")
    session = build_session(
        "rentlens-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="rentlens-run-")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    return tuple((v is None, 0 if v is None else (round(v, 6) if isinstance(v, float) else v))
                 for v in row)


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in os.listdir(base_dir):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            path = os.path.join(base_dir, name)
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    con.close()
    return cols, rows


def assert_rows_equal(actual: list[tuple], expected: list[tuple], rel: float = 1e-9):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a_sorted = sorted(actual, key=_sort_key)
    e_sorted = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(a_sorted, e_sorted)):
        assert len(a) == len(e)
        for j, (x, y) in enumerate(zip(a, e)):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, f"row {i} col {j}: {a} vs {e}"
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), f"row {i} col {j}: {a} vs {e}"
            else:
                assert x == y, f"row {i} col {j}: {a} vs {e}"


def assert_matches_sql(df, sql: str, base_dir: str, rel: float = 1e-9):
    cols, expected = duck_rows(sql, base_dir)
    assert df.columns == cols, f"{df.columns} != {cols}"
    actual = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert_rows_equal(actual, expected, rel)


DATASETS = ["sf0.01", "odd"]
