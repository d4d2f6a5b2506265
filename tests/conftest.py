"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cadence-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cadence-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row: tuple) -> str:
    def rounded(v):
        if isinstance(v, float) and not math.isnan(v):
            return round(v, 5)
        if isinstance(v, tuple):
            return tuple(rounded(x) for x in v)
        return v

    return repr(tuple(rounded(v) for v in row))


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as comparable tuples, in a canonical order."""
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    """Rows of a DuckDB query over the Parquet tables of ``data_dir``, registered as views."""
    import duckdb

    con = duckdb.connect()
    for table in ("song_analysis", "song_metadata", "song_features"):
        con.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
        )
    result = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(_norm(v) for v in r) for r in result), key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, want in zip(actual, expected):
        assert len(got) == len(want)
        for g, w in zip(got, want):
            _assert_value(g, w, rel, (got, want))


def _assert_value(g, w, rel, context) -> None:
    if isinstance(g, float) and isinstance(w, float):
        if math.isnan(g) or math.isnan(w):
            assert math.isnan(g) and math.isnan(w), context
        else:
            assert g == pytest.approx(w, rel=rel, abs=1e-9), context
    elif isinstance(g, tuple) and isinstance(w, tuple):
        assert len(g) == len(w), context
        for a, b in zip(g, w):
            _assert_value(a, b, rel, context)
    else:
        assert g == w, context
