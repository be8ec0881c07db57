"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from retentia.schemas import SOURCE_SCHEMAS


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    out = tmp_path_factory.mktemp("retentia-out")
    session = (SparkSession.builder.master("local[*]")
               .appName("retentia-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.retentia.outputDir", str(out / "out"))
               .config("spark.checkpoint.dir", str(out / "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


def table(spark, name, rows):
    """Rows of a source table; columns that are not given are null."""
    schema = SOURCE_SCHEMAS[name]
    given = [tuple(row.get(c) for c in schema.fieldNames()) for row in rows]
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    return spark.createDataFrame(given, types)


def duck(sf_dir: str):
    """DuckDB connection with the raw tables as views."""
    import duckdb
    con = duckdb.connect()
    for t in ("plans", "customers", "subscriptions", "usage_monthly", "support_tickets", "invoices", "churn_events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def assert_frames_equal(actual, expected, key, tol=1e-9):
    """Compare two pandas frames on ``key`` with numeric tolerance."""
    import numpy as np
    import pandas as pd
    a = actual.sort_values(key).reset_index(drop=True)
    e = expected.sort_values(key).reset_index(drop=True)
    assert list(a.columns) == list(e.columns), (list(a.columns), list(e.columns))
    assert len(a) == len(e), (len(a), len(e))
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_datetime64_any_dtype(y) or pd.api.types.is_datetime64_any_dtype(x):
            x, y = pd.to_datetime(x), pd.to_datetime(y)
            assert (x.values == y.values).all(), c
            continue
        xn, yn = pd.to_numeric(x, errors="coerce"), pd.to_numeric(y, errors="coerce")
        if xn.notna().sum() == x.notna().sum() and x.notna().any():
            both_null = xn.isna() & yn.isna()
            close = np.isclose(xn.astype(float), yn.astype(float), rtol=tol, atol=tol)
            bad = ~(both_null | close)
            assert not bad.any(), (c, a[bad].head(3).to_dict("records"), e[bad].head(3).to_dict("records"))
        else:
            assert (x.astype(str).values == y.astype(str).values).all(), c
