from __future__ import annotations

import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from tickframe.schemas import TABLE_SCHEMAS
from tickframe.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("tickframe-tests", "local[8]", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return tables("odd")


def run_sql(sql: str, tables_dir: str) -> pd.DataFrame:
    """Run a SQL statement in DuckDB over the stored tables, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = df[c].astype("datetime64[us]")
    return df


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                        rtol: float = 1e-9, atol: float = 1e-9) -> None:
    actual = _normalise(actual)
    expected = _normalise(expected)
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns),
                                                               list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual = actual.sort_values(keys).reset_index(drop=True)
    expected = expected[actual.columns].sort_values(keys).reset_index(drop=True)
    for c in actual.columns:
        a, e = actual[c], expected[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(e):
            a = pd.to_numeric(a, errors="coerce").to_numpy(dtype=float)
            e = pd.to_numeric(e, errors="coerce").to_numpy(dtype=float)
            ok = np.isclose(a, e, rtol=rtol, atol=atol, equal_nan=True)
            bad = np.flatnonzero(~ok)
            assert bad.size == 0, f"{c}: {bad.size} differ, first {actual.iloc[bad[0]].to_dict()} vs {e[bad[0]]}"
        else:
            a = a.astype(object).where(a.notna(), None).tolist()
            e = e.astype(object).where(e.notna(), None).tolist()
            diff = [k for k, (x, y) in enumerate(zip(a, e)) if x != y]
            assert not diff, f"{c}: {len(diff)} differ, first {a[diff[0]]!r} vs {e[diff[0]]!r}"


def check_against_sql(df, sql: str, tables_dir: str, keys: list[str], **tol) -> None:
    assert_frames_match(df.toPandas(), run_sql(sql, tables_dir), keys, **tol)
