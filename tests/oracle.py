"""Compare a Spark DataFrame with the result of SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str, tables=None) -> pd.DataFrame:
    con = duckdb.connect()
    names = tables or [f[: -len(".parquet")] for f in os.listdir(data_dir) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not hasattr(v, "item") or (hasattr(v, "ndim") and getattr(v, "ndim", 0) > 0):
        v = v.tolist()
    elif hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(pdf: pd.DataFrame, cols):
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a = sorted(_rows(actual, cols), key=_key)
    e = sorted(_rows(expected, cols), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if isinstance(x, tuple) and isinstance(y, tuple):
                assert len(x) == len(y), (c, ra, re_)
                for xi, yi in zip(x, y):
                    if isinstance(xi, float) or isinstance(yi, float):
                        assert math.isclose(xi, yi, rel_tol=rel, abs_tol=abs_tol), (c, ra, re_)
                    else:
                        assert xi == yi, (c, ra, re_)
            elif isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, ra, re_)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (c, ra, re_)
            else:
                assert x == y, (c, ra, re_)


def assert_matches_sql(df, data_dir: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9):
    actual = df.toPandas()
    expected = duck(data_dir, sql)
    assert_same_rows(actual, expected, rel=rel, abs_tol=abs_tol)
    return actual
