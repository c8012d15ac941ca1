"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("purchases", "respondents", "category_map", "category_rules", "order_lines")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"create view {t} as select * from read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or getattr(v, "ndim", 0) == 1:
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key=None, rtol=1e-9, atol=1e-6):
    cols = list(expected.columns)
    assert list(actual.columns) == cols, (list(actual.columns), cols)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if key:
        idx = [cols.index(k) for k in key]

        def sk(r):
            return _sort_key([r[i] for i in idx])
    else:
        sk = _sort_key
    a = sorted(rows(actual, cols), key=sk)
    e = sorted(rows(expected, cols), key=sk)
    bad = []
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if x is None or y is None:
                ok = x is None and y is None
            elif isinstance(x, float) or isinstance(y, float):
                ok = math.isclose(float(x), float(y), rel_tol=rtol, abs_tol=atol)
            else:
                ok = x == y
            if not ok:
                bad.append((c, x, y, ra[:2]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"


def spark_pdf(df) -> pd.DataFrame:
    rows_ = df.collect()
    return pd.DataFrame([r.asDict() for r in rows_], columns=df.columns)
