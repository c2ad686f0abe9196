"""Compare a Spark job with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from wikilake.sources.tables import TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    recs = []
    for r in df.collect():
        recs.append(tuple(_norm(r[c]) for c in cols))
    return cols, recs


def assert_same(df, sql: str, tables_dir: str, float_tol: float = 1e-6):
    cols, got = spark_rows(df)
    con = duck(tables_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert names == cols, (names, cols)
    exp = [tuple(_norm(x) for x in rec) for rec in cur.fetchall()]
    got_s = sorted(got, key=_key)
    exp_s = sorted(exp, key=_key)
    assert len(got_s) == len(exp_s), f"row count {len(got_s)} != {len(exp_s)}"
    for g, e in zip(got_s, exp_s):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
                assert math.isclose(a, b, rel_tol=float_tol, abs_tol=float_tol), (g, e)
            else:
                assert a == b, (g, e)
