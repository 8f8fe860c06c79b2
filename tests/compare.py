"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else \
            v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (str(type(v)), v if not isinstance(v, float) else round(v, 6)))
                 for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False, tol: float = 1e-9):
    cols, expected = duck_rows(folder, sql)
    got_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp_rows = [tuple(_norm(v) for v in r) for r in expected]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    if not ordered:
        got_rows = sorted(got_rows, key=_key)
        exp_rows = sorted(exp_rows, key=_key)
    for g, e in zip(got_rows, exp_rows):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            assert _close(a, b, tol), (g, e)
