"""Compare a Spark DataFrame with a SQL statement run in DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("invoice_lines", "customer_accounts", "workbook_files")


def duck(tables: str, sql: str):
    """Run ``sql`` over views of the tables in ``tables``; (columns, rows)."""
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(r):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in r)


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def _close(g, e):
    for a, b in zip(g, e):
        if a is None or b is None:
            if a is not b:
                return False
        elif isinstance(a, float) or isinstance(b, float):
            if not math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif a != b:
            return False
    return True


def assert_same(df, tables: str, sql: str):
    cols, exp_rows = duck(tables, sql)
    assert cols == df.columns, (cols, df.columns)
    got = normalized(tuple(r) for r in df.collect())
    exp = normalized(exp_rows)
    assert len(got) == len(exp), (len(got), len(exp))
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e)]
    assert not bad, bad[:5]
